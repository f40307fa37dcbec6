"""Infants registered more than once.  All registrations are made up for the tests."""

from itertools import combinations

import numpy as np
from builders import make_inputs, patient, visit
from neogrowth.operators.components import connected_components
from neogrowth.plans.linkage import link_registrations

BIRTH, MINUTE = 1_609_502_400_000, 60_000


def test_matches_carry_over(spark):
    visits = [visit(1, BIRTH, 40.0, 1600.0, 30.0)]
    docs = [
        patient("b", birth_ms=BIRTH, visits=visits * 2), patient("a", birth_ms=BIRTH + 60 * MINUTE, talla=37.0, visits=visits),
        patient("c", birth_ms=BIRTH + 120 * MINUTE, talla=37.0, weight=1010.0, visits=None),  # matches a, not b
        patient("d", birth_ms=BIRTH + 60 * MINUTE, sex=1), patient("e", birth_ms=BIRTH + 181 * MINUTE),
        patient("f", birth_ms=None), patient("g", birth_ms=BIRTH, talla=None, pc=float("nan")), patient("h", birth_ms=BIRTH, sex=None),
    ]
    found = {r.Paciente_ID: tuple(r[1:]) for r in link_registrations(make_inputs(spark, docs).patient_docs).collect()}
    assert found == dict.fromkeys("abc", ("a", 3, 3)) | {i: (i, 1, 0) for i in "defgh"}


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(7)
    rows = [(f"{i:03}", int(rng.integers(0, 900)), int(rng.integers(1, 3)), *map(int, rng.integers(0, 3, 4))) for i in range(250)]
    group = {row[0]: row[0] for row in rows}
    for one, two in combinations(rows, 2):
        if abs(one[1] - two[1]) <= 60 and one[2] == two[2] and sum(p == q for p, q in zip(one[3:], two[3:])) >= 3:
            low, high = sorted((group[one[0]], group[two[0]]))
            group = {k: low if g == high else g for k, g in group.items()}
    docs = [patient(i, birth_ms=BIRTH + at * MINUTE, sex=sex, weight=1000.0 + w, talla=30.0 + t, pc=20.0 + p, ga=200.0 + g) for i, at, sex, w, t, p, g in rows]
    found = link_registrations(make_inputs(spark, docs).patient_docs).collect()
    assert {r.Paciente_ID: r.infant for r in found} == group


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {201: 200, 202: 200}
