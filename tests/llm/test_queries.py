"""Each corpus query over a small folder of tables, against a plain computation of the same result.  All texts are made up for the tests."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from neogrowth.llm import filter_audit, infill, licenses, queries
from xxhash import xxh64_intdigest

WORDS = "alpha beta gamma delta Epsilon ZETA eta theta iota kappa".split()
NOTICES = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "GNU general public-LICENSE (version 3)", "see CC BY-NC 4.0!"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def rows():
    """``(doc_id, text, source)``: prose of different sizes, copies, notices and odd texts."""
    rng = np.random.default_rng(11)
    texts = [" ".join(rng.choice(WORDS, size)) for size in (3, 60, 199, 200, 201, 400, 5000)]
    texts += [" ".join(f"{w}{i}" for i, w in enumerate(rng.choice(WORDS[:5], size))) for size in (150, 250, 600)]
    texts += [f"{texts[1]} {notice} {texts[0]}" for notice in NOTICES] + [" MIT\nlicense mit LICENSE, apache 2 license " * 3]
    texts += [None, "", " \t\n", "x" * 9000, "été 中文 \U0001f600\r\n" * 700, "<S> in a text", "a <", "100 % | &", "MIT", "General Public"]
    texts += [texts[1], texts[9], texts[9], "", texts[5].lower()]
    return [(i, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, source string, label string, n long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    marks = [(i, i % 2 if i % 5 else None, int(i % 3 == 0)) for i in range(0, 60, 2)] + [(None, 1, 1)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def failed_filters(text, is_copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": is_copy,
    }
    return [name for name, fail in fails.items() if fail]


def test_every_order_of_the_filters_is_as_if_it_had_been_run(spark, folder, rows):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    want, shapley, seen = defaultdict(Counter), Counter(), set()
    for i, text, source in rows:
        fails = failed_filters(text or "", (text or "") in seen)
        seen.add(text or "")
        good, toxic = i in labels and labels[i].quality == 1, i in labels and labels[i].toxic == 1
        for order in permutations("ABCDE"):
            left = True
            for step, name in enumerate(order, 1):
                counts = want[source or "", "".join(order), step]
                removed = left and name in fails
                left = left and not removed
                counts += Counter(kept=left, removed=removed, redundant=name in fails and not removed, unique_fails=fails == [name],
                                  good_lost=removed and good, toxic_lost=removed and toxic)
                shapley[source or "", name] += removed
    found = queries.filter_interactions(spark, folder).collect()
    assert len(found) == len(want) == 3 * 600
    for r in found:
        counts = want[r.part, r.filter_order, r.step]
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == counts[name], (r, name)
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_potential_of_a_game_of_two():
    assert filter_audit.potentials(np.array([0, 10, 20, 24])).tolist() == [0, 20, 40, 54]  # twice 10, 20 and (24 + 10 + 20) / 2


def test_infill_texts_are_cut_at_units_and_can_be_undone(spark, folder, rows):
    found = {r.doc_id: r for r in queries.infill_texts(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        draw = [int(digest(f"1:{i}")[k : k + 8], 16) for k in (0, 8, 16, 24)]
        start, end = sorted(h % (len(units) + 1) for h in draw[:2])
        prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
        if not text or "<S>" in text or draw[2] % 100 >= 90:
            want = "plain", None, None, digest(text)
        elif draw[3] % 100 < 20:
            want = "spm", len(prefix), len(middle), digest(f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = "psm", len(prefix), len(middle), digest(f"<P>{prefix}<S>{suffix}<M>{middle}")
        r = found[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) == (len(units), *want, digest(text))


@pytest.mark.parametrize("block", [1, 7, 64, 4096])
def test_cuts_do_not_depend_on_the_block_size(block):
    text = "Sphinx of black quartz, judge my vow!\n été 中文 " * 9 + "z" * 200
    index = infill.UnitIndex(text.encode(), block)
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    assert index.total == len(units)
    for k in range(len(units) + 1):
        before = "".join(units[:k])
        assert index.cut(k) == (len(before.encode()), len(before))


def test_licences_by_name_and_notice(spark, folder, rows):
    found = {r.doc_id: r for r in queries.license_labels(spark, folder).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))
        places = [(k, label) for label, phrase in licenses.PHRASES.items() for k in range(len(words))
                  if words[k : k + len(phrase.split())] == phrase.lower().split()]
        starts, labels = [k for k, _ in places], ",".join(sorted({label for _, label in places}))
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(starts), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == labels and {*filter(None, labels.split(","))} <= {*r.labels.split(",")} and (r.score > 0) == (r.labels != "") and r.score <= 1
    own = [found[i].labels for i, text, _ in rows if text and any(notice in text for notice in NOTICES)]
    assert own == ["mit", "apache,apache-2.0", "gpl,gpl-3.0", "cc-by-nc-4.0"]


def test_a_notice_needs_all_its_key_phrases(spark):
    notice = [("own", "You may {{copy this file}} as long as you {{keep this line}}")]
    texts = ["You may copy this file as long as you keep this line.", "You may copy this file gladly as long as you KEEP this line",
             "copy this file", "keep this line, copy this file", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs, {}, notice).orderBy("doc_id").collect()
    assert [[(n.label, n.at) for n in r.notices] for r in found] == [[("own", 2)], [("own", 2)], [], [], []]
    assert found[0].notices[0].score == pytest.approx(1)


def test_exact_copies(spark, folder, rows):
    same = defaultdict(list)
    for i, text, _ in rows:
        same[lowered(text or "")].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), digest(text)) for text, ids in same.items() for i in ids}
    found = queries.exact_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want and len(found) == len(rows)


def test_near_copies(spark, folder, rows):
    prints = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for i in prints:
        for k in prints:
            if (prints[i] ^ prints[k]).bit_count() <= 3 and group[i] != group[k]:
                low, high = sorted((group[i], group[k]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = queries.near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_shards(spark, folder, rows):
    found = queries.shard_documents(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32, r.law, r.grown_shard) for r in found} == {
        i: (len((text or "").encode()) + 16, crc32((text or "").encode()), "rows", None) for i, text, _ in rows}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables_give_empty_results(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    empty = docs.limit(0)
    for result in (filter_audit.audit_filters(empty, labels), infill.fill_in_middle(empty), licenses.find_licenses(empty)):
        assert result.count() == 0
    assert filter_audit.audit_filters(docs, labels.limit(0)).agg({"good_lost": "sum"}).first()[0] == 0


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "same text"), (1, "same text"), (2, "same text"), (None, "same text"), (None, "no other"), (None, "no other")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost) == (4, 2, 0)
    assert infill.fill_in_middle(docs).count() == licenses.find_licenses(docs).count() == 6
