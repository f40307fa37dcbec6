"""Exact and near duplicates, repeated passages and benchmark leaks, against brute force on small tables."""

import hashlib
import re

import numpy as np
import pytest
from neogrowth.llm import decontaminate, exact_dedup, repeats, simhash, suffixes

SCHEMA = "doc_id long, text string, digest string"  # the last column has a name that the operators use themselves
WORDS = "alpha beta gamma delta Epsilon zeta eta theta iota kappa".split()


@pytest.fixture(scope="module")
def rows():
    """Invented texts: prose from a few words, copies, near copies, and odd rows."""
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(WORDS, 60)) for _ in range(30)]
    texts += [texts[0].upper(), texts[0], texts[1] + " omega", texts[2][:150] + " new end " + texts[3][100:], texts[5], texts[5]]
    texts += [None, "", " \n", "one", "one two", "Été été", "na" * 3000, " ".join(rng.choice(WORDS, 20_000))]
    found = [(i, t, "x") for i, t in enumerate(texts)]
    return found + [(7, texts[7], "x"), (7, texts[7], "x"), (None, "no id", "x"), (None, texts[5], "x"), (3, "another text", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("share", [0.001, 0.2])
def test_exact_copies(docs, rows, share):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(lowered(text), []).append(i)
    marked = exact_dedup.mark_duplicates(docs, share=share).collect()
    assert len(marked) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in marked:
        ids = by_hash[r.text_sha256]
        assert (r.group_size, r.keep_id) == (len(ids), max((i for i in ids if i is not None), default=None))
    assert sum(r.kept for r in marked) == len(groups)
    left = exact_dedup.drop_duplicates(docs, share=share)
    assert left.columns == docs.columns
    assert sorted(lowered(r.text) for r in left.collect()) == sorted(groups)


def test_near_copies(docs, rows):
    prints = [simhash.fingerprint((t or "").encode()) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted(((rows[i][0], prints[i], smallest[group[i]]) for i in range(len(rows))), key=str)
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted(((r.doc_id, r.print, r.component_id) for r in found), key=str) == want
    left = simhash.drop_near_duplicates(docs).dropDuplicates()
    assert left.count() == len(set(group)) and left.columns == docs.columns


def test_every_close_pair_shares_a_block():
    rng = np.random.default_rng(0)
    masks = simhash.block_masks(3)
    for _ in range(300):
        differ = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
        assert any(not differ & (m & (2**64 - 1)) for m in masks)


@pytest.mark.parametrize("crowded", [1, 40, 2000])
def test_close_pairs_of_texts_from_one_template(spark, crowded):
    rng = np.random.default_rng(8)
    base = [int(b) for b in rng.integers(0, 2**63, 3)]
    prints = sorted({b ^ sum(1 << int(i) for i in rng.choice(63, rng.integers(0, 5))) for b in base for _ in range(60)} | {-1, -2, 0})
    want = sorted((a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    found = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long"), crowded=crowded)
    assert sorted(map(tuple, found.collect())) == want


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 2500).astype(np.uint8)
    text[1500:1900] = text[200:600]
    starts = rng.permutation(2400)
    order, first = suffixes.sort_positions(text, starts, 100)
    strings = [text.tobytes()[s : s + 100] for s in starts[order]]
    assert strings == sorted(strings)
    assert first.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]


@pytest.mark.parametrize("crowded", [1, 1000])
def test_repeated_passages(spark, rows, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    unique = {i: (i, t) for i, t, _ in reversed(rows) if i is not None}  # ids are unique here
    seen, want = set(), {}
    for i, text in sorted(unique.values()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        want[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    found = repeats.cut_repeats(spark.createDataFrame(list(unique.values()), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == want
    assert all(r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.spans) for r in found)


def test_repeated_ids_and_nulls_do_not_stop_the_search_for_passages(docs, rows):
    assert repeats.cut_repeats(docs).count() == len(rows)


@pytest.mark.parametrize("crowded", [1, 1000])
@pytest.mark.parametrize("parts", [1, 3])
def test_repeated_rows_count_as_one_document(spark, monkeypatch, crowded, parts):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rng = np.random.default_rng(4)
    first, second, shared = ("".join(rng.choice(list("abcdefgh"), 400)) for _ in range(3))
    rows = [(1, first + shared), (1, first + shared), (2, shared + second), (2, shared + second), (None, second[:90]), (None, second[:90])]
    found = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)).collect()
    want = [(1, first + shared), (2, second), (None, second[:90])]
    assert sorted(((r.doc_id, bytes(r.kept).decode()) for r in found), key=str) == sorted(2 * want, key=str)


def test_benchmark_leaks(spark, docs, rows):
    items = [(1, rows[2][1][40:200]), (2, "one two"), (3, "Zeta!"), (4, None), (5, rows[2][1][100:190]), (None, "never said before")]
    windows = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(item))
    want = []
    for i, text, _ in rows:
        words, hit, concerned = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    concerned |= found
                    hit |= set(range(k, k + size))
        want.append((i, len(words), len(hit), sorted(concerned)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == sorted(want, key=str)
    assert decontaminate.drop_contaminated(docs, benchmark).count() == sum(not w[2] for w in want)


def test_empty_tables(docs):
    empty = docs.limit(0)
    benchmark = empty.selectExpr("doc_id AS item_id", "text")
    for result in (exact_dedup.mark_duplicates(empty), exact_dedup.drop_duplicates(empty), simhash.near_duplicate_groups(empty),
                   repeats.cut_repeats(empty), decontaminate.find_benchmark_items(empty, benchmark)):
        assert result.count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark).count() == docs.count()
