"""Removing passages that occur earlier in the corpus, to the byte.

A byte goes if it lies in any string of ``WIDTH`` bytes that also starts earlier.  Comparing every
position with all others is too much, so positions are first put into runs: all windows that share
the same anchor, the smallest hash among the short grams inside the window.  Equal windows
have equal anchors wherever they stand, so

* a run whose whole text occurs earlier with the same anchor is a copy and goes at once;
* a run whose anchor occurs nowhere else is unique;
* what remains are the edges of repeated passages.  They meet by anchor, and their windows are sorted
  byte by byte to find those that occur earlier.

The edges of a passage that very many documents share would all meet in one task.  Each task sorts
the windows of such a crowded anchor by itself first, and only the earliest of equal ones travels on,
by a hash of its own bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from neogrowth.llm.suffixes import sort_positions
from neogrowth.llm.tables import written

WIDTH = 100
# An anchor is the smallest of ANCHORS gram hashes inside a window.
ANCHORS = 64
# Windows whose anchors are found at once; longer texts are cut there.
SEGMENT = 1 << 20
OPEN, EDGE, COPY = 0, 1, 2
# Edges at one anchor above which it counts as crowded, and edges that one task sorts.
CROWDED, EDGES_PER_SORT = 1_000, 50_000
# Tasks over which the edges of one crowded anchor are spread.
SPREAD = 64
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(SEGMENT + 2 * WIDTH, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def runs_of(data: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, ...]:
    """The window runs of one text: first start, number of starts, anchor hash, and a hash of all bytes they cover."""
    gram = width - ANCHORS + 1
    power, inverse = _powers()
    found = []
    for begin in range(0, len(data) - width + 1, SEGMENT):
        part = data[begin : begin + SEGMENT + width - 1].astype(np.uint64)
        sums = np.append(np.uint64(0), np.cumsum(part * power[: len(part)], dtype=np.uint64))
        grams = _mix((sums[gram:] - sums[:-gram]) * inverse[: len(part) - gram + 1])
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        least = (grams >> np.uint64(21) << np.uint64(21)) | np.arange(len(grams), dtype=np.uint64)
        step = 1
        while step < ANCHORS:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        anchor = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        count = np.diff(np.append(first, len(anchor)))
        covered = _mix((sums[first + count + width - 1] - sums[first]) * inverse[first] + count.astype(np.uint64))
        found.append((first + begin, count, grams[anchor[first]].view(np.int64), covered.view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _settle(doc: np.ndarray, first: np.ndarray, count: np.ndarray, anchor: np.ndarray, covered: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a batch can tell about its own runs: ``(index, count, state, key, several)``.

    ``doc`` numbers the documents in corpus order.  Later copies are settled and merged with their neighbours.  Of each
    anchor only the first run keeps it as its ``key`` and meets other batches; ``several`` says that
    the batch has seen different texts around the anchor.
    """
    order = np.lexsort((first, doc, covered, anchor))
    a, c = anchor[order], covered[order]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new_text = new_anchor | np.append(True, c[1:] != c[:-1])
    group = np.cumsum(new_anchor) - 1
    several = np.bincount(group, new_text)[group] > 1
    state = np.full(len(doc), OPEN)
    state[order] = np.where(~new_text, COPY, np.where(several, EDGE, OPEN))
    many = np.zeros(len(doc), bool)
    many[order] = several & new_anchor
    # Runs that need not meet other batches get a key of their own.
    own = _mix((doc * (1 << 40) + first).astype(np.uint64) + np.uint64(BASE)).view(np.int64)
    key = own.copy()
    key[order[new_anchor]] = a[new_anchor]
    joined = np.append(False, (state[1:] == COPY) & (state[:-1] == COPY) & (doc[1:] == doc[:-1]) & (first[1:] == first[:-1] + count[:-1]))
    head = np.flatnonzero(~joined)
    return head, np.add.reduceat(count, head), state[head], key[head], many[head]


def _corpus_order(ids: pa.Array, marks: np.ndarray) -> np.ndarray:
    """The rank of each row by id (nulls first) and mark; rows equal in both share one."""
    keys = [(i is not None, i or 0, m) for i, m in zip(ids.to_pylist(), marks.tolist())]
    ranks = {key: n for n, key in enumerate(sorted(set(keys)))}
    return np.array([ranks[key] for key in keys], np.int64)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(id, at, count, state, anchor)`` of the runs of ``docs (id, text)`` that are copies or edges.

    ``at`` holds a checksum of the text in its upper half, which tells documents with equal ids apart,
    and the first start in its lower half.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(1).cast(pa.binary())]
            marks = np.array([crc32(t) >> 1 for t in texts], np.int64)
            rank = _corpus_order(batch.column(0), marks)
            # Of rows that count as one document, the first speaks for all.
            once = set(np.unique(rank, return_index=True)[1].tolist())
            runs = [runs_of(np.frombuffer(t if i in once else b"", np.uint8)) for i, t in enumerate(texts)]
            doc = np.repeat(np.arange(len(texts)), [len(r[0]) for r in runs])
            if not len(doc):
                continue
            first, count, anchor, covered = (np.concatenate(x) for x in zip(*runs))
            head, count, state, key, many = _settle(rank[doc], first, count, anchor, covered)
            columns = [
                batch.column(0).take(pa.array(doc[head])),
                pa.array((marks[doc[head]] << 32) + first[head]),
                pa.array(count, pa.int32()),
                pa.array(state, pa.int8()),
                pa.array(key),
                pa.array(covered[head]),
                pa.array(many),
                pa.array(anchor[head], mask=(state != EDGE) | many),  # for the others the key says it
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "at", "count", "state", "key", "covered", "several", "anchor"])

    schema = f"id {id_type}, at long, count int, state byte, key long, covered long, several boolean, anchor long"
    same_anchor, same_text = Window.partitionBy("key"), Window.partitionBy("key", "covered")
    place = F.struct("id", "at")
    met = (
        docs.mapInArrow(scan, schema)
        .withColumn("several", F.max("several").over(same_anchor) | (F.min("covered").over(same_anchor) != F.max("covered").over(same_anchor)))
        .withColumn("earliest", F.min(place).over(same_text))
    )
    state = F.when(F.col("state") != OPEN, F.col("state")).when(place > F.col("earliest"), COPY).when(F.col("several"), EDGE)
    return met.select("id", "at", "count", state.cast("byte").alias("state"), F.coalesce("anchor", "key").alias("anchor")).filter("state IS NOT NULL")


def _mark() -> F.Column:
    return F.shiftright(F.crc32(F.col("text").cast("binary")), 1)


def _per_document(ranges: DataFrame, *fields: str) -> DataFrame:
    """``ranges`` gathered by document: ``(key_id, mark, ranges)``; a document has fewer of them than bytes."""
    named = ranges.select(F.col("id").alias("key_id"), F.shiftright("at", 32).alias("mark"), F.struct(*fields).alias("range"))
    return named.groupBy("key_id", "mark").agg(F.collect_list("range").alias("ranges"))


def _with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """All ``docs`` with their ranges, or null; joined alike each time, so that Spark shuffles the texts only once."""
    same = F.col("id").eqNullSafe(F.col("key_id")) & (_mark() == F.col("mark"))
    return docs.join(ranges, same, "left").select("id", "text", "ranges")


def _later_windows(place: np.ndarray, text: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows at ``starts`` of ``text``: which of them equal one with a smaller ``place``, as (later, others).

    Equal places are one and the same window, read from repeated rows.
    """
    by = np.argsort(place, kind="stable")
    order, new = sort_positions(np.frombuffer(text, np.uint8), starts[by], WIDTH)
    earliest = np.minimum.reduceat(order, np.flatnonzero(new))
    later = place[by[order]] > place[by[earliest[np.cumsum(new) - 1]]]
    return by[order[later]], by[order[~later]]


def edge_contexts(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, at, count, meet, context)``: the bytes around each edge, to be sorted with those of equal ``meet``.

    Windows of crowded anchors that this task finds earlier itself come without context.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    names = ["id", "at", "count", "meet", "context"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_of, at, count, meet, context, crowd, marks = [], [], [], [], [], [], []
            for i, (text, ranges) in enumerate(zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist())):
                data = text.as_py() if ranges else b""
                marks.append(crc32(data) >> 1)
                for r in ranges or ():
                    said = data[r["first"] : r["first"] + r["count"] - 1 + WIDTH]
                    if r["crowded"]:
                        crowd += [(i, (marks[i] << 32) + r["first"] + k, said[k : k + WIDTH]) for k in range(r["count"])]
                    else:
                        for column, value in zip((docs_of, at, count, meet, context), (i, (marks[i] << 32) + r["first"], r["count"], r["anchor"], said)):
                            column.append(value)
            if crowd:
                rank = _corpus_order(batch.column(0), np.array(marks))
                place = np.array([(rank[i] << 32) + (p & 0xFFFFFFFF) for i, p, _ in crowd])
                later, others = _later_windows(place, b"".join(w for *_, w in crowd), np.arange(len(crowd)) * WIDTH)
                for group, settled in ((later, True), (others, False)):
                    for i, p, window in (crowd[k] for k in group.tolist()):
                        docs_of.append(i)
                        at.append(p)
                        count.append(1)
                        meet.append(p if settled else xxh3_64_intdigest(window) - (1 << 63))
                        context.append(None if settled else window)
            types = pa.int64(), pa.int32(), pa.int64(), pa.binary()
            columns = [batch.column(0).take(pa.array(docs_of, pa.int64())), *map(pa.array, (at, count, meet, context), types)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    crowded = edges.groupBy("anchor").agg(F.count("*").alias("edges")).filter(F.col("edges") > CROWDED)
    everywhere = crowded.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = edges.withColumn("part", F.pmod(F.xxhash64("id", "at"), F.lit(SPREAD)))
    marked = spread.join(everywhere, ["anchor", "part"], "left").withColumn("crowded", F.col("edges").isNotNull())
    ranges = _per_document(marked, "first", "count", "anchor", "crowded")
    return _with_ranges(docs, ranges).mapInArrow(gather, f"id {id_type}, at long, count int, meet long, context binary")


def earlier_windows(contexts: DataFrame, tasks: int) -> DataFrame:
    """``(id, at, count)`` of the windows in ``contexts`` that start somewhere earlier too."""
    id_type = contexts.schema["id"].dataType.simpleString()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pa.Table.from_batches(rows).combine_chunks()
        at, count = table["at"].to_numpy(), table["count"].to_numpy().astype(np.int64)
        texts = table["context"].to_pylist()
        ids = table["id"].combine_chunks()
        rank = _corpus_order(ids, at)
        open_ = np.flatnonzero([t is not None for t in texts])
        later = np.zeros((0, 2), np.int64)
        if len(open_):
            row = np.repeat(open_, count[open_])
            step = np.arange(len(row)) - np.repeat(np.cumsum(count[open_]) - count[open_], count[open_])
            begins = np.cumsum([0, *(len(texts[i]) for i in open_[:-1])])
            starts = np.repeat(begins, count[open_]) + step
            found, _ = _later_windows((rank[row] << 22) + step, b"".join(texts[i] for i in open_), starts)
            found.sort()
            later = np.column_stack([row[found], step[found]])
        settled = np.flatnonzero([t is None for t in texts])
        later = np.concatenate([later, np.column_stack([settled, np.zeros_like(settled)])])
        if len(later):
            head = np.flatnonzero(np.append(True, (later[1:, 0] != later[:-1, 0]) | (later[1:, 1] != later[:-1, 1] + 1)))
            row, step = later[head].T
            size = np.diff(np.append(head, len(later)))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(at[row] + step), pa.array(size, pa.int32())], names=["id", "at", "count"])

    return contexts.repartition(tasks, "meet").mapInArrow(sort, f"id {id_type}, at long, count int")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``spans`` (removed runs: start, end) and ``kept`` (the other bytes).

    A byte is removed if a string of 100 bytes that covers it also starts earlier: in a document with a
    smaller id, or earlier in the same one.  Null ids come first; documents with equal ids are ordered by
    a checksum of their text, and rows equal in both count as one document.  Null texts are empty.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    first = F.col("at").bitwiseAND((1 << 32) - 1)
    runs = written(repeated_runs(texts)).withColumn("first", first)
    edges = runs.filter(F.col("state") == EDGE)
    windows = earlier_windows(edge_contexts(texts, edges), edges.count() // EDGES_PER_SORT + 1)
    gone = runs.filter(F.col("state") == COPY).select("id", "at", "first", "count").union(windows.select("id", "at", first, "count"))
    id_type = texts.schema["id"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, ranges in zip(batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                data, merged = text.as_py(), []
                for start, count in sorted((r["first"], r["count"]) for r in ranges or ()):
                    end = start + count - 1 + WIDTH
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                sizes.append(len(data))
                spans.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "n_bytes", "spans", "kept"])

    schema = f"`{id_col}` {id_type}, n_bytes long, spans array<struct<start long, end long>>, kept binary"
    return _with_ranges(texts, _per_document(gone, "first", "count")).mapInArrow(remove, schema)
