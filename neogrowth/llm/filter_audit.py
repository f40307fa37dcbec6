"""What each document filter removes, at every place in every order of the filters.

A document that fails several filters is removed by the first of them, so what a filter is worth depends on
those before it.  The documents lost to any set of filters form a game.  Its potential, built up
over all sets, gives each filter its Shapley value, and differences between sets give the steps of each order.
No order is ever run: one pass counts the documents by the filters that they fail.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neogrowth.llm.tables import written


def potentials(worth: np.ndarray) -> np.ndarray:
    """The potential of every coalition, times the factorial of the number of players, which keeps it whole.

    ``worth[s]`` is the worth of the coalition whose members are the bits of ``s``.  The potential of a
    coalition is its worth plus the potentials of all coalitions with one member less, divided by its size.
    """
    players = (len(worth) - 1).bit_length()
    scaled = worth.astype(np.int64) * factorial(players)
    for s in range(1, len(worth)):
        members = [1 << i for i in range(players) if s >> i & 1]
        scaled[s] = (scaled[s] + sum(scaled[s ^ m] for m in members)) // len(members)
    return scaled


def filter_steps(rows: DataFrame, part: Column, filters: Mapping[str, Column], marks: Mapping[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step: what the filter of that step removes and leaves.

    ``filters`` says for each name when a row fails; ``marks`` names kinds of rows whose losses are counted
    too.  Null conditions count as false.  Columns: ``part``, ``filter_order`` (the names joined), ``step`` from 1,
    ``kept`` (after the step), ``removed``, ``redundant`` (fails, but was removed earlier), ``unique_fails`` (fails this filter
    only), one column per mark, and ``shapley``: what the filter removes, summed over all orders.  With n
    filters a part has n! orders, so n should stay below eight.  An empty table gives an empty result.
    """
    names = list(filters)
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    marked = [F.when(mark, 1).otherwise(0).cast("long").alias(f"mark{i}") for i, mark in enumerate(marks.values())]
    counted = rows.select(part.alias("part"), failed.alias("failed"), F.lit(1).cast("long").alias("rows"), *marked)
    measures = counted.columns[2:]
    sums = counted.groupBy("part", "failed").agg(*[F.sum(m).alias(m) for m in measures])
    # At most 2 ** n entries for each part.
    tallies = sums.groupBy("part").agg(F.collect_list(F.struct("failed", F.array(*measures).alias("counts"))).alias("tally"))
    orders = [[names.index(name) for name in order] for order in permutations(names)]
    longs = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in longs)
    columns = ["part", "filter_order", "step", *longs]

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, tally in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                lost = np.zeros((1 << len(names), len(measures)), np.int64)  # by coalition
                for entry in tally:
                    lost[(np.arange(len(lost)) & entry["failed"]) > 0] += np.array(entry["counts"])
                total, every = sum(e["counts"][0] for e in tally), len(lost) - 1
                potential = potentials(lost[:, 0])
                found = []
                for order in orders:
                    before = 0
                    for step, i in enumerate(order):
                        after = before | 1 << i
                        gone = lost[after] - lost[before]
                        found.append((
                            name, "".join(names[j] for j in order), step + 1,
                            total - lost[after, 0], gone[0], lost[1 << i, 0] - gone[0], lost[every, 0] - lost[every ^ 1 << i, 0],
                            *gone[1:], potential[every] - potential[every ^ 1 << i],
                        ))
                        before = after
                types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(longs)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=columns)

    return tallies.mapInArrow(steps, schema)


def text_faults(text: Column, words: Column) -> dict[str, Column]:
    """When a text is too short (A), repetitive (B), loud (C) or full of markup characters (D).

    ``words`` is the array of its words.
    """
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_steps`` by source for the filters of ``text_faults`` and for copies (E) of a document with a smaller id.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  ``good_lost`` and ``toxic_lost``
    count the removed documents of quality 1 and the toxic ones.  Null texts and sources count as
    empty.  A null id is larger than all others and has no label; rows that share the smallest id of a text are no
    copies of each other.  Several labels of one document count together.  Other columns play no part.
    """
    said = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    split = said.withColumn("words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    faults = text_faults(F.col("text"), F.col("words"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    rows = written(split.select("doc_id", "source", digest, *[fails.alias(name) for name, fails in faults.items()]))
    firsts = rows.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first"))
    # Matching the id too spreads the copies of a frequent text over all tasks.
    original = (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first"))
    checked = rows.join(firsts, original, "left").select("doc_id", "source", *faults, F.isnull("same").alias("E"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return filter_steps(checked.join(known, "doc_id", "left"), F.col("source"), {c: F.col(c) for c in "ABCDE"}, marks)
