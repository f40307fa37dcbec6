"""A uniform shuffle of a table into shards of exact sizes.

How many rows each partition owes each shard follows a multivariate hypergeometric law.
Drawing that matrix first fixes all sizes: every partition then permutes its own rows and
deals them out by its line of the matrix, rows are exchanged once, and every shard permutes
what it received.

The matrix is never built.  The rows due to each shard are split between the two halves of the partitions, and
so on; every draw has a seed of its own, so a task repeats just the draws that lead to its line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neogrowth.llm.tables import free_name, written

# numpy draws hypergeometric counts from fewer than 10^9 rows.
LARGEST_DRAW = 999_999_999
# Rows, and bytes of text, that one sort puts in their final order.
ROWS_PER_SORT, BYTES_PER_SORT = 10_000, 64 << 20


def draw_share(rng: np.random.Generator, special: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows are ``special``: a hypergeometric number for tables of any size.

    Its probabilities are built up from the mean outwards, as far as they count in double precision.
    """
    total = special + others
    mean = drawn * special / total
    width = 12 * (mean * others / total * (total - drawn) / max(total - 1, 1)) ** 0.5 + 12
    k = np.arange(max(0, drawn - others, int(mean - width)), min(special, drawn, int(mean + width)) + 1, dtype=float)
    steps = np.log(special - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(others - drawn + k[1:])
    log_odds = np.append(0, np.cumsum(steps))
    chances = np.cumsum(np.exp(log_odds - log_odds.max()))
    return int(k[np.searchsorted(chances, rng.random() * chances[-1], side="right")])


def draw_shares(rng: np.random.Generator, due: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` rows each shard gets if ``due`` rows are due to each."""
    if due.sum() <= LARGEST_DRAW:
        return rng.multivariate_hypergeometric(due, drawn, method="marginals")
    shares, left = np.zeros_like(due), int(due.sum())
    for i, n in enumerate(due.tolist()):
        shares[i] = draw_share(rng, n, left - n, drawn) if drawn and n else 0
        left, drawn = left - n, drawn - int(shares[i])
    return shares


def even_sizes(rows: int, shards: int) -> np.ndarray:
    """Sizes of ``shards`` shards that differ by one at most."""
    return (rows + np.arange(shards)[::-1]) // shards


def split_partitions(before: np.ndarray, due: np.ndarray, seed: int, most: int | None = None) -> list[tuple[int, int, np.ndarray]]:
    """``(first, end, due)`` for runs of partitions of at most ``most`` rows: what they owe to each shard together.

    ``before`` counts the rows before each partition, and at last all rows.
    """
    open_runs, done = [(0, len(before) - 1, due)], []
    while open_runs:
        first, end, owed = open_runs.pop()
        if end - first < 2 or owed.sum() <= (LARGEST_DRAW if most is None else most):
            done.append((first, end, owed))
            continue
        middle, left = _halve(before, first, end, owed, seed)
        open_runs += [(middle, end, owed - left), (first, middle, left)]
    return done


def _halve(before: np.ndarray, first: int, end: int, due: np.ndarray, seed: int) -> tuple[int, np.ndarray]:
    middle = (first + end) // 2
    return middle, draw_shares(np.random.default_rng([seed, first, end]), due, int(before[middle] - before[first]))


def partition_line(before: np.ndarray, run: tuple[int, int, np.ndarray], partition: int, seed: int) -> np.ndarray:
    """The rows that one partition of a ``run`` owes each shard."""
    first, end, due = run
    while end - first > 1:
        middle, left = _halve(before, first, end, due, seed)
        first, end, due = (first, middle, left) if partition < middle else (middle, end, due - left)
    return due


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (its place there, from 0 without gaps).

    Shard sizes differ by one row at most, whatever the rows hold: repeated rows, null keys
    and long texts are dealt like any others.  With fewer rows than shards some stay empty.  The
    driver sees two numbers per partition and no rows.  Columns called ``shard`` or ``slot`` are
    replaced.
    """
    rows = rows.drop("shard", "slot")
    place, bucket, before, mixed = (free_name(rows, c) for c in ("place", "bucket", "before", "mixed"))
    placed = written(rows.withColumn(place, F.monotonically_increasing_id()))  # partition number and row number
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in rows.schema if isinstance(f.dataType, T.StringType | T.BinaryType)]
    sizes = placed.groupBy(F.shiftright(place, 33)).agg(F.count("*"), F.sum(sum(texts, F.lit(0)).cast("long"))).collect()
    sizes.sort()
    parts, total = np.array([r[0] for r in sizes]), sum(r[1] for r in sizes)
    ahead = np.cumsum([0, *(r[1] for r in sizes)])
    runs = split_partitions(ahead, even_sizes(total, shards), seed)
    # Two numbers for each partition, and for each run of up to 10^9 rows one per shard.
    shared = rows.sparkSession.sparkContext.broadcast((parts, ahead, runs))
    schema = T.StructType([*placed.schema.fields, T.StructField("shard", T.IntegerType())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, ahead, runs = shared.value
        last, order = -1, np.zeros(0, np.int32)
        for batch in batches:
            places = batch.column(place).to_numpy()
            owners, shard = places >> 33, np.zeros(len(places), np.int32)
            for part in np.unique(owners).tolist():  # a task may read the rows of several partitions
                if part != last:
                    at = int(np.searchsorted(parts, part))
                    run = next(r for r in runs if r[0] <= at < r[1])
                    last, order = part, np.repeat(np.arange(shards, dtype=np.int32), partition_line(ahead, run, at, seed))
                    np.random.default_rng([seed, part]).shuffle(order)
                mine = owners == part
                shard[mine] = order[places[mine] & ((1 << 33) - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard)], names=schema.names)

    buckets = max(1, total // shards // ROWS_PER_SORT, sum(r[2] for r in sizes) // shards // BYTES_PER_SORT)
    dealt = placed.mapInArrow(deal, schema).withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), place), F.lit(buckets)))
    earlier = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", bucket).agg(F.count("*").alias(mixed))
    starts = counts.select("shard", bucket, F.coalesce(F.sum(mixed).over(earlier), F.lit(0)).alias(before))
    again = Window.partitionBy("shard", bucket).orderBy(F.xxhash64(F.lit(seed + 1), place), place)
    ranked = dealt.withColumn(mixed, F.row_number().over(again) - 1)
    slotted = ranked.join(starts, ["shard", bucket])
    return slotted.select(*rows.columns, "shard", (F.col(before) + F.col(mixed)).alias("slot"))
