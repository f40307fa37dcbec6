"""Exact deduplication that keeps frequent texts out of the shuffle.

A text that fills a large share of the corpus (an error page, a licence) would send
all its rows to one task.  Misra-Gries counters, kept per partition and merged, name
the few digests that can be that frequent.  Their true counts and winners fit in a
broadcast, which settles their rows where they are; all other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neogrowth.llm.tables import ascii_lower, cut, free_name

# Digests above this share of the rows are settled by broadcast, so at most 1,000 are.
FREQUENT_SHARE = 0.001
# Tasks over which the rows of one other digest are spread.
SPREAD = 16


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(text), 256)


def frequent_winners(digests: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """The digests that may exceed ``share`` of the rows, with their true count and largest ``place``.

    ``digests`` has columns ``digest`` and ``place``.  Spark's ``freqItems`` is the
    Misra-Gries counter with mergeable summaries: it misses no digest above ``share`` and
    returns at most ``1 / share`` of them, so the result can be broadcast at any corpus size.
    """
    named = digests.stat.freqItems(["digest"], share).select(F.explode("digest_freqItems").alias("digest"))
    counted = (
        digests.join(F.broadcast(named), "digest")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("place").alias("winner"))
    )
    return cut(counted.filter("copies > 1"))


def mark_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = FREQUENT_SHARE
) -> DataFrame:
    """One row per document: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays; null ids rank lowest.  When that id
    itself is repeated, exactly one of its rows is ``kept``.  Null texts count as empty, and an
    empty table gives an empty result.  Other columns of ``docs`` play no part.
    """
    rows = cut(
        docs.select(
            F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("place"),
            text_digest(F.col(text_col)).alias("digest"),
        )
    )
    seen = rows.join(F.broadcast(frequent_winners(rows, share)), "digest", "left")
    frequent = seen.filter("winner IS NOT NULL")
    others = seen.filter("winner IS NULL").select("digest", "place", F.pmod(F.xxhash64("place"), F.lit(SPREAD)).alias("part"))
    groups = others.groupBy("digest").agg(F.count("*").alias("copies"), F.max("place").alias("winner")).filter("copies > 1")
    everywhere = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    matched = others.join(everywhere, ["digest", "part"], "left").drop("part")
    alone = {"copies": F.coalesce("copies", F.lit(1)).cast("long"), "winner": F.coalesce("winner", "place")}
    return frequent.unionByName(matched.withColumns(alone)).select(
        F.col("place.id").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place.row") == F.col("winner.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = FREQUENT_SHARE
) -> DataFrame:
    """``docs`` without the rows that ``mark_duplicates`` would not keep; all columns stay.

    Copies of frequent texts go before the shuffle; one row of each remaining digest is
    then chosen by rank, which Spark also applies within each partition before shuffling.
    """
    digest, winner, rank = (free_name(docs, c) for c in ("digest", "winner", "rank"))
    keyed = docs.withColumn(digest, text_digest(F.col(text_col)))
    places = cut(keyed.select(F.col(digest).alias("digest"), F.struct(F.col(id_col).alias("id")).alias("place")))
    winners = frequent_winners(places, share).select(F.col("digest").alias(digest), F.col("winner").alias(winner))
    left = keyed.join(F.broadcast(winners), digest, "left").filter(
        F.col(winner).isNull() | F.col(f"{winner}.id").eqNullSafe(F.col(id_col))
    )
    order = Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last())
    chosen = left.withColumn(rank, F.row_number().over(order)).filter(F.col(rank) == 1)
    return chosen.select(*docs.columns)
