"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are cut into six blocks.  Two fingerprints that differ in at
most three bits leave at least three blocks untouched, so they meet in at least one of the
20 tables that index three blocks each (about 32 bits: few chance meetings even among
billions of fingerprints).  Each meeting is then verified by its bit distance.

Texts from one template can crowd a table's entry, where comparing all pairs would take quadratic time.  There, each
fingerprint looks up the few thousand fingerprints within reach instead.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from neogrowth.llm.tables import cut, text_key, without_listed
from neogrowth.operators.components import connected_components

HASH_SEED = 42
# Fingerprints in one entry above which looking up neighbours is cheaper than comparing all pairs.
CROWDED = 2_000


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of one UTF-8 text: the majority of each bit over its word shingles.

    A-Z are lower-cased and words end at ASCII white space.  Repeated shingles count each time;
    a text shorter than a shingle is one shingle, and one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        pieces = iter([b" ".join(words)])
    else:
        pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):  # a very long text must not need 64 bytes a word at once
        part = hashes[i : i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a text column as a signed 64-bit integer; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_buffer().to_pybytes(), shingle) for t in texts.cast(pa.binary())), pa.int64())

    return of(F.coalesce(text, F.lit("")))


def block_masks(max_bits: int = 3, blocks: int = 6) -> list[int]:
    """Signed 64-bit masks, one for each choice of the ``blocks - max_bits`` blocks that a close pair shares."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def bit_flips(masks: list[int], max_bits: int) -> list[tuple[int, int]]:
    """``(table, flip)`` for every way to change 1 to ``max_bits`` bits, with the first table whose mask it leaves untouched."""
    flips = [sum(1 << b for b in bits) for n in range(1, max_bits + 1) for bits in combinations(range(64), n)]
    tables = ((next(i for i, m in enumerate(masks) if not flip & m), flip) for flip in flips)
    return [(i, flip - (1 << 64) if flip >> 63 else flip) for i, flip in tables]


def close_pairs(prints: DataFrame, max_bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """``(a, b)``, a < b: every pair of distinct ``prints.print`` values at ``max_bits`` or fewer differing bits, once."""
    masks = block_masks(max_bits)
    keys = F.array(*(F.struct(F.lit(i).alias("block"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))
    keyed = prints.select("print", F.inline(keys))
    crowds = cut(keyed.groupBy("block", "bits").agg(F.count("*").alias("n")).filter(F.col("n") > crowded).drop("n"))
    sparse = keyed.join(crowds, ["block", "bits"], "left_anti")
    a, b = sparse.withColumnRenamed("print", "a"), sparse.withColumnRenamed("print", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # A close pair can meet in several tables; the first of them reports it.
    agree = F.transform(F.array(*map(F.lit, masks)), lambda m: differ.bitwiseAND(m) == 0)
    first = F.array_position(agree, F.lit(True)) == F.col("block") + 1
    compared = a.join(b, ["block", "bits"]).filter((F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits) & first).select("a", "b")
    if crowds.isEmpty():
        return compared
    flips = prints.sparkSession.createDataFrame(bit_flips(masks, max_bits), "block int, flip long")
    within = keyed.join(crowds, ["block", "bits"], "left_semi").join(F.broadcast(flips), "block")  # 43,744 flips of up to 3 bits
    reached = within.select(F.col("print").alias("a"), F.col("print").bitwiseXOR(F.col("flip")).alias("b")).filter("a < b")
    return compared.union(reached.join(prints.select(F.col("print").alias("b")), "b", "left_semi").select("a", "b"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: id, ``text_key``, ``print``, ``component_id`` and ``kept``.

    Documents are linked when their fingerprints differ in ``max_bits`` or fewer bits, and
    grouped over chains of links.  ``component_id`` is the smallest id in the group (null when all
    are null).  One document of each group is ``kept``: that with the smallest id, then the
    smallest ``text_key`` (a hash of the text); rows equal in both stay together.  Null texts
    count as empty, all texts without words share fingerprint zero.
    """
    rows = cut(
        docs.select(
            F.col(id_col).alias("id"),
            text_key(F.col(text_col)).alias("text_key"),
            simhash(F.col(text_col), shingle).alias("print"),
        )
    )
    rank = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    classes = cut(rows.groupBy("print").agg(F.min(rank).alias("first")))
    # Linking the first documents of the classes makes the root of a component the document that stays.
    pairs = close_pairs(classes.select("print"), max_bits)
    ends = [classes.select(F.col("print").alias(end), F.col("first").alias(f"first_{end}")) for end in "ab"]
    links = pairs.join(ends[0], "a").join(ends[1], "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "first")
    labels = classes.join(roots, "first", "left").select("print", F.coalesce("root", "first").alias("best"))
    return rows.join(labels, "print").select(
        F.col("id").alias(id_col),
        "text_key",
        "print",
        F.col("best.id").alias("component_id"),
        (rank == F.col("best")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, max_bits)
    return without_listed(docs, groups.filter(~F.col("kept")), id_col, text_col)
