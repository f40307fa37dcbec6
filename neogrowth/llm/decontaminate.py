"""Finding benchmark items inside documents, word window by word window.

Every item is cut into windows of consecutive words.  A document holds a window only if it
holds the window's rarest shingle, so that shingle alone is looked up.  Documents first drop the
shingles that miss a bit map of all looked-up ones (a few megabytes, whatever the size of the
benchmark); the rest are joined, checked for room on both sides, and compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from neogrowth.llm.tables import cut, text_key, without_listed

WINDOW_WORDS, SHINGLE_WORDS = 10, 3
# Digits, letters and everything beyond ASCII belong to words; A-Z are lower-cased.
WORD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
MAP_BITS = 1 << 25


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(WORD).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, as signed integers."""
    runs = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.fromiter(map(xxh64_intdigest, runs, repeat(size)), np.uint64).view(np.int64)


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Two tables: ``(item_id, words)`` with every window of every item, and each window's rarest shingle.

    An item of fewer than ``size`` words is one window; one without words has none.  The second table has
    a row ``(words, length, shingle, size, at)`` per distinct window.  Rarity is judged by the number of windows
    that share a shingle, so neighbouring windows mostly agree on theirs.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = words_of(text.as_py())
                length = min(size, len(words))
                hashes = shingle_hashes(words, min(SHINGLE_WORDS, length)) if length else []
                per_window = length - min(SHINGLE_WORDS, length) + 1
                for i in range(len(words) - length + 1 if length else 0):
                    said = b" ".join(words[i : i + length]).decode(errors="replace")
                    rows.append((item, said, length, hashes[i : i + per_window].tolist()))
            columns = zip(*rows) if rows else ((),) * 4
            types = pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["item_id", "words", "length", "shingles"])

    texts = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    every = cut(texts.mapInArrow(windows, "item_id string, words string, length int, shingles array<long>").distinct())
    parts = every.dropDuplicates(["words"]).select("words", "length", F.posexplode("shingles").alias("at", "shingle"))
    shared = parts.groupBy("shingle").agg(F.count("*").alias("windows"))
    rarest = parts.join(shared, "shingle").groupBy("words", "length").agg(F.min(F.struct("windows", "shingle", "at")).alias("key"))
    width = F.least(F.lit(SHINGLE_WORDS), "length").alias("size")
    return every.select("item_id", "words"), rarest.select("words", "length", "key.shingle", width, "key.at")


def possible_places(docs: DataFrame, keys: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words`` and ``places`` for its last column, the text: where a looked-up shingle may stand, and the words around it."""
    slot = F.pmod("shingle", F.lit(MAP_BITS)) + 1  # Spark numbers the bits of its bitmaps from 1
    maps = keys.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot))).collect()
    bits = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for bucket, part in maps:
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    sizes = [r[0] for r in keys.select("size").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(bits.ravel())
    place = pa.struct([("shingle", pa.int64()), ("start", pa.int32()), ("before", pa.int32()), ("around", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            counts, found = [], []
            for text in batch.columns[-1].cast(pa.binary()):
                words, places = words_of(text.as_py()), []
                for width in sizes:
                    hashes = shingle_hashes(words, width)
                    slot = hashes & (MAP_BITS - 1)
                    for i in np.flatnonzero(known[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).tolist():
                        first = max(0, i - size + width)
                        around = b" ".join(words[first : i + size]).decode(errors="replace")
                        places.append({"shingle": int(hashes[i]), "start": i, "before": i - first, "around": around})
                counts.append(len(words))
                found.append(places)
            columns = [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(found, pa.list_(place))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    kind = T.StructType.fromDDL("n_words long, places array<struct<shingle long, start int, before int, around string>>")
    schema = T.StructType(docs.schema.fields[:-1] + kind.fields)
    return docs.mapInArrow(scan, schema)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """One row per document: id, ``text_key``, ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window of a benchmark item, ``items`` lists the
    items concerned, as sorted strings.  Null texts have no words, repeated rows are judged one by one, and
    an empty benchmark contaminates nothing.  ``text_key`` is a hash of the text.
    """
    items, keys = benchmark_windows(benchmark, size)
    keys = cut(keys)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_key(text).alias("text_key"), text)
    scanned = cut(possible_places(rows, keys, size))
    places = scanned.select("row", F.inline("places"))
    said = F.slice(F.split("around", " "), F.col("before") - F.col("at") + 1, F.col("length"))
    fits = (F.col("before") >= F.col("at")) & (F.array_join(F.when(F.col("before") >= F.col("at"), said), " ") == F.col("words"))
    hits = places.join(keys, "shingle").filter(fits).select("row", "words", (F.col("start") - F.col("at")).alias("first"), "length")
    hits = cut(hits)
    end = F.col("first") + F.col("length")
    covered = F.max(end).over(Window.partitionBy("row").orderBy("first", "length").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), end - F.greatest("first", F.coalesce(covered, F.lit(0))))
    lengths = hits.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    concerned = hits.select("row", "words").distinct().join(items, "words").select("row", "item_id").distinct()
    named = concerned.groupBy("row").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    return (
        scanned.drop("places")
        .join(lengths, "row", "left")
        .join(named, "row", "left")
        .select(
            F.col("id").alias(id_col),
            "text_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item; all columns stay."""
    found = find_benchmark_items(docs, benchmark, id_col, text_col)
    return without_listed(docs, found.filter("contaminated"), id_col, text_col)
