"""Tokenising documents and packing them into sequences of a fixed number of tokens.

All pieces of one length are interchangeable, so the packing is planned on the number of
pieces of each length: at most as many numbers as a sequence has tokens, whatever the size of
the corpus.  The plan says which ranks of each length go where; pieces then look up their own
place, in parallel.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from neogrowth.llm.tables import cut, free_name, written

# The split pattern and the special token that belong to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
VOCABULARY, DEFINITION = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
# Tokens that a task gathers before it hands them on.
TOKENS_PER_BATCH = 2_000_000
# Pieces of one length that one sort numbers.
PIECES_PER_SORT = 1_000


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


@lru_cache(maxsize=2)
def _tokenizer(definition: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(definition)


def tokenise(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, ``piece``, ``start``, ``length`` and ``tokens``.

    Every document ends with token 0; a null or empty text is that token alone.  Only longer
    documents are cut, into full pieces but for the first.  ``start`` counts the document's tokens
    before the piece; ``tokens`` holds little-endian unsigned 32-bit ids.  ``tokenizer_dir``
    (default: the environment variable TOKENIZER_DIR) holds the vocabulary files.

    The quick encoder cannot split runs of about a million white-space characters; such a text goes through the
    slower one, which gives the same ids.
    """
    files = []
    for name in (VOCABULARY, DEFINITION):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    shared = docs.sparkSession.sparkContext.broadcast(files)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, tokens binary"
    names = [id_col, "piece", "start", "length", "tokens"]

    def encode(text: str) -> np.ndarray:
        vocabulary, definition = shared.value
        try:
            return _encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(_tokenizer(definition).encode(text, add_special_tokens=False).ids)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py()), END_OF_DOCUMENT).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(key, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held > TOKENS_PER_BATCH:
                    yield _batch(rows, batch.schema.field(0).type, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, batch.schema.field(0).type, names)

    return docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(pieces, schema)


def _batch(rows: list[tuple], key: pa.DataType, names: list[str]) -> pa.RecordBatch:
    types = [key, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Where pieces go, given how many there are of each length: ``(length, first rank, first sequence, offset)``.

    The pieces of a length from ``first rank`` to the next entry of that length lie at ``offset``
    of consecutive sequences from ``first sequence`` on.

    At most two pieces above a third of the capacity share a sequence.  From the longest down, each
    takes the longest remaining one that fits.  Shorter pieces, again from the longest down, go to the
    tightest gap that holds them, and open a new sequence only where there is none.
    """
    plan: list[tuple[int, int, int, int]] = []
    left, ranks = {k: n for k, n in counts.items() if n}, defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs (first sequence, sequences)
    open_gaps: list[int] = []
    sequences = 0

    def put(length: int, first: int, n: int, offset: int) -> None:
        plan.append((length, ranks[length], first, offset))
        ranks[length] += n

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((first, n))

    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        other = large[at] if at >= 0 else 0
        if other == longest and left[longest] == 1:
            other = large[at - 1] if at > 0 else 0
        n = left[longest] // 2 if other == longest else min(left[longest], left[other]) if other else left[longest]
        put(longest, sequences, n, 0)
        if other:
            put(other, sequences, n, longest)
        leave(capacity - longest - other, sequences, n)
        sequences += n
        for k in (longest, other) if other else (longest,):
            left[k] -= n
        large = [k for k in large if left[k]] if not left[longest] or (other and not left[other]) else large

    for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(open_gaps, length)
            if at < len(open_gaps):
                gap = open_gaps[at]
                first, room = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps.pop(at)
            else:
                gap, first, room = capacity, sequences, -(-todo // (capacity // length))
                sequences += room
            each = gap // length
            full = min(room, todo // each)
            for i in range(each if full else 0):
                put(length, first, full, capacity - gap + i * length)
            leave(gap - each * length, first, full)
            todo -= full * each
            first, room = first + full, room - full
            if room and todo:  # fewer pieces are left than one sequence holds
                for i in range(todo):
                    put(length, first, 1, capacity - gap + i * length)
                leave(gap - todo * length, first, 1)
                first, room, todo = first + 1, room - 1, 0
            leave(gap, first, room)
    return plan


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their place in sequences of ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity``; all its columns are carried along, and the
    two result columns replace any of that name.  Sequences are filled from offset 0 without gaps.
    Repeated rows are packed like any others; an empty table gives an empty result.
    """
    kept = pieces.drop("sequence_id", "offset")
    row, rank, chunk, n, before, spot = (free_name(kept, c) for c in ("row", "rank", "chunk", "n", "before", "spot"))
    rows = written(kept.withColumn(row, F.monotonically_increasing_id()))
    sizes = cut(rows.groupBy("length").agg(F.count("*").alias(n)))  # a row for each length at most
    plan = sorted(plan_sequences({r[0]: r[1] for r in sizes.collect()}, capacity))
    lengths, ranks, firsts, offsets = np.array(plan, np.int64).reshape(-1, 4).T
    starts = (lengths << 48) + ranks

    @F.arrow_udf("sequence_id long, offset long")
    def look_up(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = (length.to_numpy() << 48) + rank.to_numpy()
        at = np.searchsorted(starts, key, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(firsts[at] + key - starts[at]), pa.array(offsets[at])], ["sequence_id", "offset"])

    # Frequent lengths are numbered in chunks, so that none of them has to be sorted in one task.
    chunks = F.ceil(F.col(n) / PIECES_PER_SORT)
    dealt = rows.join(F.broadcast(sizes), "length").withColumn(chunk, F.pmod(F.xxhash64(row), chunks)).drop(n)
    earlier = Window.partitionBy("length").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("length", chunk).agg(F.count("*").alias(n))
    begins = counts.select("length", chunk, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(before))
    numbered = dealt.withColumn(rank, F.row_number().over(Window.partitionBy("length", chunk).orderBy(row)) - 1)
    placed = numbered.join(begins, ["length", chunk]).withColumn(spot, look_up(F.col("length"), F.col(before) + F.col(rank)))
    return placed.select(*kept.columns, F.col(f"{spot}.sequence_id"), F.col(f"{spot}.offset"))
