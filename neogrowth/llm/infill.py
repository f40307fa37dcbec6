"""Fill-in-the-middle training texts: a document's middle part moves behind its prefix and suffix.

Cuts fall between units: runs of letters, and all other characters one by one.  A text is counted
in blocks of fixed size, and a Fenwick tree over the blocks leads from a number of units to the block
that holds the cut, so that only this block is searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Bytes of text that one leaf of the tree counts.
BLOCK = 4096
# Bytes of text that a task gathers before it hands them on.
BYTES_PER_BATCH = 16 << 20


def fenwick(counts: list[int]) -> list[int]:
    """A Fenwick tree: entry i, from 1 on, holds the sum of the ``i & -i`` counts that end with the i-th."""
    tree = [0, *counts]
    for i in range(1, len(tree)):
        above = i + (i & -i)
        if above < len(tree):
            tree[above] += tree[i]
    return tree


class UnitIndex:
    """The units and characters of a UTF-8 text, counted by block."""

    def __init__(self, text: bytes, block: int = BLOCK):
        data = np.frombuffer(text, np.uint8)
        letter = (data | 32) - np.uint8(97) < 26
        self.block = block
        self.characters = (data & 0xC0) != 0x80  # where a character starts
        self.units = self.characters.copy()  # where a unit starts
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        firsts = range(0, len(data), block)
        counts = [[int(np.count_nonzero(marks[i : i + block])) for i in firsts] for marks in (self.units, self.characters)]
        self.total = sum(counts[0])
        self.trees = [fenwick(c) for c in counts]

    def cut(self, units: int) -> tuple[int, int]:
        """The number of bytes and of characters in the first ``units`` units."""
        by_unit, by_character = self.trees
        at, characters, step = 0, 0, 1 << len(by_unit).bit_length()
        while step:  # towards the block in which the next unit starts
            if at + step < len(by_unit) and by_unit[at + step] <= units:
                at += step
                units -= by_unit[at]
                characters += by_character[at]
            step >>= 1
        first = at * self.block
        starts = np.flatnonzero(self.units[first : first + self.block])
        if not len(starts):
            return len(self.units), characters
        inside = int(starts[units])
        return first + inside, characters + int(np.count_nonzero(self.characters[first : first + inside]))


def draws(key: str) -> list[int]:
    """Four numbers of 32 bits that depend on ``key`` alone."""
    digits = sha256(key.encode()).hexdigest()
    return [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]


def infill(text: bytes, key: str, percent: int = 90, suffix_first: int = 20) -> tuple[bytes, int, str, int | None, int | None]:
    """The training text of a document, its number of units, its form, and the characters of its prefix and middle.

    ``percent`` of all keys move the middle to the end; of these, ``suffix_first`` percent put the suffix in front
    (``spm``) instead of the prefix (``psm``).  The others, empty texts and texts that hold a marker stay ``plain``.
    """
    index = UnitIndex(text)
    first, second, moved, order = draws(key)
    if not text or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)) or moved % 100 >= percent:
        return text, index.total, "plain", None, None
    (start, before), (end, until) = sorted(index.cut(n % (index.total + 1)) for n in (first, second))
    prefix, middle, suffix = PREFIX.encode() + text[:start], MIDDLE.encode() + text[start:end], SUFFIX.encode() + text[end:]
    if order % 100 < suffix_first:
        return suffix + prefix + middle, index.total, "spm", before, until - before
    return prefix + suffix + middle, index.total, "psm", before, until - before


def restored(output: Column, form: Column) -> Column:
    """The document that a training text was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    prefix, suffix = F.when(form == "psm", 1).otherwise(2), F.when(form == "psm", 2).otherwise(1)
    return F.when(form == "plain", output).otherwise(F.concat(F.get(parts, prefix), F.get(parts, F.lit(3)), F.get(parts, suffix)))


def fill_in_middle(
    docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``output`` (the training text), ``n``, ``form``, ``prefix_chars`` and ``middle_chars``.

    See ``infill``.  The cuts depend on the seed and the id alone, so a rerun gives the same texts.  Null texts count
    as empty, and a null id as an empty one.  Repeated rows are treated alike, other columns play no part,
    and an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, output string, n long, form string, prefix_chars long, middle_chars long"
    names = [id_col, "output", "n", "form", "prefix_chars", "middle_chars"]
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rows, held = 0, [], 0
            for i, (name, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).cast(pa.binary()))):
                rows.append(infill(text.as_py(), name, percent, suffix_first))
                held += len(rows[-1][0])
                if held > BYTES_PER_BATCH or i == batch.num_rows - 1:
                    types = pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()
                    output, *others = (pa.array(c, t) for c, t in zip(zip(*rows), types))
                    ids = batch.column(0).slice(first, len(rows))
                    yield pa.RecordBatch.from_arrays([ids, output.cast(pa.string()), *others], names=names)
                    first, rows, held = i + 1, [], 0

    return docs.select(id_col, key, F.coalesce(F.col(text_col), F.lit(""))).mapInArrow(cut, schema)
