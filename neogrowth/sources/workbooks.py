"""Feeding and weaning spreadsheets.

``typed_sheet`` turns exported sheet rows (every cell text) into a typed table
keyed by site and patient code.  ``read_xlsx_folder`` produces those rows from
a folder of ``.xlsx`` workbooks: each task opens whole workbooks (one file per
record of the binary-file source), so the work spreads over the cluster one
workbook at a time.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neogrowth.functions.numbers import parse_decimal, parse_integer, sentinel_to_null
from neogrowth.sources.schemas import SHEET_CELLS, SHEET_KEYS, SHEET_VARIABLES


def sheet_without_sentinels(cells: DataFrame) -> DataFrame:
    """Replace the spreadsheet null sentinel by null in every text column; other cells unchanged."""
    return cells.select(*[
        sentinel_to_null(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f.name)
        for f in cells.schema.fields
    ])


def typed_keys(cells: DataFrame) -> DataFrame:
    """``workbook``, ``sheet_row`` and the two business-key cells as 64-bit integers, truncated toward zero."""
    return cells.select("workbook", "sheet_row",
                        *[parse_integer(F.col(k)).alias(k) for k in SHEET_KEYS])


def typed_sheet(cells: DataFrame) -> DataFrame:
    """Typed sheet rows: keys as integers, the nine variables as doubles; unparseable cells become null.

    Repeated keys stay as separate rows; deciding what they mean is left to the join.
    """
    return cells.select(
        "workbook",
        "sheet_row",
        *[parse_integer(F.col(k)).alias(k) for k in SHEET_KEYS],
        *[parse_decimal(F.col(v)).alias(v) for v in SHEET_VARIABLES],
    )


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(cell_ref: str) -> int:
    letters = re.match(r"[A-Z]+", cell_ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _cell_text(cell, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def _first_sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        first = workbook.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
                      for si in strings.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(book.read(sheet_path))
        for row in sheet.iter(f"{{{_NS['m']}}}row"):
            number = int(row.get("r"))
            values: dict[int, str | None] = {}
            for position, cell in enumerate(row.findall("m:c", _NS)):
                ref = cell.get("r")
                values[_column_index(ref) if ref else position] = _cell_text(cell, shared)
            width = max(values) + 1 if values else 0
            yield number, [values.get(i) for i in range(width)]


def _workbook_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    wanted = SHEET_KEYS + SHEET_VARIABLES
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            name = posixpath.basename(path)
            header: dict[str, int] | None = None
            for number, cells in _first_sheet_rows(content):
                if header is None:
                    header = {str(c).strip(): i for i, c in enumerate(cells) if c is not None}
                    continue
                record = {"workbook": name, "sheet_row": number}
                for col in wanted:
                    i = header.get(col)
                    record[col] = cells[i] if i is not None and i < len(cells) else None
                out.append(record)
        yield pd.DataFrame(out, columns=SHEET_CELLS.fieldNames())


def read_xlsx_folder(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder``, cells as text, row 1 taken as the header.

    The result has the exported-row shape (``workbook``, ``sheet_row``, the two
    key cells and the nine variable cells) that ``typed_sheet`` accepts.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .load(folder).select("path", "content"))
    return files.mapInPandas(_workbook_rows, schema=SHEET_CELLS)
