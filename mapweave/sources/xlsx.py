"""Excel workbooks (first sheet) read into layer features by the CSV rules.

Each workbook is one binary row (``binaryFile`` or a table column); the
task that holds it opens it with the standard ``zipfile`` and XML modules
and passes on the first sheet's rows as text cells, a few workbooks at a
time.  Then the same coordinate and WKT rules as CSV uploads apply.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mapweave.sources.uploads import features_from_rows, number_features

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _text(item: ET.Element) -> str:
    """Text of a string cell, plain or in formatted runs, without its reading aid."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in item.findall(path, _NS))


def _number(text: str) -> str:
    """A numeric cell written out without an exponent, as a CSV export has it."""
    try:
        return format(Decimal(text.strip()), "f")
    except InvalidOperation:
        return text


def sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cells of the first sheet as text, row by row (missing cells and errors are NULL)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append(_text(si))
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
        out = []
        for row in sheet.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                m = _REF.match(c.get("r", ""))
                col = _column_index(m.group(1)) if m else len(cells)
                kind = c.get("t")
                if kind == "inlineStr":
                    inline = c.find("m:is", _NS)
                    text = None if inline is None else _text(inline)
                else:
                    v = c.find("m:v", _NS)
                    text = None if v is None or kind == "e" else v.text
                    if kind == "s" and text is not None:
                        text = shared[int(text)]
                    elif kind in (None, "n") and text is not None:
                        text = _number(text)
                cells[col] = text
            width = max(cells) + 1 if cells else 0
            out.append([cells.get(i) for i in range(width)])
        return out


# What damaged or foreign files raise: no archive, missing or broken members, references to nothing.
UNREADABLE = (zipfile.BadZipFile, zlib.error, KeyError, IndexError, AttributeError, ET.ParseError, ValueError, EOFError, NotImplementedError)


CELLS_AT_ONCE = 50_000
"""Cells that a task holds as Python objects before it passes them on."""


def sheet_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``upload_id`` and ``rows`` of workbooks given as ``upload_id`` and ``content``, in batches of few cells."""
    kind = pa.list_(pa.list_(pa.string()))
    for batch in batches:
        start, rows, cells = 0, [], 0
        for i, blob in enumerate(batch.column("content")):
            try:
                rows.append(sheet_rows(blob.as_py()) if blob.is_valid else None)
            except UNREADABLE:
                rows.append(None)
            cells += sum(map(len, rows[-1] or []))
            if cells >= CELLS_AT_ONCE or i + 1 == batch.num_rows:
                yield pa.record_batch([batch.column("upload_id").slice(start, len(rows)), pa.array(rows, kind)], ["upload_id", "rows"])
                start, rows, cells = i + 1, [], 0


def first_sheets(workbooks: DataFrame, key: str = "upload_id", content: str = "content") -> DataFrame:
    """``upload_id`` and ``rows`` of each workbook's first sheet; null if it can't be read."""
    files = workbooks.select(F.col(key).alias("upload_id"), F.col(content).alias("content"))
    rows = T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType())))
    return files.mapInArrow(sheet_batches, T.StructType([files.schema["upload_id"], rows]))


def sheet_features(sheets: DataFrame) -> DataFrame:
    """Features of sheets by the CSV rules, with their geometry ``g``.

    Missing cells at the end of a row count as empty, and cells beyond the header are left out.
    """
    t = sheets.where(F.size("rows") >= 1).select("upload_id", F.get("rows", F.lit(0)).alias("header"),
                                                 F.posexplode(F.slice("rows", 2, F.size("rows"))).alias("pos", "f"))
    n = F.size("header")
    cells = F.transform(F.col("header"), lambda _, i: F.get(F.col("f"), i))
    return features_from_rows(t.select("upload_id", (F.col("pos") + 1).cast("int").alias("feature_no"), "header",
                                       n.alias("n_header"), n.alias("n_fields"), cells.alias("f")))


def xlsx_features(workbooks: DataFrame, key: str = "upload_id", content: str = "content") -> DataFrame:
    """Layer features of the first sheet of each workbook; unreadable workbooks give none."""
    return number_features(sheet_features(first_sheets(workbooks, key, content)))


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Workbook files of a folder (or glob) as (upload_id = file path, content) rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path) \
        .select(F.col("path").alias("upload_id"), "content")
