"""Logger workbook exports (``.xlsx``) read as a distributed scan.

A logger's export is a workbook whose ``Data`` sheet has one header row and
then one row per sample: the export's ``#`` row number, the logger's
wall-clock date-time and the temperature. Spark has no workbook source, so
the files are listed with the ``binaryFile`` source (one row per file, spread
over tasks) and each workbook is decoded inside its task with the standard
library (a workbook is a zip of XML parts). Every decoded sheet row becomes a
DataFrame row, so everything after the scan is ordinary Spark.

Date-times stored as spreadsheet serial days are converted at millisecond
precision, so on-minute times stay exactly on the minute; text date-times are
parsed by pandas. Rows that lack a time or temperature come out with NULLs, to be held
back by the cleaning step with a reason; rows without any content are left out.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SHEET = "Data"
WORKBOOK_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line", LongType()),
        StructField("row_no", LongType()),
        StructField("local_time", TimestampNTZType()),
        StructField("temp_c", DoubleType()),
    ]
)
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_SERIAL_EPOCH = pd.Timestamp("1899-12-30")
# Two centuries; numbers beyond that are no times.
_LONGEST_MS = 200 * 366 * 86_400_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _sheet_part(book: zipfile.ZipFile, sheet: str) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    for node in workbook.iter(f"{_MAIN}sheet"):
        if node.get("name") == sheet:
            target = targets[node.get(f"{_REL}id")].lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError(f"no sheet named {sheet!r}")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _cell_value(cell: ElementTree.Element, strings: list[str]):
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return strings[int(v.text)]
    if kind in ("str", "e"):
        return v.text
    return float(v.text)


def _to_times(values: list, resolution_ms: int) -> pd.Series:
    serial = pd.Series([v if isinstance(v, float) else None for v in values], dtype="float64")
    text = pd.Series([v if isinstance(v, str) else None for v in values], dtype="object")
    ms = (serial * (86_400_000 / resolution_ms)).round() * resolution_ms
    ms = ms.where(ms.abs() < _LONGEST_MS)
    times = _SERIAL_EPOCH + pd.Series(ms.fillna(0).astype("int64").astype("timedelta64[ms]")).where(ms.notna())
    parsed = pd.to_datetime(text, errors="coerce", format="mixed")
    return times.astype("datetime64[ns]").fillna(parsed.astype("datetime64[ns]"))


def _to_number(value) -> float | None:
    if value is None or value == "":
        return None
    try:
        return float(value)
    except ValueError:
        return None


def decode_workbook(path: str, content: bytes, sheet: str = SHEET, resolution_ms: int = 1) -> pd.DataFrame:
    """Rows of one workbook's sheet: ``path, line, row_no, local_time, temp_c``.

    ``line`` is the row of the sheet. Serial date-times are rounded to ``resolution_ms``.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        rows = []
        with book.open(_sheet_part(book, sheet)) as part:
            for _, node in ElementTree.iterparse(part):
                if node.tag != f"{_MAIN}row":
                    continue
                cells = {_column_index(c.get("r")): _cell_value(c, strings) for c in node.iter(f"{_MAIN}c")}
                if any(str(v).strip() for v in cells.values() if v is not None):
                    rows.append((int(node.get("r")), cells.get(0), cells.get(1), cells.get(2)))
                node.clear()
    body = [r for r in rows if r[0] > 1]  # the first sheet row is the header
    number = [_to_number(r[1]) for r in body]
    return pd.DataFrame(
        {
            "path": [path] * len(body),
            "line": pd.Series([r[0] for r in body], dtype="int64"),
            "row_no": pd.array(
                [int(n) if n is not None else r[0] - 1 for n, r in zip(number, body)], dtype="Int64"
            ),
            "local_time": _to_times([r[2] for r in body], resolution_ms),
            "temp_c": pd.array([_to_number(r[3]) for r in body], dtype="Float64"),
        }
    )


def read_logger_workbooks(spark: SparkSession, paths: str | list[str], sheet: str = SHEET) -> DataFrame:
    """Decode every workbook under ``paths`` (globs allowed) into sheet rows."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield decode_workbook(path, bytes(content), sheet)

    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    return files.mapInPandas(decode, WORKBOOK_SCHEMA)
