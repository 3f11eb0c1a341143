"""Raw export files of surveys, kept as bytes in a table, read into rows.

A survey has logger workbooks from its deployment and from the calibration tank,
text exports of the reference instrument, and telemetry CSV files. Files in a folder
become such a table with :func:`read_survey_folder`.

Rows are numbered in the order of a survey's files of one kind and of the lines in
them. A file that cannot be read gives no rows and is listed with the reason.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocline.operators.joins import broadcast_if_small
from thermocline.session import write_once
from thermocline.sources.telemetry import CSV_LAT, CSV_LON, CSV_TIME
from thermocline.sources.workbooks import decode_workbook

# Room for the lines of one file in a row number.
LINES_PER_FILE = 1 << 32


KINDS = ("deployment", "calibration", "reference", "telemetry")
# Columns the reference instrument writes.
REFERENCE_COLUMNS = 9


def read_survey_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files kept as ``survey_id=<number>/kind=<kind>/<number><anything>``, the last number being the file's id.

    Spark's file scan leaves out empty files.
    """
    files = spark.read.format("binaryFile").option("basePath", path).load(f"{path.rstrip('/')}/survey_id=*/kind=*/*")
    number = F.regexp_extract(F.element_at(F.split("path", "/"), -1), r"^(\d+)", 1).try_cast("long")
    return files.select(F.col("survey_id").cast("long"), "kind", number.alias("file_id"), "path", "content")


def with_row_number(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``row_no`` from the place of the file and the ``line`` in it."""
    place = F.row_number().over(Window.partitionBy("survey_id", "kind").orderBy("file_id"))
    order = broadcast_if_small(files.select("file_id", place.alias("place")))
    row_no = F.col("place") * F.lit(LINES_PER_FILE) + F.col("line")
    return rows.join(order, "file_id").withColumn("row_no", row_no).drop("place")


def workbook_rows(files: DataFrame) -> DataFrame:
    """Logger rows of workbooks: ``survey_id, file_id, kind, line, local_time, temp_c``.

    A workbook that cannot be read gives one row that only has a ``problem``.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples():
                try:
                    rows = decode_workbook("", bytes(file.content), resolution_ms=1000)
                    rows = rows[["line", "local_time", "temp_c"]].assign(problem=None)
                except Exception as error:  # whatever a damaged file causes stays with that file
                    problem = f"{type(error).__name__}: {error}"
                    rows = pd.DataFrame({"line": [0], "local_time": [pd.NaT], "temp_c": [None], "problem": [problem]})
                yield rows.assign(survey_id=file.survey_id, file_id=file.file_id, kind=file.kind)

    schema = (
        "survey_id long, file_id long, kind string, line long, local_time timestamp_ntz, temp_c double, problem string"
    )
    return files.select("survey_id", "file_id", "kind", "content").mapInPandas(decode, schema)


def _lines(content: str) -> Column:
    # All that is read from the files is ASCII; other bytes only have to do no harm.
    return F.split(F.decode(content, "ISO-8859-1"), r"\r\n|\n|\r")


def _after_header(lines: Column) -> Column:
    return F.slice(lines, F.lit(2), F.greatest(F.size(lines) - 1, F.lit(0)))


def _reference_lines() -> Column:
    return F.filter(_lines("content"), lambda x: ~x.startswith("//") & (F.trim(x) != ""))


def has_reference_header() -> Column:
    """Whether the first line that is no comment names all columns of the instrument."""
    header = F.coalesce(F.get(_reference_lines(), F.lit(0)), F.lit(""))
    return F.size(F.split(header, ";")) >= REFERENCE_COLUMNS


def reference_rows(files: DataFrame) -> DataFrame:
    """Samples of the reference instrument: columns seven to nine as text."""
    files = files.filter(has_reference_header())
    rows = files.select("survey_id", "file_id", F.posexplode(_after_header(_reference_lines())).alias("line", "value"))
    cells = F.split("value", ";")
    rows = rows.filter(F.exists(cells, lambda c: F.trim(c) != ""))
    names = {"time_text": 6, "temp_text": 7, "flag_text": 8}
    return rows.select("survey_id", "file_id", "line", *[F.get(cells, F.lit(k)).alias(n) for n, k in names.items()])


def _csv_cells(line: Column) -> Column:
    """Cells of a CSV line; those in quotes can hold commas and doubled quotes."""
    cell = F.lit(r',(\s*"[^"]*(?:""[^"]*)*"\s*|[^,]*)')
    found = F.regexp_extract_all(F.concat(F.lit(","), line), cell, F.lit(1))
    return F.transform(found, lambda x: F.replace(F.regexp_replace(F.trim(x), '^"|"$', ""), F.lit('""'), F.lit('"')))


def _with_header(files: DataFrame) -> DataFrame:
    lines = F.filter(_lines("content"), lambda x: F.trim(x) != "")
    # A byte order mark can stand before the first name.
    header = F.regexp_replace(F.coalesce(F.get(lines, F.lit(0)), F.lit("")), "^ï»¿", "")
    return files.select("survey_id", "file_id", "kind", lines.alias("lines"), _csv_cells(header).alias("names"))


def _has_fix_columns() -> Column:
    return F.forall(F.array(*[F.lit(n) for n in (CSV_TIME, CSV_LAT, CSV_LON)]), lambda n: F.array_contains("names", n))


def telemetry_rows(files: DataFrame) -> DataFrame:
    """Fixes of telemetry files, with their columns found by name."""
    rows = _with_header(files).filter(_has_fix_columns())
    places = [F.array_position("names", F.lit(n)).cast("int").alias(n) for n in (CSV_TIME, CSV_LAT, CSV_LON)]
    rows = rows.select("survey_id", "file_id", *places, F.posexplode(_after_header(F.col("lines"))).alias("line", "value"))
    rows = rows.withColumn("cells", _csv_cells(F.col("value"))).filter(F.exists("cells", lambda c: c != ""))
    cells = F.col("cells")

    def cell(name: str) -> Column:
        return F.get(cells, F.col(f"`{name}`") - 1)

    return rows.select(
        "survey_id",
        "file_id",
        "line",
        cell(CSV_TIME).alias("timestamp_text"),
        cell(CSV_LAT).try_cast("double").alias("lat_deg"),
        cell(CSV_LON).try_cast("double").alias("lon_deg"),
    )


class SurveyRows:
    """The rows of all surveys' files, each kind read once, and the unreadable files."""

    def __init__(self, files: DataFrame):
        names = files.select("survey_id", "kind", "file_id")

        def of(*kinds: str) -> DataFrame:
            return files.filter(F.col("kind").isin(*kinds))

        books = write_once(workbook_rows(of("deployment", "calibration")), "survey-workbooks")
        logger = with_row_number(books.filter("problem is null"), names)
        self.deployment = logger.filter("kind = 'deployment'")
        self.calibration = logger.filter("kind = 'calibration'")
        self.reference = with_row_number(reference_rows(of("reference")), names)
        self.telemetry = write_once(with_row_number(telemetry_rows(of("telemetry")), names), "survey-telemetry")
        headless = _with_header(of("telemetry")).filter(~_has_fix_columns()).select("survey_id", "file_id", "kind")
        headless = headless.unionByName(
            of("reference").filter(~has_reference_header()).select("survey_id", "file_id", "kind")
        )
        self.unreadable = (
            books.filter("problem is not null")
            .select("survey_id", "file_id", "kind", "problem")
            .unionByName(headless.withColumn("problem", F.lit("columns not found")))
        )
