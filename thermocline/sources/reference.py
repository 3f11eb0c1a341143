"""Reference instrument export: parse, validate and accept samples.

The instrument writes semicolon-separated text with ``//`` comment lines and a
header; every value arrives as text. A sample is accepted when its time parses
as ISO 8601, its temperature as a finite number and its quality flag is 1
(good) or 2 (probably good). Rejections carry the first failing reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from thermocline.functions.numeric import coerce_number
from thermocline.functions.time import parse_iso_utc

ACCEPTED_FLAGS = (1.0, 2.0)

# Positional layout of the instrument's text export.
EXPORT_COLUMNS = (
    "type",
    "cruise",
    "station",
    "metadata_time",
    "lat",
    "lon",
    "time_text",
    "temp_text",
    "flag_text",
)


def parsed_flag(flag_text: Column) -> Column:
    return F.trim(flag_text).try_cast("double")


def with_parsed_fields(samples: DataFrame) -> DataFrame:
    """Add ``datetime_utc``, ``temp_c``, ``qv`` and ``reason`` (NULL = accepted)."""
    t = parse_iso_utc(F.col("time_text"))
    v = coerce_number(F.col("temp_text"))
    q = parsed_flag(F.col("flag_text"))
    reason = (
        F.when(t.isNull(), F.lit("bad_time"))
        .when(v.isNull(), F.lit("bad_value"))
        .when(q.isNull() | ~q.isin(*ACCEPTED_FLAGS), F.lit("bad_flag"))
    )
    return samples.select(
        "*",
        t.alias("datetime_utc"),
        v.alias("temp_c"),
        q.alias("_qv"),
        reason.alias("reason"),
    )


def accepted_samples(samples: DataFrame) -> DataFrame:
    """Accepted samples: ``sample_id, session_id, datetime_utc, temp_c, qv``."""
    return (
        with_parsed_fields(samples)
        .filter(F.col("reason").isNull())
        .select(
            "sample_id",
            "session_id",
            "datetime_utc",
            "temp_c",
            F.col("_qv").cast("int").alias("qv"),
        )
    )


def rejected_samples(samples: DataFrame) -> DataFrame:
    """Quarantined samples with their reason."""
    return with_parsed_fields(samples).filter(F.col("reason").isNotNull()).drop("_qv")


def read_reference_export(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read semicolon text exports (``//`` comments, one header line).

    Columns are bound by position with a string schema, so an export whose
    header is translated or renamed still loads; values are parsed later.
    """
    schema = StructType([StructField(c, StringType(), True) for c in EXPORT_COLUMNS])
    return (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("comment", "/")
        .option("enforceSchema", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(paths)
    )
