"""Platform telemetry: parse day-first fix times, drop zero fixes and copies.

Messages can be delivered more than once (identical rows under one
``message_id``); ``dropDuplicates`` collapses them with map-side partial
aggregation. A coordinate of exactly 0 marks a failed fix and drops it; NULL
coordinates are kept (they blank interpolation around them and are on no
site).
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.time import parse_day_first

FIX_COLUMNS = [
    "message_id",
    "platform_id",
    "datetime_utc",
    "latitude_deg",
    "longitude_deg",
    "received_utc",
]


def zero_fix(lat: Column, lon: Column) -> Column:
    """True when either coordinate is exactly 0 (NULL is not zero)."""
    return lat.eqNullSafe(F.lit(0.0)) | lon.eqNullSafe(F.lit(0.0))


def with_fix_checks(raw: DataFrame) -> DataFrame:
    t = parse_day_first(F.col("timestamp_text"))
    reason = F.when(t.isNull(), F.lit("bad_time")).when(
        zero_fix(F.col("lat_deg"), F.col("lon_deg")), F.lit("zero_position")
    )
    return raw.withColumn("datetime_utc", t).withColumn("reason", reason)


def clean_fixes(raw: DataFrame) -> DataFrame:
    """One row per kept message: parsed UTC time, non-zero coordinates."""
    return (
        with_fix_checks(raw)
        .filter(F.col("reason").isNull())
        .dropDuplicates(["platform_id", "message_id"])
        .select(
            "message_id",
            "platform_id",
            "datetime_utc",
            F.col("lat_deg").alias("latitude_deg"),
            F.col("lon_deg").alias("longitude_deg"),
            "received_utc",
        )
    )


def rejected_fixes(raw: DataFrame) -> DataFrame:
    """Distinct messages held back, with the reason."""
    return with_fix_checks(raw).filter(F.col("reason").isNotNull()).dropDuplicates(
        ["message_id"]
    )


# Header names of the telemetry CSV export.
CSV_TIME = "TimeStamp"
CSV_LAT = "Lat (deg)"
CSV_LON = "Lon (deg)"


def read_telemetry_csv(
    spark: SparkSession, paths: str | list[str], platform_id: int | None = None
) -> DataFrame:
    """Read telemetry CSV files, binding the needed columns by header name.

    Files may differ in their columns and in the order of them: those with the
    same header are read together. A file without the needed columns is an error.
    """
    lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file"))
    is_header = F.lit(True)
    for name in (CSV_TIME, CSV_LAT, CSV_LON):
        is_header &= F.contains("value", F.lit(name))
    # One row per file, like the file list that a scan holds anyway.
    layouts: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min(F.when(is_header, F.col("value"))).alias("header")).collect():
        if row["header"] is None:
            raise ValueError(f"no columns {CSV_TIME}, {CSV_LAT}, {CSV_LON} in {row['file']}")
        layouts.setdefault(row["header"], []).append(row["file"])
    out = spark.createDataFrame([], "timestamp_text string, lat_deg double, lon_deg double")
    for header, files in layouts.items():
        names = [n.strip() for n in next(csv.reader([header.lstrip("\ufeff")]))]
        fields = ", ".join(f"_{k} string" for k in range(len(names)))
        rows = spark.read.schema(fields).option("header", True).csv(paths)
        rows = rows.filter(F.col("_metadata.file_path").isin(files))
        out = out.unionByName(
            rows.select(
                F.col(f"_{names.index(CSV_TIME)}").alias("timestamp_text"),
                F.col(f"_{names.index(CSV_LAT)}").try_cast("double").alias("lat_deg"),
                F.col(f"_{names.index(CSV_LON)}").try_cast("double").alias("lon_deg"),
            )
        )
    if platform_id is not None:
        out = out.withColumn("platform_id", F.lit(platform_id).cast("long"))
    return out
