"""Declared schemas of the raw input tables and a reader for them.

Tables are read with their declared schema rather than inferred, so a file
with a missing or retyped column fails at the scan instead of silently
changing a job's meaning, and only the selected columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from thermocline.session import use_utc


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "deployments": _schema(
        ("deployment_id", LongType()),
        ("logger_serial", StringType()),
        ("platform_id", LongType()),
        ("utc_offset_hours", IntegerType()),
        ("release_utc", TimestampType()),
        ("sampling_interval_ms", IntegerType()),
        ("cal_run_id", LongType()),
        ("notes", StringType()),
    ),
    "logger_readings": _schema(
        ("reading_id", LongType()),
        ("deployment_id", LongType()),
        ("row_no", LongType()),
        ("local_time", TimestampNTZType()),
        ("temp_c", DoubleType()),
    ),
    "calibration_runs": _schema(
        ("cal_run_id", LongType()),
        ("logger_serial", StringType()),
        ("session_id", LongType()),
        ("utc_offset_hours", IntegerType()),
    ),
    "tank_readings": _schema(
        ("tank_reading_id", LongType()),
        ("cal_run_id", LongType()),
        ("row_no", LongType()),
        ("local_time", TimestampNTZType()),
        ("temp_c", DoubleType()),
    ),
    "reference_samples": _schema(
        ("sample_id", LongType()),
        ("session_id", LongType()),
        ("cruise", StringType()),
        ("station", StringType()),
        ("time_text", StringType()),
        ("temp_text", StringType()),
        ("flag_text", StringType()),
    ),
    "position_fixes": _schema(
        ("message_id", LongType()),
        ("platform_id", LongType()),
        ("timestamp_text", StringType()),
        ("lat_deg", DoubleType()),
        ("lon_deg", DoubleType()),
        ("speed_kt", DoubleType()),
        ("received_utc", TimestampType()),
    ),
    "sites": _schema(
        ("site_code", StringType()),
        ("site_name", StringType()),
        ("lat_deg", DoubleType()),
        ("lon_deg", DoubleType()),
        ("radius_km", DoubleType()),
    ),
}


# Tables that single jobs read.
SINGLE_JOB_SCHEMAS: dict[str, StructType] = {
    "site_periods": _schema(
        ("period_id", LongType()),
        ("site_code", StringType()),
        ("valid_from_utc", TimestampType()),
        ("valid_to_utc", TimestampType()),
        ("lat_deg", DoubleType()),
        ("lon_deg", DoubleType()),
        ("radius_km", DoubleType()),
    ),
    "surveys": _schema(
        ("survey_id", LongType()),
        ("dataset_title", StringType()),
        (
            "instrument",
            _schema(("model", StringType()), ("serial_number", StringType()), ("manufacturer", StringType())),
        ),
        ("licence", StringType()),
        ("creators", ArrayType(_schema(("name", StringType()), ("affiliation", StringType())))),
        ("deployment_offset_hours", IntegerType()),
        ("calibration_offset_hours", IntegerType()),
        ("warmup_rows", IntegerType()),
        ("max_water_c", DoubleType()),
        ("max_cooling_c", DoubleType()),
        ("reference_accuracy_c", DoubleType()),
    ),
    "survey_files": _schema(
        ("file_id", LongType()),
        ("survey_id", LongType()),
        ("kind", StringType()),
        ("path", StringType()),
        ("content", BinaryType()),
    ),
}


class Tables:
    """Reader of the raw tables kept as ``<name>.parquet`` under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = SCHEMAS.get(name) or SINGLE_JOB_SCHEMAS[name]
        return self.spark.read.schema(schema).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
