"""From the raw files of surveys to their processed datasets and published files.

All surveys are processed together: each one is a deployment, a calibration run and
a platform of one :class:`Fleet`, with settings of its own.

From the command line, the files of a folder (see
:func:`thermocline.sources.survey_files.read_survey_folder`) are published at once:
``python -m thermocline.plans.surveys --files /data/raw --out /data/published``.
"""

from __future__ import annotations

import argparse
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.functions.numeric import REFERENCE_ACCURACY_C, round_half_even
from thermocline.functions.time import format_iso_utc, local_to_utc
from thermocline.operators.ordered import number_rows
from thermocline.plans.fleet import PROCESSED_COLUMNS, Fleet
from thermocline.plans.summaries import deployment_summary
from thermocline.session import build_session, scratch_folder, write_once
from thermocline.sinks import files as sink
from thermocline.sources.readings import row_slice
from thermocline.sources.reference import with_parsed_fields
from thermocline.sources.survey_files import KINDS, SurveyRows, read_survey_folder
from thermocline.sources.tables import SINGLE_JOB_SCHEMAS, Tables
from thermocline.sources.telemetry import with_fix_checks
from thermocline.streaming.store import replace_partitions

# Hours from the loggers' clocks to UTC where a survey states none.
DEPLOYMENT_OFFSET_HOURS = 7
CALIBRATION_OFFSET_HOURS = 8
SAMPLING_INTERVAL_MS = 60_000


def survey_tables(surveys: DataFrame, rows: SurveyRows) -> SimpleNamespace:
    """The surveys' rows in the form of a fleet's raw tables."""
    survey = F.col("survey_id")

    def logger(table: DataFrame, key: str, row_id: str) -> DataFrame:
        return table.select(survey.alias(key), F.col("row_no").alias(row_id), "row_no", "local_time", "temp_c")

    return SimpleNamespace(
        deployments=surveys.select(
            survey.alias("deployment_id"),
            survey.alias("platform_id"),
            survey.alias("cal_run_id"),
            F.coalesce("deployment_offset_hours", F.lit(DEPLOYMENT_OFFSET_HOURS)).alias("utc_offset_hours"),
            F.lit(SAMPLING_INTERVAL_MS).alias("sampling_interval_ms"),
            F.lit(None).cast("timestamp").alias("release_utc"),
            "max_water_c",
            "max_cooling_c",
        ),
        calibration_runs=surveys.select(
            survey.alias("cal_run_id"),
            survey.alias("session_id"),
            F.coalesce("calibration_offset_hours", F.lit(CALIBRATION_OFFSET_HOURS)).alias("utc_offset_hours"),
            "warmup_rows",
        ),
        logger_readings=logger(rows.deployment, "deployment_id", "reading_id"),
        tank_readings=logger(rows.calibration, "cal_run_id", "tank_reading_id"),
        reference_samples=rows.reference.withColumnsRenamed({"survey_id": "session_id", "row_no": "sample_id"}),
        position_fixes=rows.telemetry.withColumnsRenamed({"survey_id": "platform_id", "row_no": "message_id"}).withColumn(
            "received_utc", F.lit(None).cast("timestamp")
        ),
    )


def survey_fleet(spark: SparkSession, tables_dir: str) -> tuple[Fleet, SurveyRows]:
    tables = Tables(spark, tables_dir)
    rows = SurveyRows(tables.read("survey_files"))
    return fleet_of(tables.read("surveys"), rows), rows


def fleet_of(surveys: DataFrame, rows: SurveyRows) -> Fleet:
    return Fleet(surveys.sparkSession, "", tables=survey_tables(surveys, rows))


def numbered_readings(fleet: Fleet) -> DataFrame:
    """Processed readings of every survey, ``reading_no`` counting them from 1."""
    processed = write_once(fleet.processed, "survey-readings")
    numbered = number_rows(processed, ["deployment_id"], ["row_no"], row_slice(), pos="_pos")
    columns = [F.col(c) for c in PROCESSED_COLUMNS if c not in ("deployment_id", "row_no")]
    return numbered.select(F.col("deployment_id").alias("survey_id"), (F.col("_pos") + 1).alias("reading_no"), *columns)


def write_surveys(fleet: Fleet, rows: SurveyRows, out: str) -> None:
    """Write ``processed``, by survey, and the list of ``unreadable`` files under ``out``."""
    rows.unreadable.write.mode("overwrite").parquet(f"{out}/unreadable")
    replace_partitions(numbered_readings(fleet), f"{out}/processed", ["survey_id"])


PROCESSED_SURVEYS = (
    "survey_id long, reading_no long, datetime_utc timestamp, latitude_deg double, longitude_deg double, "
    "temp_c_raw double, temp_c_calibrated double, deployment_state string, qc_flag int"
)


def process_raw_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed readings of every survey, written by survey and read back."""
    out = scratch_folder(spark, "surveys")
    write_surveys(*survey_fleet(spark, tables_dir), out)
    table = spark.read.schema(PROCESSED_SURVEYS).parquet(f"{out}/processed")
    return table.select("survey_id", "reading_no", *[c for c in PROCESSED_COLUMNS if c in table.columns])


def release_documents(surveys: DataFrame, fleet: Fleet) -> DataFrame:
    """One JSON document per survey with processed readings: its description and summary."""
    summary = deployment_summary(fleet).select(
        F.col("deployment_id").alias("survey_id"),
        F.struct(
            format_iso_utc("start_utc").alias("start_utc"),
            format_iso_utc("end_utc").alias("end_utc"),
            "n_records",
            "pre_water_rows",
            format_iso_utc("in_water_start_utc").alias("in_water_start_utc"),
        ).alias("deployment"),
        F.struct("n_with_position", "n_without_position").alias("position"),
        F.struct(
            *[F.col(f"temp_{kind}_{end}").alias(f"temp_{kind}_{end}_c") for kind in ("raw", "cal") for end in ("min", "max")]
        ).alias("statistics"),
    )
    accuracy = F.coalesce("reference_accuracy_c", F.lit(REFERENCE_ACCURACY_C))
    combined = F.sqrt(F.col("offset_std_c") * F.col("offset_std_c") + accuracy * accuracy)
    calibration = F.struct(
        F.coalesce("warmup_rows", F.lit(fleet.settings.warmup_rows)).alias("equilibration_period_min"),
        F.coalesce("n_equilibrated", F.lit(0)).alias("n_equilibrated_rows"),
        *[round_half_even(c, 5).alias(c) for c in ("offset_mean_c", "offset_median_c", "offset_std_c")],
        "applied_offset_c",
        round_half_even(combined, 4).alias("combined_accuracy_1sigma_c"),
    )
    offsets = fleet.offsets.withColumnRenamed("cal_run_id", "survey_id")
    rows = surveys.join(summary, "survey_id").join(offsets, "survey_id", "left").withColumn("calibration", calibration)
    members = ["dataset_title", "instrument", "licence", "creators", "deployment", "calibration", "position", "statistics"]
    return rows.select("survey_id", F.to_json(F.struct(*members), {"ignoreNullFields": "false"}).alias("document"))


def survey_release_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release documents written as one JSON file per survey, read back."""
    fleet, _ = survey_fleet(spark, tables_dir)
    out = scratch_folder(spark, "survey-documents")
    documents = release_documents(Tables(spark, tables_dir).read("surveys"), fleet)
    documents.write.partitionBy("survey_id").text(out)
    return spark.read.schema("document string, survey_id long").text(out).select("survey_id", "document")


def intake_report(surveys: DataFrame, files: DataFrame) -> DataFrame:
    """Per survey and kind of file: how many there are, which are damaged, and what the others cover."""
    rows = SurveyRows(files)

    def logger(read: DataFrame, offset: str, default: int) -> DataFrame:
        hours = F.coalesce(offset, F.lit(default))
        time = F.when(F.col("temp_c").isNotNull(), local_to_utc(F.col("local_time"), hours))
        return read.join(surveys.select("survey_id", offset), "survey_id", "left").select("survey_id", "kind", time.alias("time"))

    samples = with_parsed_fields(rows.reference)
    fixes = with_fix_checks(rows.telemetry)
    kept = F.when(F.col("reason").isNull(), F.col("datetime_utc")).alias("time")
    read = (
        logger(rows.deployment, "deployment_offset_hours", DEPLOYMENT_OFFSET_HOURS)
        .unionByName(logger(rows.calibration, "calibration_offset_hours", CALIBRATION_OFFSET_HOURS))
        .unionByName(samples.select("survey_id", F.lit("reference").alias("kind"), kept))
        .unionByName(fixes.select("survey_id", F.lit("telemetry").alias("kind"), kept))
    )
    keys = ["survey_id", "kind"]
    covered = read.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count("time").alias("n_kept"),
        F.min("time").alias("first_utc"),
        F.max("time").alias("last_utc"),
    )
    counted = files.groupBy(*keys).agg(F.count("*").alias("n_files"))
    damaged = rows.unreadable.groupBy(*keys).agg(F.array_sort(F.collect_list("file_id")).alias("damaged_files"))
    known = surveys.select("survey_id").union(files.select("survey_id")).distinct()
    every = known.withColumn("kind", F.explode(F.array(*map(F.lit, KINDS))))
    for part in (counted, damaged, covered):
        every = every.join(part, keys, "left")
    return every.select(
        *keys,
        F.coalesce("n_files", F.lit(0)).alias("n_files"),
        F.coalesce("damaged_files", F.array().cast("array<bigint>")).alias("damaged_files"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_kept", F.lit(0)).alias("n_kept"),
        "first_utc",
        "last_utc",
    )


def survey_intake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every survey's raw files hold before they are processed."""
    tables = Tables(spark, tables_dir)
    return intake_report(tables.read("surveys"), tables.read("survey_files"))


def undescribed_surveys(files: DataFrame) -> DataFrame:
    """The surveys of a folder of files, without description and with default settings."""
    empty = files.sparkSession.createDataFrame([], SINGLE_JOB_SCHEMAS["surveys"])
    return empty.unionByName(files.select("survey_id").distinct(), allowMissingColumns=True)


def publish_surveys(surveys: DataFrame, files: DataFrame, out: str) -> None:
    """Write every survey's data table (CSV), map (GeoJSON) and metadata (JSON) under ``out``.

    Publishing again replaces the files. A file that cannot be read is listed in ``unreadable``.
    """
    rows = SurveyRows(files)
    fleet = fleet_of(surveys, rows)
    readings = write_once(
        numbered_readings(fleet).withColumnsRenamed({"survey_id": "deployment_id", "reading_no": "row_no"}), "survey-published"
    )
    rows.unreadable.write.mode("overwrite").parquet(f"{out}/unreadable")
    sink.write_processed_csv(readings, f"{out}/data")
    sink.write_geojson_collections(sink.geojson_features(readings), f"{out}/map", all_of=readings.select("deployment_id"))
    documents = release_documents(surveys, fleet).withColumnRenamed("survey_id", "deployment_id")
    documents.write.mode("overwrite").partitionBy("deployment_id").text(f"{out}/metadata")


def read_published(spark: SparkSession, out: str) -> DataFrame:
    """Records of the published files in the order of each file: ``survey_id, file_kind, record_no, record``."""
    parts = [
        sink.read_numbered_lines(spark, f"{out}/{kind}", line).withColumn("file_kind", F.lit(kind))
        for kind, line in (("data", sink.csv_record), ("map", sink.feature_record), ("metadata", lambda text: text))
    ]
    records = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return records.select(F.col("deployment_id").alias("survey_id"), "file_kind", (F.col("line_no") + 1).alias("record_no"), "record")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Publish the surveys whose raw files lie in a folder.")
    parser.add_argument("--files", required=True, help="folder of raw files, by survey_id= and kind=")
    parser.add_argument("--surveys", help="Parquet table of descriptions and settings")
    parser.add_argument("--out", required=True, help="output folder (shared storage)")
    parser.add_argument("--checkpoint-dir", help="shared folder if the cluster names none")
    args = parser.parse_args(argv)
    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    files = read_survey_folder(spark, args.files)
    publish_surveys(spark.read.parquet(args.surveys) if args.surveys else undescribed_surveys(files), files, args.out)


if __name__ == "__main__":
    main()
