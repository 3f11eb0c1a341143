"""The fleet run: ingest, calibrate, process and publish in one command.

``python -m thermocline.plans.pipeline --tables <folder> --out <folder>``
reads the raw tables under ``--tables`` and writes under ``--out``:

* ``clean/``: cleaned readings (by deployment), accepted reference samples
  (by session) and fixes (by platform), each with a quarantine table of the
  rows held back and why;
* ``calibration/``: the calibration table keyed by run (merged, so results of
  earlier runs of other loggers stay);
* ``processed/``: the processed readings by deployment, written in resumable
  chunks (a stopped run picks up where it stopped);
* ``visits/``: merged site visits by platform;
* ``csv/``, ``geojson/``, ``collections/``, ``metadata/``: the published files,
  one folder per deployment.

Settings such as ``--max-water-c 21`` hold for the whole fleet.
"""

from __future__ import annotations

import argparse
from dataclasses import fields

from pyspark.sql import SparkSession

from thermocline.plans.fleet import Fleet
from thermocline.plans.incremental import process_fleet, read_processed, upsert_calibration
from thermocline.plans.summaries import deployment_summary
from thermocline.settings import Settings
from thermocline.sinks import files
from thermocline.sinks.tables import write_table
from thermocline.sources.readings import READING_COLUMNS, quarantined_readings
from thermocline.sources.reference import rejected_samples
from thermocline.sources.telemetry import FIX_COLUMNS, rejected_fixes


def ingest(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the clean tables and their quarantine tables."""
    fleet = Fleet(spark, tables_dir)
    clean = f"{out.rstrip('/')}/clean"
    raw = fleet.tables
    write_table(fleet.readings.select(*READING_COLUMNS), clean, "readings")
    write_table(quarantined_readings(raw.logger_readings, raw.deployments), clean, "readings_quarantine")
    write_table(fleet.accepted_samples, clean, "reference_samples")
    write_table(rejected_samples(raw.reference_samples), clean, "reference_quarantine")
    write_table(fleet.fixes.select(*FIX_COLUMNS), clean, "fixes")
    write_table(rejected_fixes(raw.position_fixes), clean, "fixes_quarantine")


def publish(spark: SparkSession, tables_dir: str, out: str, settings: Settings = Settings()) -> None:
    """Calibration table, processed table, visits and the published files."""
    root = out.rstrip("/")
    fleet = Fleet(spark, tables_dir, settings=settings)
    upsert_calibration(spark, f"{root}/calibration", fleet.offsets)
    process_fleet(spark, tables_dir, f"{root}/processed", f"{root}/_progress", settings=settings)
    write_table(fleet.visits, root, "visits")
    processed = read_processed(spark, f"{root}/processed")
    files.write_processed_csv(processed, f"{root}/csv")
    features = files.geojson_features(processed)
    files.write_geojson_features(processed, f"{root}/geojson")
    files.write_geojson_collections(features, f"{root}/collections", fleet.deployment_bound)
    files.write_metadata_json(deployment_summary(fleet), f"{root}/metadata")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (shared storage)")
    parser.add_argument("--checkpoint-dir", help="shared folder if the cluster names none")
    for field in fields(Settings):
        option = "--" + field.name.replace("_", "-")
        parser.add_argument(option, type=type(field.default), default=field.default, help="default: %(default)s")
    args = parser.parse_args(argv)
    from thermocline.session import build_session

    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    ingest(spark, args.tables, args.out)
    settings = Settings(**{field.name: getattr(args, field.name) for field in fields(Settings)})
    publish(spark, args.tables, args.out, settings)


if __name__ == "__main__":
    main()
