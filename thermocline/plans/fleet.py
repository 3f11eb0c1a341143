"""Shared lazy plans of one fleet's input folder.

:class:`Fleet` builds each intermediate result once per job (clean readings,
calibration offsets, fixes, the processed readings ...) as a lazy DataFrame,
so jobs compose them without repeating plan code. Nothing here runs Spark
except the small dimension counts used to decide broadcasts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from thermocline.operators import calibration as cal
from thermocline.operators.joins import count_bound, join_per_key
from thermocline.operators.position import interpolate_positions
from thermocline.operators.series import deployment_states, immersion_flags, latch_state, smoothed_series
from thermocline.operators.sites import site_hits
from thermocline.operators.visits import merge_runs, on_site_runs, ordered_fixes
from thermocline.session import materialize, write_once
from thermocline.settings import Settings
from thermocline.sources.readings import clean_readings
from thermocline.sources.reference import accepted_samples
from thermocline.sources.tables import Tables
from thermocline.sources.tank import clean_tank_readings
from thermocline.sources.telemetry import clean_fixes

PROCESSED_COLUMNS = [
    "deployment_id",
    "row_no",
    "datetime_utc",
    "latitude_deg",
    "longitude_deg",
    "temp_c_raw",
    "temp_c_calibrated",
    "deployment_state",
    "qc_flag",
]


PROCESSED_SCHEMA = StructType(
    [
        StructField("deployment_id", LongType()),
        StructField("row_no", LongType()),
        StructField("datetime_utc", TimestampType()),
        StructField("latitude_deg", DoubleType()),
        StructField("longitude_deg", DoubleType()),
        StructField("temp_c_raw", DoubleType()),
        StructField("temp_c_calibrated", DoubleType()),
        StructField("deployment_state", StringType()),
        StructField("qc_flag", IntegerType()),
    ]
)


class Fleet:
    """Lazy plans over the raw tables in ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Tables | None = None, settings: Settings | None = None
    ):
        self.spark = spark
        self.tables = tables or Tables(spark, folder)
        self.settings = settings or Settings()

    def setting(self, name: str, rows: DataFrame) -> Column:
        """A setting for each of ``rows``: its own where there is one, else the fleet's."""
        value = F.lit(getattr(self.settings, name))
        return F.coalesce(F.col(name), value) if name in rows.columns else value

    # -- dimension bounds ------------------------------------------------
    @cached_property
    def deployment_bound(self) -> int:
        return count_bound(self.tables.deployments)

    @cached_property
    def run_bound(self) -> int:
        return count_bound(self.tables.calibration_runs)

    # -- calibration -----------------------------------------------------
    @cached_property
    def accepted_samples(self) -> DataFrame:
        return accepted_samples(self.tables.reference_samples)

    @cached_property
    def minute_means(self) -> DataFrame:
        return cal.reference_minute_means(self.accepted_samples)

    @cached_property
    def tank(self) -> DataFrame:
        return clean_tank_readings(self.tables.tank_readings, self.tables.calibration_runs)

    @cached_property
    def pairs(self) -> DataFrame:
        """Calibration pairs, materialised once: counts, statistics, medians and
        diagnostics all read them, and each read would otherwise redo the
        reference minute means."""
        pairs = cal.calibration_pairs(self.tank, self.minute_means)
        runs = self.tables.calibration_runs
        if "warmup_rows" in runs.columns:
            pairs = join_per_key(pairs, runs.select("cal_run_id", "warmup_rows"), "cal_run_id", "left", self.run_bound)
        return materialize(pairs)

    @cached_property
    def equilibrated(self) -> DataFrame:
        return cal.equilibrated_pairs(self.pairs, self.setting("warmup_rows", self.pairs))

    @cached_property
    def offsets(self) -> DataFrame:
        """One row per calibration run, materialised: joined onto readings and
        read again by summaries."""
        skip = self.setting("warmup_rows", self.pairs)
        runs = self.tables.calibration_runs
        return materialize(cal.calibration_offsets(runs, self.pairs, skip, self.settings.reference_accuracy_c))

    # -- deployments -----------------------------------------------------
    @cached_property
    def readings(self) -> DataFrame:
        return clean_readings(
            self.tables.logger_readings, self.tables.deployments, self.deployment_bound
        )

    @cached_property
    def states(self) -> DataFrame:
        return self.with_state(self.readings)

    def with_state(self, readings: DataFrame) -> DataFrame:
        return deployment_states(readings, self.deployment_bound, *self._limits(readings))

    def _limits(self, readings: DataFrame) -> list[Column]:
        return [self.setting(name, readings) for name in ("max_water_c", "max_cooling_c")]

    @cached_property
    def labelled(self) -> DataFrame:
        """Readings with their state only, without the smoothing behind it."""
        flags = immersion_flags(smoothed_series(self.readings), *self._limits(self.readings))
        return latch_state(flags, self.deployment_bound, self.readings)

    @cached_property
    def fixes(self) -> DataFrame:
        return clean_fixes(self.tables.position_fixes)

    # -- telemetry and site visits -----------------------------------------
    @cached_property
    def ordered_fixes(self) -> DataFrame:
        return ordered_fixes(self.fixes)

    @cached_property
    def hits(self) -> DataFrame:
        return site_hits(self.fixes, self.tables.sites)

    @cached_property
    def runs(self) -> DataFrame:
        """On-site runs; the numbered track is written once, as sites and runs both read it."""
        track = write_once(self.ordered_fixes, "track")
        return on_site_runs(track, site_hits(track, self.tables.sites))

    @cached_property
    def visits(self) -> DataFrame:
        """Merged visits, materialised once in the checkpoint folder.

        Visits are a small summary of the fixes that several jobs read more
        than once (numbering, first-visit flags, interval joins); keeping them
        avoids recomputing the whole run-detection plan for each reader.
        """
        return materialize(merge_runs(self.runs, self.settings.merge_gap_minutes))

    def calibrated(self, readings: DataFrame) -> DataFrame:
        """Add ``applied_offset_c`` and ``temp_c_calibrated`` (unrounded sum)."""
        applied = self.offsets.select("cal_run_id", "applied_offset_c")
        joined = join_per_key(readings, applied, "cal_run_id", "left", self.run_bound)
        return joined.withColumn(
            "temp_c_calibrated", F.col("temp_c_raw") + F.col("applied_offset_c")
        )

    @cached_property
    def processed_full(self) -> DataFrame:
        """Processed readings plus the helper columns other jobs reuse."""
        return self._processed(self.states)

    def _processed(self, states: DataFrame) -> DataFrame:
        positioned = interpolate_positions(states, self.fixes)
        out = self.calibrated(positioned)
        in_water = F.col("deployment_state") == "in_water"
        return out.withColumns(
            {
                "latitude_deg": F.when(in_water, F.col("latitude_deg")),
                "longitude_deg": F.when(in_water, F.col("longitude_deg")),
                "qc_flag": F.lit(1).cast("int"),
            }
        )

    @cached_property
    def processed(self) -> DataFrame:
        """The published processed dataset, one row per clean reading."""
        return self._processed(self.labelled).select(*PROCESSED_COLUMNS)
