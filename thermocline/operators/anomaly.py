"""Robust anomaly scores of in-water readings.

The model of a deployment's normal sea temperature has two parts, both built
from medians so a few wild readings cannot hide themselves:

* **level**: each UTC day of a deployment has a median temperature and a
  median absolute deviation (MAD); a reading's level score is the modified
  z-score ``0.6745 (x - median) / MAD``.
* **spike**: a reading's departure from its centred five-row mean, scaled the
  same way by the MAD of all such departures of the deployment.

The anomaly score is the larger absolute score; above ``threshold`` (3.5, the
usual cut for modified z-scores) a reading is flagged. A calibration offset
is constant per deployment, so scores on raw and calibrated values are equal;
the model is fitted on raw temperature and works for uncalibrated loggers too.
Medians are exact (:func:`thermocline.operators.quantiles.exact_quantiles`). Their
small tables are broadcast if their counted size allows, so that a deployment with
very many readings stays spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.functions.time import day_of
from thermocline.operators.joins import broadcast_if_small
from thermocline.operators.quantiles import exact_quantiles

MODIFIED_Z = 0.6745
THRESHOLD = 3.5
VALUE_SLICE_C = 1.0 / 32
SPIKE_SLICE_C = 1.0 / 2048


def _robust_scale(
    rows: DataFrame, keys: list[str], value: str, prefix: str, slice_width: float
) -> DataFrame:
    """Per key: exact median of ``value`` and MAD around it."""
    med = broadcast_if_small(
        exact_quantiles(rows, keys, value, [0.5], slice_width, names=[f"{prefix}_median"], stored=True)
    )
    dev = rows.join(med, keys).select(
        *keys, F.abs(F.col(value) - F.col(f"{prefix}_median")).alias("_dev")
    )
    mad = exact_quantiles(dev, keys, "_dev", [0.5], slice_width, names=[f"{prefix}_mad"], stored=True)
    return broadcast_if_small(med.join(mad, keys, "left"))


def _score(x: F.Column, median: F.Column, mad: F.Column) -> F.Column:
    return F.when(mad > 0, F.lit(MODIFIED_Z) * (x - median) / mad)


def anomaly_scores(readings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Scores of ``readings`` (``deployment_id, row_no, datetime_utc, temp_c_raw,
    smoothed_c`` plus any other columns, one deployment's in-water readings or many).

    They are read several times, so they should come from files.
    """
    rows = readings.withColumn("day", day_of("datetime_utc")).withColumn(
        "spike_c", F.col("temp_c_raw") - F.col("smoothed_c")
    )
    level = _robust_scale(rows, ["deployment_id", "day"], "temp_c_raw", "day", VALUE_SLICE_C)
    spike = _robust_scale(rows, ["deployment_id"], "spike_c", "spike", SPIKE_SLICE_C)
    scored = rows.join(level, ["deployment_id", "day"]).join(spike, ["deployment_id"])
    level_z = _score(F.col("temp_c_raw"), F.col("day_median"), F.col("day_mad"))
    spike_z = _score(F.col("spike_c"), F.col("spike_median"), F.col("spike_mad"))
    out = scored.withColumn("level_score", level_z).withColumn("spike_score", spike_z)
    score = F.greatest(F.abs("level_score"), F.abs("spike_score"))
    return out.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.coalesce(F.col("anomaly_score") > F.lit(threshold), F.lit(False))
    )
