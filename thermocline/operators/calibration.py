"""Calibration of a logger against the reference instrument in a tank.

Reference samples are averaged per minute and matched to logger rows whose
UTC time is exactly that minute (off-minute logger times never match). Pairs
are numbered per run in ``(time, row_no)`` order; the first ``skip`` pairs
(the logger settling from room temperature) and the last pair are trimmed,
and the offset is the median of ``reference - logger`` over what is left,
rounded half-even to three places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.functions.numeric import REFERENCE_ACCURACY_C, combined_uncertainty, round_half_even
from thermocline.functions.time import MICROS_PER_MINUTE, minute_of, span_minutes
from thermocline.operators.ordered import bounded_window, number_rows, prefix_sum
from thermocline.operators.quantiles import exact_quantiles

WARMUP_PAIRS = 60
SMOOTHING_HALF_WIDTH = 2
TREND_POINTS = 200
ENVELOPE_MARGIN_C = 0.015
MAX_LAG_MINUTES = 30
MIN_LAG_OVERLAP = 10
# Width of the value slices used to rank offsets for exact medians (°C).
OFFSET_SLICE_C = 1.0 / 64
PAIR_KEYS = ["cal_run_id"]
PAIR_ORDER = ["datetime_utc", "row_no"]


def pair_bucket() -> F.Column:
    """Calibration pairs are sliced by UTC day for the ordered passes."""
    return F.floor(F.unix_micros("datetime_utc") / F.lit(86_400 * 1_000_000)).cast("long")


def reference_minute_means(accepted: DataFrame) -> DataFrame:
    """``session_id, minute_utc, ref_c, n_samples`` over accepted samples."""
    return accepted.groupBy(
        "session_id", minute_of("datetime_utc").alias("minute_utc")
    ).agg(F.avg("temp_c").alias("ref_c"), F.count(F.lit(1)).alias("n_samples"))


def calibration_pairs(tank: DataFrame, minute_means: DataFrame) -> DataFrame:
    """Matched pairs with ``pair_no``, ``n_pairs``, offset, elapsed time and phase."""
    on_minute = tank.filter(F.unix_micros("datetime_utc") % F.lit(MICROS_PER_MINUTE) == 0)
    means = minute_means.select(
        "session_id", F.col("minute_utc").alias("datetime_utc"), "ref_c"
    )
    matched = on_minute.join(means, ["session_id", "datetime_utc"]).select(
        "cal_run_id",
        "row_no",
        "datetime_utc",
        "logger_c",
        "ref_c",
        (F.col("ref_c") - F.col("logger_c")).alias("diff_c"),
    )
    numbered = number_rows(
        matched, PAIR_KEYS, PAIR_ORDER, pair_bucket(), pos="_pos", total="n_pairs"
    ).withColumn("pair_no", F.col("_pos") + 1).drop("_pos")
    first = matched.groupBy("cal_run_id").agg(F.min("datetime_utc").alias("_first"))
    timed = numbered.join(first, "cal_run_id").withColumn(
        "elapsed_min", span_minutes("_first", "datetime_utc")
    ).drop("_first")
    h = SMOOTHING_HALF_WIDTH
    phased = bounded_window(
        timed,
        PAIR_KEYS,
        PAIR_ORDER,
        pair_bucket(),
        [
            {"_smooth": lambda w: F.avg("ref_c").over(w.rowsBetween(-h, h))},
            {"_slope": lambda w: F.col("_smooth") - F.lag("_smooth", 1).over(w)},
        ],
        reach=h + 1,
    )
    return phased.withColumn(
        "phase", F.when(F.col("_slope") >= 0, F.lit("heating")).otherwise(F.lit("cooling"))
    ).drop("_smooth", "_slope")


def equilibrated_pairs(pairs: DataFrame, skip: int | Column = WARMUP_PAIRS) -> DataFrame:
    """Pairs without each run's first ``skip`` pairs and its last pair."""
    return pairs.filter((F.col("pair_no") > skip) & (F.col("pair_no") < F.col("n_pairs")))


def calibration_offsets(
    runs: DataFrame,
    pairs: DataFrame,
    skip: int | Column = WARMUP_PAIRS,
    accuracy: float = REFERENCE_ACCURACY_C,
) -> DataFrame:
    """One row per calibration run: pair counts and offset statistics."""
    eq = equilibrated_pairs(pairs, skip)
    n_pairs = pairs.groupBy("cal_run_id").agg(F.count(F.lit(1)).alias("n_pairs"))
    stats = eq.groupBy("cal_run_id").agg(
        F.count(F.lit(1)).alias("n_equilibrated"),
        F.avg("diff_c").alias("offset_mean_c"),
        F.stddev_samp("diff_c").alias("offset_std_c"),
    )
    median = exact_quantiles(
        eq, ["cal_run_id"], "diff_c", [0.5], OFFSET_SLICE_C, names=["offset_median_c"]
    )
    out = (
        runs.select("cal_run_id")
        .join(n_pairs, "cal_run_id", "left")
        .join(stats, "cal_run_id", "left")
        .join(median, "cal_run_id", "left")
    )
    return out.select(
        "cal_run_id",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("n_equilibrated", F.lit(0)).cast("long").alias("n_equilibrated"),
        "offset_mean_c",
        "offset_median_c",
        "offset_std_c",
        round_half_even("offset_median_c", 3).alias("applied_offset_c"),
        combined_uncertainty("offset_std_c", accuracy).alias("uncertainty_c"),
    )


def calibration_residuals(eq: DataFrame, offsets: DataFrame) -> DataFrame:
    """Logger minus reference before and after applying the run's offset."""
    applied = offsets.select("cal_run_id", "applied_offset_c")
    res_raw = F.col("logger_c") - F.col("ref_c")
    return eq.join(applied, "cal_run_id").select(
        "cal_run_id",
        "pair_no",
        "ref_c",
        res_raw.alias("res_raw_c"),
        (res_raw + F.col("applied_offset_c")).alias("res_cal_c"),
        "phase",
    )


def offset_envelope(pairs: DataFrame, offsets: DataFrame, skip: int = WARMUP_PAIRS) -> DataFrame:
    """Quantile envelope, one-sigma band and warm-up spike of each run's offset."""
    eq = equilibrated_pairs(pairs, skip)
    q = exact_quantiles(
        eq, ["cal_run_id"], "diff_c", [0.005, 0.995], OFFSET_SLICE_C, names=["q005", "q995"]
    )
    spike = pairs.filter(F.col("pair_no") == 1).select(
        "cal_run_id", F.col("diff_c").alias("spike_c")
    )
    band = offsets.select("cal_run_id", "applied_offset_c", "offset_std_c")
    return (
        q.join(band, "cal_run_id", "left")
        .join(spike, "cal_run_id", "left")
        .select(
            "cal_run_id",
            "q005",
            "q995",
            (F.col("q005") - ENVELOPE_MARGIN_C).alias("y_low"),
            (F.col("q995") + ENVELOPE_MARGIN_C).alias("y_high"),
            (F.col("applied_offset_c") - F.col("offset_std_c")).alias("band_low"),
            (F.col("applied_offset_c") + F.col("offset_std_c")).alias("band_high"),
            "spike_c",
        )
    )


def residual_trend(residuals: DataFrame, points: int = TREND_POINTS) -> DataFrame:
    """Least-squares line of calibrated residual on reference temperature."""
    fit = (
        residuals.groupBy("cal_run_id")
        .agg(
            F.regr_slope("res_cal_c", "ref_c").alias("slope"),
            F.regr_intercept("res_cal_c", "ref_c").alias("intercept"),
            F.min("ref_c").alias("_lo"),
            F.max("ref_c").alias("_hi"),
        )
        .filter(F.col("_lo") < F.col("_hi"))
    )
    steps = fit.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    return steps.select(
        "cal_run_id",
        F.col("i").cast("int").alias("i"),
        x.alias("x"),
        (F.col("intercept") + F.col("slope") * x).alias("y"),
        "slope",
        "intercept",
    )


def phase_bands(pairs: DataFrame, skip: int = WARMUP_PAIRS) -> DataFrame:
    """Bands of consecutive same-phase pairs per run, plus the warm-up band."""
    flagged = bounded_window(
        pairs.select("cal_run_id", "row_no", "datetime_utc", "pair_no", "elapsed_min", "phase"),
        PAIR_KEYS,
        PAIR_ORDER,
        pair_bucket(),
        [
            {
                "_new": lambda w: F.when(
                    F.lag("phase", 1).over(w).eqNullSafe(F.col("phase")), F.lit(0)
                ).otherwise(F.lit(1))
            }
        ],
        reach=1,
    )
    banded = prefix_sum(flagged, PAIR_KEYS, PAIR_ORDER, pair_bucket(), F.col("_new"), "_band")
    bands = banded.groupBy("cal_run_id", "_band").agg(
        F.first("phase").alias("phase"),
        F.min("elapsed_min").alias("start_min"),
        F.max("elapsed_min").alias("end_min"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.min("pair_no").alias("_first_pair"),
    )
    warmup = pairs.groupBy("cal_run_id").agg(
        F.lit("warmup").alias("phase"),
        F.lit(0.0).alias("start_min"),
        F.lit(float(skip)).alias("end_min"),
        F.count(F.when(F.col("elapsed_min") <= skip, 1)).alias("n_pairs"),
        F.lit(0).cast("long").alias("_first_pair"),
    )
    rows = warmup.withColumn("_warm", F.lit(0)).unionByName(
        bands.drop("_band").withColumn("_warm", F.lit(1))
    )
    # Warm-up first, then bands by start; sliced by day of the band start.
    slice_of = F.when(F.col("_warm") == 0, F.lit(-1)).otherwise(
        F.floor(F.col("start_min") / F.lit(1440.0))
    ).cast("long")
    numbered = number_rows(
        rows, PAIR_KEYS, ["_warm", "start_min", "_first_pair"], slice_of, pos="_pos"
    )
    return numbered.select(
        "cal_run_id",
        (F.col("_pos") + 1).cast("int").alias("band_no"),
        "phase",
        "start_min",
        "end_min",
        F.col("n_pairs").cast("long").alias("n_pairs"),
    )


def thermal_lag(
    eq: DataFrame, max_lag: int = MAX_LAG_MINUTES, min_overlap: int = MIN_LAG_OVERLAP
) -> DataFrame:
    """Lag (minutes) at which the logger best correlates with the reference."""
    logger = eq.select("cal_run_id", "datetime_utc", "logger_c")
    shifted = eq.select(
        "cal_run_id",
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"),
        "datetime_utc",
        "ref_c",
    ).select(
        "cal_run_id",
        "lag",
        F.timestamp_micros(
            F.unix_micros("datetime_utc") + F.col("lag") * F.lit(MICROS_PER_MINUTE)
        ).alias("datetime_utc"),
        "ref_c",
    )
    scored = (
        logger.join(shifted, ["cal_run_id", "datetime_utc"])
        .groupBy("cal_run_id", "lag")
        .agg(F.corr("logger_c", "ref_c").alias("r"), F.count(F.lit(1)).alias("n"))
        .filter((F.col("n") >= min_overlap) & F.col("r").isNotNull() & ~F.isnan("r"))
    )
    best = scored.groupBy("cal_run_id").agg(
        F.max(F.struct(F.col("r"), (-F.col("lag")).alias("neg_lag"))).alias("_best")
    )
    return best.select(
        "cal_run_id",
        (-F.col("_best.neg_lag")).cast("int").alias("lag_min"),
        F.col("_best.r").alias("best_r"),
    )


def lag_corrected_offsets(eq: DataFrame, lags: DataFrame) -> DataFrame:
    """Offsets of runs with a known lag, each logger value held against the reference of ``lag_min`` before.

    The phase biases tell how much higher the offset is while the bath warms than while it
    cools, without and with the correction; a logger that only is slow has none left.
    """
    keys = ["cal_run_id"]
    earlier = eq.select(
        "cal_run_id", F.unix_micros("datetime_utc").alias("_at"), F.col("ref_c").alias("_ref_before")
    ).dropDuplicates(["cal_run_id", "_at"])
    timed = eq.join(lags.select("cal_run_id", "lag_min"), keys).withColumn(
        "_at", F.unix_micros("datetime_utc") - F.col("lag_min") * F.lit(MICROS_PER_MINUTE)
    )
    lagged = timed.join(earlier, ["cal_run_id", "_at"]).withColumn("diff_c", F.col("_ref_before") - F.col("logger_c"))

    def bias(rows: DataFrame, name: str) -> DataFrame:
        medians = exact_quantiles(rows, ["cal_run_id", "phase"], "diff_c", [0.5], OFFSET_SLICE_C, names=["_median"])
        of = {phase: F.max(F.when(F.col("phase") == phase, F.col("_median"))) for phase in ("heating", "cooling")}
        return medians.groupBy(*keys).agg((of["heating"] - of["cooling"]).alias(name))

    stats = lagged.groupBy(*keys).agg(F.count("*").alias("n_lagged"), F.stddev_samp("diff_c").alias("offset_std_c"))
    median = exact_quantiles(lagged, keys, "diff_c", [0.5], OFFSET_SLICE_C, names=["offset_median_c"])
    out = lags.select("cal_run_id", "lag_min")
    for part in (stats, median, bias(eq, "phase_bias_c"), bias(lagged, "lagged_phase_bias_c")):
        out = out.join(part, keys, "left")
    return out.select(
        "cal_run_id",
        "lag_min",
        F.coalesce("n_lagged", F.lit(0)).alias("n_lagged"),
        "offset_median_c",
        "offset_std_c",
        "phase_bias_c",
        "lagged_phase_bias_c",
    )
