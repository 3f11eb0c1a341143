"""Tide and daily cycle in temperature series, by least squares.

A series is fitted as a constant, a linear trend and two waves of known period. The
readings only enter through sums of products, which Spark adds up per series; each
series then is one small system of equations, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocline.functions.time import MICROS_PER_HOUR

TIDE_HOURS = 12.4
DAY_HOURS = 24.0
# Constant, trend, and a cosine and a sine for the tide and for the day.
TERMS = 6
# Directions in which the readings vary less than this share of the most are undetermined.
SMALLEST = 1e-10
FITTED = ["trend_c_per_day", "tide_amplitude_c", "daily_amplitude_c", "daily_peak_hour", "residual_rms_c"]


def _wave(time: Column, hours: float) -> list[Column]:
    period = round(hours * MICROS_PER_HOUR)
    angle = F.pmod(time, F.lit(period)) * F.lit(2 * np.pi / period)
    return [F.cos(angle), F.sin(angle)]


def fit_cycles(series: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Per series: trend per day, amplitudes of tide and day, hour of the daily peak, and what is left.

    Amplitudes are half of a wave's full range. A value that the readings leave
    undetermined is NULL.
    """
    t = F.unix_micros(time)
    middle = series.groupBy(key).agg(F.avg(t).cast("long").alias("_mid"), F.avg(value).alias("_mean"))
    day = F.lit(24.0 * MICROS_PER_HOUR)
    terms = [F.lit(1.0), (t - F.col("_mid")) / day, *_wave(t, TIDE_HOURS), *_wave(t, DAY_HOURS), F.col(value) - F.col("_mean")]
    rows = series.join(middle, key).select(key, *[term.alias(f"x{k}") for k, term in enumerate(terms)])
    pairs = [(i, j) for i in range(TERMS + 1) for j in range(i, TERMS + 1)]
    sums = rows.groupBy(key).agg(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in pairs])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = []
            for row in batch.itertuples(index=False):
                products = np.zeros((TERMS + 1, TERMS + 1))
                for (i, j), total in zip(pairs, row[1:], strict=True):
                    products[i, j] = products[j, i] = total
                fits.append((row[0], *solve_cycles(products)))
            yield pd.DataFrame(fits, columns=[key, *FITTED]).astype({name: "Float64" for name in FITTED})

    kinds = ", ".join(f"{name} double" for name in FITTED)
    return sums.mapInPandas(solve, f"{key} {series.schema[key].dataType.simpleString()}, {kinds}")


def solve_cycles(products: np.ndarray) -> list[float | None]:
    """The fitted values of one series from the sums of products of its terms and temperatures."""
    size = np.sqrt(np.maximum(np.diag(products)[:TERMS], 1e-300))
    normal, right = products[:TERMS, :TERMS] / np.outer(size, size), products[:TERMS, TERMS] / size
    strength, axes = np.linalg.eigh(normal)
    known = strength > SMALLEST * strength.max()
    scaled = axes[:, known] @ ((axes[:, known].T @ right) / strength[known])
    determined = (np.abs(axes[:, ~known]) < 1e-6).all(axis=1)
    found = scaled / size
    rest = products[TERMS, TERMS] - 2 * scaled @ right + scaled @ normal @ scaled
    tide, daily = bool(determined[2:4].all()), bool(determined[4:6].all())
    return [
        found[1] if determined[1] else None,
        np.hypot(found[2], found[3]) if tide else None,
        np.hypot(found[4], found[5]) if daily else None,
        np.arctan2(found[5], found[4]) * DAY_HOURS / (2 * np.pi) % DAY_HOURS if daily else None,
        np.sqrt(max(rest, 0.0) / products[0, 0]),
    ]
