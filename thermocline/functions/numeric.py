"""Numeric helpers: text to number, NaN handling, rounding, uncertainty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accuracy of the reference instrument, combined in quadrature with the
# spread of the calibration offset.
REFERENCE_ACCURACY_C = 0.005


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(x: Column | str) -> Column:
    """NaN means missing: turn it into NULL so comparisons treat it as absent."""
    c = _col(x)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def coerce_number(text: Column | str) -> Column:
    """Trimmed text to DOUBLE; junk, empty, NaN and infinities become NULL."""
    parsed = F.trim(_col(text)).try_cast("double")
    return F.when(F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf"))), None).otherwise(
        parsed
    )


def round_half_even(x: Column | str, places: int) -> Column:
    """Scaled half-even rounding, ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal text
    of the value; scaling then ``rint`` matches numpy's rounding.
    """
    scale = float(10**places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def combined_uncertainty(std: Column | str, accuracy: float = REFERENCE_ACCURACY_C) -> Column:
    """``sqrt(std^2 + accuracy^2)``; NULL when the spread is undefined."""
    return F.hypot(_col(std), F.lit(accuracy))
