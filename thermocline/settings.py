"""Values that processing depends on besides the tables."""

from __future__ import annotations

from dataclasses import dataclass

from thermocline.functions.numeric import REFERENCE_ACCURACY_C
from thermocline.operators.calibration import WARMUP_PAIRS
from thermocline.operators.series import MAX_COOLING_C, MAX_WATER_C
from thermocline.operators.visits import MERGE_GAP_MINUTES


@dataclass(frozen=True)
class Settings:
    """Settings of a whole fleet.

    ``warmup_rows``, ``max_water_c`` and ``max_cooling_c`` can differ by series:
    a column of that name in ``calibration_runs`` or ``deployments`` comes first,
    where it is not NULL.
    """

    warmup_rows: int = WARMUP_PAIRS
    max_water_c: float = MAX_WATER_C
    max_cooling_c: float = MAX_COOLING_C
    reference_accuracy_c: float = REFERENCE_ACCURACY_C
    merge_gap_minutes: int = MERGE_GAP_MINUTES
