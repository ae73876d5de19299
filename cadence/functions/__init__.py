"""Column-expression helpers shared by all operators."""

from cadence.functions.numbers import (
    exact_ratio,
    pct_change,
    ratio_floor_half,
    ratio_half_up,
    ratio_round,
    round_half_away,
    round_half_up,
)
from cadence.functions.time import TimeRange, named_range, trailing, ts_lit

__all__ = [
    "TimeRange",
    "exact_ratio",
    "named_range",
    "pct_change",
    "ratio_floor_half",
    "ratio_half_up",
    "ratio_round",
    "round_half_away",
    "round_half_up",
    "trailing",
    "ts_lit",
]
