"""Column-level building blocks: every function takes and returns ``Column``s."""

from commerce_lake.functions.exact import (
    exact,
    exact_sum,
    half_up_ratio,
    line_total,
    mean_half_up,
    pct_half_up,
    round_half_up,
)
from commerce_lake.functions.scalars import (
    box_volume,
    calendar_day_diff,
    clamp_non_negative,
    haversine_km,
    hours_between,
    minutes_between,
    missing_to_zero,
    payment_label,
    size_class,
    state_region,
)

__all__ = [
    "box_volume",
    "calendar_day_diff",
    "clamp_non_negative",
    "exact",
    "exact_sum",
    "half_up_ratio",
    "haversine_km",
    "hours_between",
    "line_total",
    "mean_half_up",
    "minutes_between",
    "missing_to_zero",
    "payment_label",
    "pct_half_up",
    "round_half_up",
    "size_class",
    "state_region",
]
