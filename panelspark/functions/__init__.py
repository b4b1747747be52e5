"""Column expressions shared by the operators: text parsing, rounding, ratios, labels."""

from panelspark.functions.numeric import (
    abs_change,
    cents,
    default_period_range,
    parse_period,
    parse_value,
    pct_change,
    ratio,
    round2,
    share_text,
    strip_ws,
)
from panelspark.functions.labels import translate

__all__ = [
    "abs_change",
    "cents",
    "default_period_range",
    "parse_period",
    "parse_value",
    "pct_change",
    "ratio",
    "round2",
    "share_text",
    "strip_ws",
    "translate",
]
