"""Column expressions: duration parsing, lenient casts, keys and flags."""

from paddock.functions.casting import (
    lenient_cast,
    text_to_date,
    text_to_double,
    text_to_long,
)
from paddock.functions.durations import duration_seconds
from paddock.functions.keys import champion_flag, composite_key, strategy_bucket

__all__ = [
    "champion_flag",
    "composite_key",
    "duration_seconds",
    "lenient_cast",
    "strategy_bucket",
    "text_to_date",
    "text_to_double",
    "text_to_long",
]
