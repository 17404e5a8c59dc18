"""Surrogate keys, flags and buckets used by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*parts: Column | str, sep: str = "_") -> Column:
    """Parts joined by ``sep`` in plain decimal; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL-in, NULL-out rule.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(part).cast("string"))
    return F.concat(*pieces)


def champion_flag(position: Column | str) -> Column:
    """1 when the position is 1, else 0 (NULL positions give 0)."""
    return F.when(_col(position) == 1, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


# Pit-stop strategy labels for stop counts 0, 1 and 2; everything else is the last label.
STRATEGY_LABELS = ("No pitstop", "1 pitstop", "2 pitstops", "3+ pitstops")


def strategy_bucket(stop_count: Column | str) -> Column:
    """Strategy label of a stop count; any other count, NULL included, is ``3+ pitstops``."""
    c = _col(stop_count)
    return (
        F.when(c == 0, STRATEGY_LABELS[0])
        .when(c == 1, STRATEGY_LABELS[1])
        .when(c == 2, STRATEGY_LABELS[2])
        .otherwise(STRATEGY_LABELS[3])
    )
