"""Relational building blocks shared by the racing models.

Everything here is plain DataFrame composition so Catalyst can prune columns,
push filters and pick join strategies. Two scale rules run through it:

- Group extremes (largest season per driver, fastest lap per race, ...) are
  computed with ``groupBy`` (partially aggregated on the map side, so a hot
  group never lands in one task) and joined back, instead of a window over
  the whole group.
- No join carries a hint: the planner broadcasts a side that is small in bytes,
  and AQE splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_value(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    how: str = "min",
    null_keys_group: bool = True,
) -> DataFrame:
    """Add the per-group min or max of ``value`` as column ``name`` on every row.

    Equivalent to ``agg(value).over(Window.partitionBy(keys))`` but computed
    with a partially aggregated ``groupBy`` and a join back, so a group holding
    a large share of the rows never has to fit in one task. With
    ``null_keys_group`` NULL keys form their own group, as a window would.
    """
    agg = F.min(value) if how == "min" else F.max(value)
    extremes = df.groupBy(*keys).agg(agg.alias(name))
    if not keys:
        raise ValueError("attach_group_value needs at least one grouping key")
    if null_keys_group:
        renamed = extremes.select(*[F.col(k).alias(f"__g_{k}") for k in keys], name)
        cond = None
        for k in keys:
            c = df[k].eqNullSafe(renamed[f"__g_{k}"])
            cond = c if cond is None else cond & c
        return df.join(renamed, cond, "left").drop(*[f"__g_{k}" for k in keys])
    return df.join(extremes, list(keys), "left")


def rows_at_extreme(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    how: str = "min",
) -> DataFrame:
    """Rows whose ``value`` equals the group's min (or max); ties keep every such row.

    Rows with a NULL key or NULL value never qualify. The extreme per group is
    a partial aggregate, then an equi-join on key and value keeps the winners.
    """
    clean = df
    for k in [*keys, value]:
        clean = clean.where(F.col(k).isNotNull())
    agg = F.min(value) if how == "min" else F.max(value)
    extremes = clean.groupBy(*keys).agg(agg.alias(value))
    return clean.join(extremes, [*keys, value], "left_semi").select(*df.columns)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Every row of each key's greatest ``order`` value (ties kept, NULL keys dropped)."""
    keys = [key] if isinstance(key, str) else list(key)
    return rows_at_extreme(df, keys, order, how="max")


def id_remap(
    df: DataFrame,
    mapping: DataFrame,
    key: str,
    out: str | None = None,
    map_from: str = "constructor_id",
    map_to: str = "new_id",
) -> DataFrame:
    """Replace ``df[key]`` by the mapping's non-NULL target id (one hop), else keep it.

    The mapping is a small alias lookup.
    """
    out = out or key
    m = (
        mapping.select(F.col(map_from).alias("__map_from"), F.col(map_to).alias("__map_to"))
    )
    joined = df.join(m, df[key] == m["__map_from"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__map_to"), F.col(key))).drop(
        "__map_from", "__map_to"
    )


def lookup_enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    take: str,
    alias: str | None = None,
) -> DataFrame:
    """Attach ``lookup[take]`` where ``df[left_on]`` equals ``lookup[right_on]`` exactly.

    Case, spaces and accents all matter; misses give NULL. The lookup's first
    column is unique, so this never multiplies rows.
    """
    alias = alias or take
    lk = (
        lookup.select(F.col(right_on).alias("__lk_key"), F.col(take).alias("__lk_val"))
    )
    joined = df.join(lk, df[left_on] == lk["__lk_key"], "left")
    return joined.withColumnRenamed("__lk_val", alias).drop("__lk_key")
