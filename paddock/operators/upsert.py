"""Keyed upserts on season-partitioned Parquet tables.

A staged table accumulates history: each load merges a fetched batch in by
key, replacing every row of a matching key with the batch's rows for that
key, inserting new keys and never deleting. Keys with a NULL part never
match, so such rows always stay (and batch rows with one are inserted).

When the same key arrives in several fetches of one batch, only the rows of
the latest fetch day are used (all of them, repeats included).

On disk only the seasons the batch touches are read and rewritten: every
upsert key contains the season, so the merge is confined to those partitions
(dynamic partition overwrite). The merged rows are checkpointed before the
overwrite so the write never reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import checkpoint_dir
from paddock.sources.warehouse import Warehouse, table_exists

FETCH_DAY = "_fetch_day"


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def latest_fetch_rows(batch: DataFrame, keys: Sequence[str], fetched_at: str = "_fetched_at") -> DataFrame:
    """Batch rows from each key's latest fetch day (UTC); rows with a NULL key part are all kept.

    The latest day per key is a partially aggregated ``groupBy`` joined back,
    so one heavily repeated key never has to fit in one task.
    """
    dated = batch.withColumn(FETCH_DAY, F.to_date(F.col(fetched_at)))
    keyed = dated.where(~_any_null(keys))
    latest = keyed.groupBy(*keys).agg(F.max(FETCH_DAY).alias(FETCH_DAY))
    used = keyed.join(latest, [*keys, FETCH_DAY], "left_semi").select(*dated.columns)
    return used.unionByName(dated.where(_any_null(keys))).drop(FETCH_DAY)


def keyed_merge(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], source: str | None = None
) -> DataFrame:
    """Target rows whose key equals no batch key, plus every batch row (in target column order).

    With ``source`` (a column naming where each batch row came from, NULL for
    rows that did not come from a batch), target rows loaded earlier from the
    same sources are replaced too, so replaying a batch changes nothing even
    for rows whose key has a NULL part.
    """
    batch_keys = batch.select(*keys).where(~_any_null(keys)).distinct()
    kept = target.join(batch_keys, list(keys), "left_anti")
    if source is not None:
        sources = batch.select(source).where(F.col(source).isNotNull()).distinct()
        kept = kept.join(sources, source, "left_anti")
    return kept.select(*target.columns).unionByName(batch.select(*target.columns))


def merge_page_batch(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], page_id: str = "_page_id"
) -> DataFrame:
    """Merge incoming rows, with the id and fetch day of their pages, into target rows.

    Of each key only the rows of its latest fetch day stay, wherever they came
    from, so an old batch loaded again after a newer one changes nothing. Rows
    without a fetch day are history: any fetched row of their key replaces them.
    Rows whose key has a NULL part are added once per page.
    """
    applied = target.where(F.col(page_id).isNotNull()).select(page_id).distinct()
    fresh = incoming.join(applied, page_id, "left_anti").select(*target.columns)
    keyed = fresh.where(~_any_null(keys))
    incoming_keys = keyed.select(*keys).distinct()
    untouched = target.join(incoming_keys, list(keys), "left_anti").select(*target.columns)
    affected = target.join(incoming_keys, list(keys), "left_semi").select(*target.columns)
    pooled = affected.unionByName(keyed)
    latest = pooled.groupBy(*keys).agg(F.max(FETCH_DAY).alias("__latest"))
    resolved = (
        pooled.join(latest, list(keys))
        .where(F.col(FETCH_DAY) == F.col("__latest"))
        .select(*target.columns)
    )
    return untouched.unionByName(resolved).unionByName(fresh.where(_any_null(keys)))


def touched_seasons(batch: DataFrame, season: str = "season") -> list:
    """Distinct seasons of a batch (a handful of values: seasons are a small bounded domain)."""
    return [r[0] for r in batch.select(season).distinct().collect()]


def merge_touched(
    target: DataFrame, batch: DataFrame, merge: Callable[[DataFrame], DataFrame], season: str = "season"
) -> DataFrame:
    """``merge`` applied to the target rows of the batch's seasons; all other rows pass by it unchanged.

    Keys contain the season, so no other row can match. A long history is then
    neither shuffled nor sorted for the sake of its last season.
    """
    touched = F.coalesce(season_filter(touched_seasons(batch, season), season), F.lit(False))
    merged = merge(target.where(touched))
    return target.where(~touched).select(*merged.columns).unionByName(merged)


def season_filter(seasons: Sequence, season: str = "season") -> Column:
    values = [s for s in seasons if s is not None]
    cond = F.col(season).isin(values) if values else F.lit(False)
    if any(s is None for s in seasons):
        cond = cond | F.col(season).isNull()
    return cond


def upsert_table(
    warehouse: Warehouse,
    layer: str,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    bootstrap: DataFrame | None = None,
    cluster_by: Sequence[str] = (),
    season: str = "season",
    source: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into the season-partitioned table ``layer/name`` and return the table.

    The first run writes ``bootstrap`` (accumulated history) merged with the
    batch, in one write that leaves the history's rows in their tasks. Later
    runs rewrite only the seasons present in the batch, clustered. With ``source`` the table keeps each batch row's source id (see
    ``keyed_merge``); ``bootstrap`` must then carry that column too, NULL for
    history rows.
    """
    spark = batch.sparkSession
    columns = (bootstrap if bootstrap is not None else batch).columns
    path = warehouse.path(layer, name)
    schema = (bootstrap if bootstrap is not None else batch).schema

    def merge(target: DataFrame) -> DataFrame:
        incoming = batch.select(*columns)
        return merge_page_batch(target, incoming, keys, source) if source else keyed_merge(target, incoming, keys)

    if not table_exists(spark, path):
        # First run: the table is the history merged with the batch, written once.
        initial = (
            merge_touched(bootstrap, batch, merge, season)
            if bootstrap is not None
            else batch.select(*columns)
        )
        warehouse.write(initial, layer, name, partition_by=[season], gather=False)
        return warehouse.read(layer, name, schema=schema, order=columns)
    current = warehouse.read(layer, name, schema=schema, order=columns)
    seasons = touched_seasons(batch, season)
    if seasons:
        checkpoint_dir(spark)
        merged = merge(current.where(season_filter(seasons, season))).checkpoint(eager=True)
        warehouse.write(
            merged, layer, name, partition_by=[season], cluster_by=cluster_by, mode="overwrite", dynamic=True
        )
    return warehouse.read(layer, name, schema=schema, order=columns)
