"""Staged tables: renamed source columns with the latest fetched batch merged in by key.

History is the flat source table (all rows, repeats kept). The batch is the
category's landing rows from the fetched pages, without undeclared fields.
Both are renamed to the staged names; then every history row whose key
matches no used batch row is kept and all used batch rows are added. No value
is changed, cast or cleaned.

``staged_frame`` gives the merged table as a lazy DataFrame (what the models
read); ``stage_category`` persists it as a season-partitioned table, rewriting
only the seasons the batch touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.upsert import FETCH_DAY, keyed_merge, latest_fetch_rows, merge_touched, upsert_table
from paddock.plans.landing import landing_batch
from paddock.schemas import TABLE_SPECS
from paddock.session import checkpoint_dir
from paddock.sources.pages import FETCHED_AT, PAGE_ID
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse

# Staged table name of each category.
STAGED_NAMES = {
    "results": "stg_results",
    "sprint": "stg_sprint",
    "qualifying": "stg_qualifying",
    "pitstops": "stg_pitstops",
    "laps": "stg_laps",
    "driverstandings": "stg_driverstandings",
    "constructorstandings": "stg_constructorstandings",
}


def rename_to_staged(df: DataFrame, category: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """The category's declared flat columns, in order, under their staged names."""
    spec = TABLE_SPECS[category]
    cols = [F.col(f"`{flat}`").alias(staged) for flat, _, staged in spec.columns]
    return df.select(*cols, *carry)


def staged_history(tables: SourceTables, category: str) -> DataFrame:
    """The flat source table of a category, renamed (all rows, repeats kept)."""
    return rename_to_staged(tables[TABLE_SPECS[category].source_table], category)


def used_batch_rows(landing: DataFrame, category: str) -> DataFrame:
    """Landing rows reduced to each key's latest fetch day, renamed, with their page id last."""
    spec = TABLE_SPECS[category]
    renamed = rename_to_staged(landing, category, carry=(PAGE_ID, FETCHED_AT))
    return latest_fetch_rows(renamed, spec.upsert_key, FETCHED_AT).drop(FETCHED_AT)


def staged_batch(pages: DataFrame, category: str, with_page_id: bool = False) -> DataFrame:
    """The used batch rows of a category: latest fetch day per key, renamed, no undeclared fields.

    The batch (one fetch's worth of pages) is parsed once and checkpointed:
    the merge reads it several times (its keys, its latest fetch days, its
    rows), and a checkpoint keeps each of those from re-parsing the pages.
    """
    checkpoint_dir(pages.sparkSession)
    used = used_batch_rows(landing_batch(pages, category, provenance=True), category)
    used = used.checkpoint(eager=True)
    return used if with_page_id else used.drop(PAGE_ID)


def staged_frame(spark: SparkSession, root: str, category: str) -> DataFrame:
    """History merged with the latest batch by key, as a lazy DataFrame."""
    tables = SourceTables(spark, root)
    history = staged_history(tables, category)
    batch = staged_batch(tables.api_pages, category)
    return merge_touched(history, batch, lambda rows: keyed_merge(rows, batch, TABLE_SPECS[category].upsert_key))


def key_conflicts(batch: DataFrame, category: str) -> DataFrame:
    """Upsert keys that several used batch rows share: how many rows, and how many different ones."""
    keys = list(TABLE_SPECS[category].upsert_key)
    versions = batch.dropna(subset=keys).groupBy(*batch.columns).agg(F.count("*").alias("copies"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("copies").alias("rows"), F.count("*").alias("versions"))
        .where(F.col("rows") > 1)
    )


def upsert_key_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """The conflicting keys of all seven staged tables, for which a merge of one row per key would fail."""
    pages = SourceTables(spark, root).api_pages
    frames = []
    for category, name in STAGED_NAMES.items():
        entity = "constructor_id" if category == "constructorstandings" else "driver_id"
        item = [k for k in TABLE_SPECS[category].upsert_key if k not in ("season", "round", entity)]
        frames.append(
            key_conflicts(staged_batch(pages, category), category).select(
                F.lit(name).alias("relation"),
                "season",
                "round",
                F.col(entity).alias("entity_id"),
                (F.col(item[0]) if item else F.lit(None)).cast("bigint").alias("item"),
                "rows",
                "versions",
            )
        )
    return reduce(DataFrame.unionByName, frames)


def upsert_landing(warehouse: Warehouse, category: str, landing: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Upsert landing rows, which carry page ids and fetch times, into the persisted staged table and return it.

    The first run creates the table from ``history``, or from the landing rows
    alone; later runs rewrite only the seasons among these. On disk each row
    keeps its page id and fetch day, so loading the same or older pages again
    changes nothing.
    """
    spec = TABLE_SPECS[category]
    checkpoint_dir(landing.sparkSession)
    renamed = rename_to_staged(landing, category, carry=(PAGE_ID, FETCHED_AT))
    batch = renamed.withColumn(FETCH_DAY, F.to_date(FETCHED_AT)).drop(FETCHED_AT).checkpoint()
    if history is None:
        bootstrap = batch.limit(0)
    else:
        bootstrap = history.withColumns({PAGE_ID: F.lit(None).cast("bigint"), FETCH_DAY: F.lit(None).cast("date")})
    return upsert_table(
        warehouse,
        "staging",
        STAGED_NAMES[category],
        batch,
        spec.upsert_key,
        bootstrap=bootstrap,
        cluster_by=spec.cluster_by,
        source=PAGE_ID,
    )


def stage_category(
    spark: SparkSession,
    root: str,
    category: str,
    warehouse: Warehouse | None = None,
    landing: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the latest batch into the persisted staged table and return the table.

    The batch comes from ``landing`` (a landing table with page ids and fetch
    times) when given, else from the fetched pages of ``root``; the first run
    creates the table from the source history (see :func:`upsert_landing`). With
    ``strict`` a batch with several rows for one key raises and changes nothing.
    """
    tables = SourceTables(spark, root)
    wh = warehouse or Warehouse.for_source(spark, root)
    rows = landing if landing is not None else landing_batch(tables.api_pages, category, provenance=True)
    if strict and not key_conflicts(used_batch_rows(rows, category).drop(PAGE_ID), category).isEmpty():
        raise ValueError(f"The {category} batch holds several rows for one key")
    return upsert_landing(wh, category, rows, staged_history(tables, category)).drop(PAGE_ID, FETCH_DAY)


def _stage_job(category: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return stage_category(spark, root, category)

    job.__name__ = f"{STAGED_NAMES[category]}_job"
    job.__doc__ = f"Merge the latest {category} batch into its staged table and return the table."
    return job


stg_results_job = _stage_job("results")
stg_sprint_job = _stage_job("sprint")
stg_qualifying_job = _stage_job("qualifying")
stg_pitstops_job = _stage_job("pitstops")
stg_laps_job = _stage_job("laps")
stg_driverstandings_job = _stage_job("driverstandings")
stg_constructorstandings_job = _stage_job("constructorstandings")
