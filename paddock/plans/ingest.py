"""Ingest jobs: the stored calendar, the lookback window, and what fetched pages hold.

- ``schedule_freshness``: the calendar's latest race date and whether it is stale.
- ``lookback_races``: races in the window ``[as_of - days, as_of]``, both ends inclusive.
- ``refresh_schedule``: reuse the stored calendar unless stale, else page
  through the schedule endpoint and replace it.

Requests and their answers are in :mod:`paddock.plans.requests`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.conform import conform_text_table
from paddock.plans.landing import PROVENANCE
from paddock.schemas import CALENDAR_COLUMNS, CALENDAR_SCHEMA
from paddock.sources.archive import archive_pages, archive_summary
from paddock.sources.fetch import fetch_pages
from paddock.sources.pages import (
    drop_empty_pages,
    envelope_unwrap,
    flatten_page_records,
    page_metadata,
    page_offsets,
    page_schema_drift,
)
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse, path_exists

# Defaults: the day a job runs for, and the lookback in days.
DEFAULT_AS_OF = dt.date(2026, 12, 10)
DEFAULT_LOOKBACK_DAYS = 5


def schedule_freshness(race_calendar: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row: the latest race date, and ``stale`` when it is on or before ``as_of`` (or missing)."""
    last = race_calendar.agg(F.max("date").alias("last_date"))
    return last.select(
        "last_date",
        F.coalesce(F.col("last_date") <= F.lit(as_of), F.lit(True)).alias("stale"),
    )


def lookback_races(
    race_calendar: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Calendar rows dated within ``days`` before ``as_of``, both ends inclusive (repeats kept)."""
    start = as_of - dt.timedelta(days=days)
    return race_calendar.where(F.col("date").between(F.lit(start), F.lit(as_of))).select(
        "season", "round", "raceName", "Circuit_circuitId", "date"
    )


def calendar_from_schedule_pages(pages: DataFrame) -> DataFrame:
    """Races of fetched schedule pages, flattened and typed like the stored calendar."""
    flat = flatten_page_records(pages, (), [n for n, _, _ in CALENDAR_COLUMNS])
    return conform_text_table(flat, CALENDAR_SCHEMA, keep_undeclared=False, carry=()).drop(*PROVENANCE)


def refresh_schedule(
    spark: SparkSession,
    stored_path: str,
    transport,
    schedule_url: str,
    as_of: dt.date = DEFAULT_AS_OF,
    pause: float = 0.3,
    timeout: float = 10.0,
) -> DataFrame:
    """The stored calendar if fresh; otherwise fetch every schedule page, replace it and return it.

    A missing stored calendar counts as stale. If a page failed, or the pages
    hold fewer races than they announce, the stored calendar stays as it is and
    the job raises. The fetched races are checkpointed, so the overwrite never
    reads the files it replaces.
    """
    if path_exists(spark, stored_path):
        stored = spark.read.schema(CALENDAR_SCHEMA).parquet(stored_path)
        if not schedule_freshness(stored, as_of).first()["stale"]:
            return stored
    plan = spark.createDataFrame(
        [("schedule", None, None, schedule_url)], "category string, season bigint, round bigint, url string"
    )
    pages, failures = fetch_pages(plan, transport, timeout=timeout, pause=pause)
    failed = failures.count()
    if failed:
        raise RuntimeError(f"{failed} schedule pages failed; the stored calendar was not replaced")
    calendar = calendar_from_schedule_pages(pages).checkpoint(eager=True)
    announced = page_metadata(pages).agg(F.max("total")).first()[0]
    found = calendar.count()
    if announced is None or found < announced:
        raise RuntimeError(f"{found} of {announced} races arrived; the stored calendar was not replaced")
    calendar.write.mode("overwrite").parquet(stored_path)
    return spark.read.schema(CALENDAR_SCHEMA).parquet(stored_path)


# ---------------------------------------------------------------- jobs (spark, root)


def schedule_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return schedule_freshness(SourceTables(spark, root).race_calendar)


def lookback_races_job(spark: SparkSession, root: str) -> DataFrame:
    return lookback_races(SourceTables(spark, root).race_calendar)


def page_offsets_job(spark: SparkSession, root: str) -> DataFrame:
    return page_offsets(SourceTables(spark, root).api_pages)


def drop_empty_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_empty_pages(SourceTables(spark, root).api_pages)


def page_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    return page_metadata(SourceTables(spark, root).api_pages)


def envelope_unwrap_job(spark: SparkSession, root: str) -> DataFrame:
    return envelope_unwrap(SourceTables(spark, root).api_pages)


def page_schema_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return page_schema_drift(SourceTables(spark, root).api_pages)


def archive_raw_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Add the usable pages of a source folder to its archive and sum up what is stored."""
    archive_root = Warehouse.for_source(spark, root).path("raw", "archive")
    archive_pages(SourceTables(spark, root).api_pages, archive_root)
    return archive_summary(spark, archive_root)
