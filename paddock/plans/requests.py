"""What to request from the racing API, and what its answers are worth.

- ``plan_requests``: the requests of the races in a lookback window, for the daily run.
- ``history_requests``: the requests of every race of every series, for a first load.
- ``counted_pages``: the pages that answer each URL, the latest fetch of each offset.
- ``request_outcomes``: whether a request's pages hold all records that the API announced.
- ``daily_ingest`` and ``full_history_load``: store the answers and report what is incomplete.

Pages come from :func:`paddock.sources.fetch.fetch_pages`, or from a table of
pages that were fetched before. Both jobs can so be repeated, or made good
later, without asking the API again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.casting import text_to_long
from paddock.functions.keys import composite_key
from paddock.plans.landing import load_landing_tables, read_landing
from paddock.plans.schedule import latest_schedules, load_schedule_landing
from paddock.plans.staging import upsert_landing
from paddock.schemas import ROUND_CATEGORIES, SEASON_CATEGORIES, TABLE_SPECS
from paddock.session import checkpoint_dir
from paddock.sources.archive import archive_pages
from paddock.sources.pages import page_leaf_records, usable_pages
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse

DEFAULT_BASE_URL = "https://api.racing-archive.example/"
DEFAULT_LOOKBACK_DAYS = 5
#: The daily run looks back from the latest race up to this day.
DEFAULT_LAST_DAY = dt.date(2026, 12, 10)

REQUEST = ["series", "category", "season", "round", "url"]


def _requests(races: DataFrame, base_url: str) -> DataFrame:
    """One request per race and round-level category, and one per season and season-level category."""

    def urls(of: DataFrame, categories: tuple[str, ...], *path: str) -> DataFrame:
        category = F.explode(F.array(*map(F.lit, categories))).alias("category")
        number = F.col("round") if "round" in path else F.lit(None).cast("bigint").alias("round")
        url = F.concat(F.lit(base_url), composite_key("series", *path, "category", sep="/")).alias("url")
        return of.select("series", category, "season", number).select("series", "category", "season", "round", url)

    rounds = races.select("series", "season", "round").dropna().distinct()
    per_round = urls(rounds, ROUND_CATEGORIES, "season", "round")
    return per_round.unionByName(urls(rounds.select("series", "season").distinct(), SEASON_CATEGORIES, "season"))


def plan_requests(
    schedules: DataFrame,
    as_of: dt.date | None = None,
    days: int = DEFAULT_LOOKBACK_DAYS,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """Requests for the races dated up to ``days`` before ``as_of``, of all series.

    ``as_of`` defaults to the latest race day that isn't after
    :data:`DEFAULT_LAST_DAY`. Filtering races first keeps the number of
    requests in proportion to the window, not to the calendar.
    """
    dated = schedules.dropna(subset=["season", "round", "date"])
    day = as_of or dated.where(F.col("date") <= F.lit(DEFAULT_LAST_DAY)).agg(F.max("date")).first()[0] or DEFAULT_LAST_DAY
    return _requests(dated.where(F.col("date").between(F.lit(day - dt.timedelta(days=days)), F.lit(day))), base_url)


def history_requests(schedules: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Requests for every race of every series, future ones included."""
    return _requests(schedules, base_url)


def counted_pages(pages: DataFrame) -> DataFrame:
    """The latest usable page of every URL and offset: ``url``, ``page_offset``, ``page_id``, ``total`` and ``records``.

    Only numbers are grouped, so page bodies are never shuffled.
    """
    body = F.col("_json")
    total = text_to_long(F.try_variant_get(body, "$.MRData.total", "string"))
    return (
        usable_pages(pages)
        .select(
            F.substring_index("request_url", "?", 1).alias("url"),
            "page_offset",
            F.struct("fetched_at", "page_id", total.alias("total"), page_leaf_records(body).alias("records")).alias("page"),
        )
        .groupBy("url", "page_offset")
        .agg(F.max("page").alias("page"))
        .select("url", "page_offset", "page.page_id", "page.total", "page.records")
    )


def request_outcomes(requests: DataFrame, counted: DataFrame) -> DataFrame:
    """Every request with ``total``, ``records``, the number of ``pages`` and whether they are ``complete``.

    ``total`` is what the first page announces, NULL without one.
    """
    answered = counted.groupBy("url").agg(
        F.max(F.when(F.col("page_offset") == 0, F.col("total"))).alias("total"),
        F.sum("records").alias("records"),
        F.count("*").alias("pages"),
    )
    return requests.join(answered, "url", "left").select(
        *REQUEST,
        "total",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("pages", F.lit(0)).alias("pages"),
        F.coalesce(F.col("records") == F.col("total"), F.lit(False)).alias("complete"),
    )


def incomplete_requests(outcomes: DataFrame, pages: DataFrame) -> DataFrame:
    """The requests that lack records, with the last status the API gave for them and what is missing."""
    last = pages.groupBy(F.substring_index("request_url", "?", 1).alias("url")).agg(
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status")
    )
    error = (
        F.when(F.col("last_status").isNull(), "never answered")
        .when(F.col("total").isNull(), "no usable first page")
        .otherwise(F.format_string("%d of %d records", "records", "total"))
    )
    return outcomes.where(~F.col("complete")).join(last, "url", "left").select(*REQUEST, "last_status", error.alias("error"))


def _answers(pages: DataFrame, counted: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The pages that count for these requests."""
    wanted = counted.join(outcomes.select("url"), "url", "left_semi").select("page_id")
    return pages.join(wanted, "page_id", "left_semi")


def _examine(requests: DataFrame, pages: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Counted pages and request outcomes, read once; the incomplete requests are kept with their errors."""
    checkpoint_dir(pages.sparkSession)
    counted = counted_pages(pages).checkpoint()
    outcomes = request_outcomes(requests, counted).checkpoint()
    warehouse.write(incomplete_requests(outcomes, pages), "raw", "incomplete_requests")
    return counted, outcomes


def daily_ingest(requests: DataFrame, pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Archive the answers to ``requests`` and sum up this run by series, category and season.

    Requests without records store nothing. Incomplete ones are kept with their
    error in ``raw/incomplete_requests``.
    """
    counted, outcomes = _examine(requests, pages, warehouse)
    archive_pages(_answers(pages, counted, outcomes.where(F.col("total") != 0)), warehouse.path("raw", "archive"))
    stored = F.coalesce(F.col("total") != 0, F.lit(False))
    return outcomes.groupBy("series", "category", "season").agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("complete")).alias("incomplete"),
        F.sum(F.when(stored, F.col("pages")).otherwise(0)).alias("pages"),
        F.sum(F.when(stored, F.col("records")).otherwise(0)).alias("records"),
    )


def full_history_load(requests: DataFrame, pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build archive, landing and staged tables from the answers to ``requests`` and return every request's outcome.

    The staged tables start from the answers alone. Loading again adds what was
    missing: stored pages are skipped, and newer fetches replace older ones by key.
    """
    counted, outcomes = _examine(requests, pages, warehouse)
    answers = _answers(pages, counted, outcomes)
    archive_pages(answers, warehouse.path("raw", "archive"))
    load_landing_tables(answers, warehouse)
    for category in TABLE_SPECS:
        if (landing := read_landing(warehouse, category)) is not None:
            upsert_landing(warehouse, category, landing)
    return outcomes.drop("pages")


# ---------------------------------------------------------------- jobs (spark, root)


def plan_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_requests(latest_schedules(SourceTables(spark, root).schedule_pages))


def daily_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the stored schedules, then archive the stored answers for the races of the last days."""
    tables, warehouse = SourceTables(spark, root), Warehouse.for_source(spark, root)
    schedules = load_schedule_landing(tables.schedule_pages, warehouse)
    return daily_ingest(plan_requests(schedules), tables.api_pages, warehouse)


def full_history_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The first load of all series from the stored answers, in a warehouse of its own (``history``)."""
    tables, base = SourceTables(spark, root), Warehouse.for_source(spark, root)
    warehouse = Warehouse(spark, base.path("history", "warehouse"))
    schedules = load_schedule_landing(tables.schedule_pages, warehouse)
    return full_history_load(history_requests(schedules), tables.api_pages, warehouse)


def answered_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """The pages that answer the requests for all races, the latest fetch of each offset."""
    tables = SourceTables(spark, root)
    counted = counted_pages(tables.api_pages)
    return history_requests(latest_schedules(tables.schedule_pages)).join(counted, "url")
