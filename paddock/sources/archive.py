"""The raw page archive: fetched pages stored as JSON lines, each page once over all runs.

Every usable page becomes one line ``{"page_id", "request_url", "page_offset",
"http_status", "fetched_at", "page": <the response body>}``. An archive has two
parts:

- ``pages/load=<id>/category=<c>/season=<s>/``: the lines that one load added;
- ``index/load=<id>/season=<s>/``: the ids of these pages, written last.

A load counts once its index is complete, so what a stopped run left behind is
never read, and running it again under the same id replaces just that. The
index also tells which pages are stored without reading any body, and only for
the seasons at hand.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.upsert import season_filter, touched_seasons
from paddock.session import new_run_id, path_join
from paddock.sources.pages import page_leaf_records, usable_pages
from paddock.sources.warehouse import list_folders, table_exists

# Layout of the archive as read back: the line, then the partition columns.
ARCHIVE_SCHEMA = "value string, load string, category string, season bigint"
INDEX_SCHEMA = "page_id bigint, load string, season bigint"


def archive_lines(usable: DataFrame) -> DataFrame:
    """One JSON line per page (metadata plus the body as a nested object), with ``page_id``, ``category`` and ``season``."""
    meta = F.to_json(
        F.struct(
            "page_id",
            "request_url",
            "page_offset",
            "http_status",
            F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss").alias("fetched_at"),
        )
    )
    body = F.regexp_replace(F.trim(F.col("body")), r"[\r\n]+", " ")
    line = F.concat(F.expr("substr(meta, 1, length(meta) - 1)"), F.lit(',"page":'), body, F.lit("}"))
    return usable.withColumn("meta", meta).select(line.alias("value"), "page_id", "category", "season")


def complete_loads(spark: SparkSession, archive_root: str) -> list[str]:
    """The ids of all loads that were written to their end."""
    index = path_join(archive_root, "index")
    names = [name for name in list_folders(spark, index) if name.startswith("load=")]
    return sorted(name.partition("=")[2] for name in names if table_exists(spark, path_join(index, name)))


def _read_loads(spark: SparkSession, archive_root: str, part: str, form: str, schema: str, loads: list[str]) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], schema)
    folder = path_join(archive_root, part)
    reader = spark.read.format(form).schema(schema).option("basePath", folder)
    return reader.load([path_join(folder, f"load={load}") for load in loads])


def archive_pages(pages: DataFrame, archive_root: str, load: str | None = None) -> None:
    """Add the usable pages that no other load has stored, by ``page_id``.

    ``load`` names what is added; a load that is run again replaces its own pages alone.
    """
    spark = pages.sparkSession
    load = load or new_run_id()
    others = [name for name in complete_loads(spark, archive_root) if name != load]
    lines = archive_lines(usable_pages(pages))
    if others:
        stored = _read_loads(spark, archive_root, "index", "parquet", INDEX_SCHEMA, others)
        stored = stored.where(season_filter(touched_seasons(pages)))
        lines = lines.join(stored.select("page_id"), "page_id", "left_anti")
    lines = lines.persist(StorageLevel.DISK_ONLY)
    try:
        if not lines.isEmpty():
            written = path_join(archive_root, "pages", f"load={load}")
            lines.drop("page_id").write.mode("overwrite").partitionBy("category", "season").text(written)
            index = path_join(archive_root, "index", f"load={load}")
            lines.select("page_id", "season").write.mode("overwrite").partitionBy("season").parquet(index)
    finally:
        lines.unpersist()


def load_page_ids(spark: SparkSession, archive_root: str, load: str) -> DataFrame:
    """``page_id`` of every page that a load added; none unless it was written to its end."""
    own = [name for name in complete_loads(spark, archive_root) if name == load]
    return _read_loads(spark, archive_root, "index", "parquet", INDEX_SCHEMA, own).select("page_id")


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """Archived pages: ``load, category, season, page_id, fetched_at, page`` (page as VARIANT)."""
    lines = _read_loads(spark, archive_root, "pages", "text", ARCHIVE_SCHEMA, complete_loads(spark, archive_root))
    v = F.try_parse_json("value")
    return lines.select(
        "load",
        "category",
        "season",
        F.try_variant_get(v, "$.page_id", "bigint").alias("page_id"),
        F.try_variant_get(v, "$.fetched_at", "timestamp_ntz").alias("fetched_at"),
        F.try_variant_get(v, "$.page", "variant").alias("page"),
    )


def archive_summary(spark: SparkSession, archive_root: str) -> DataFrame:
    """Stored pages and leaf records per category and season."""
    return (
        read_archive(spark, archive_root)
        .groupBy("category", "season")
        .agg(F.count("*").alias("pages"), F.sum(page_leaf_records(F.col("page"))).cast("bigint").alias("records"))
    )
