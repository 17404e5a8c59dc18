"""Preparation and load jobs: fetched pages to flat text tables to typed landing tables.

- ``flatten_pages``: a category's usable pages as one flat text row per leaf record.
- ``landing_batch``: those rows conformed to the category's declared landing schema.
- ``prepare_pages``: every page's outcome (rows contributed, or why it was
  rejected), writing one flat table per category plus the rejected pages.
- ``load_landing_tables``: replace each present category's landing table,
  leave the others untouched, and report rows and unconvertible cells.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.conform import conform_text_table, rejected_cell_count
from paddock.schemas import TABLE_SPECS
from paddock.session import checkpoint_dir, new_run_id, path_join
from paddock.sources.pages import (
    FETCHED_AT,
    PAGE_ID,
    PROVENANCE,
    discover_category_schemas,
    flatten_category_pages,
    page_rejections,
)
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse, path_exists

REJECTED_TABLE = "_rejected_pages"


def flatten_pages(pages: DataFrame, category: str, provenance: bool = False) -> DataFrame:
    """Flat text rows of a category's usable pages (optionally with page provenance)."""
    flat = flatten_category_pages(pages, category)
    return flat if provenance else flat.drop(*PROVENANCE)


def landing_batch(pages: DataFrame, category: str, provenance: bool = False) -> DataFrame:
    """A category's flattened pages conformed to its declared landing schema.

    Declared columns come in declared order and type; undeclared fields found
    in the pages follow as text. With ``provenance`` the page id and fetch time
    trail every row.
    """
    spec = TABLE_SPECS[category]
    flat = flatten_category_pages(pages, category)
    conformed = conform_text_table(flat, spec.landing_schema, carry=PROVENANCE)
    return conformed if provenance else conformed.drop(*PROVENANCE)


def sorted_pages(pages: DataFrame) -> DataFrame:
    """Every page with ``rejected`` and ``reason`` (see ``page_rejections``), written once by category.

    The categories' tables are built one by one; each then reads its own page
    bodies alone, and the source is read once.
    """
    spark = pages.sparkSession
    judged = page_rejections(pages).drop("_json")
    folder = path_join(checkpoint_dir(spark), f"pages-{new_run_id()}")
    judged.write.partitionBy("category").parquet(folder)
    return spark.read.schema(judged.schema).parquet(folder).select(*judged.columns)


def prepare_pages(pages: DataFrame, warehouse: Warehouse | None = None) -> DataFrame:
    """Per page: rejected, flat rows contributed, and the rejection reason.

    A rejected page never stops the others. With a warehouse, each category's
    flat table is written to ``prepared/<category>`` and the rejected pages with
    their reason to ``prepared/_rejected_pages``; the input pages are not touched.
    """
    outcome = sorted_pages(pages)
    usable = outcome.where(~F.col("rejected"))
    schemas = discover_category_schemas(usable)
    counts = None
    for category in TABLE_SPECS:
        flat = flatten_category_pages(usable, category, schemas=schemas)
        if warehouse is not None:
            flat = warehouse.write(flat, "prepared", category)
        per_page = flat.groupBy(F.col(PAGE_ID).alias("page_id")).agg(F.count("*").alias("records"))
        counts = per_page if counts is None else counts.unionByName(per_page)
    if warehouse is not None:
        warehouse.write(
            outcome.where(F.col("rejected")).select(
                "page_id", "category", "request_url", "http_status", "fetched_at", "reason", "body"
            ),
            "prepared",
            REJECTED_TABLE,
        )
    joined = outcome.join(counts, "page_id", "left")
    return joined.select(
        "page_id",
        "category",
        "rejected",
        F.when(~F.col("rejected"), F.coalesce(F.col("records"), F.lit(0))).cast("bigint").alias("records"),
        "reason",
    )


def load_landing_tables(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the landing table of every category with usable pages; report rows and bad cells.

    Categories without a usable page keep their previous landing table. Rejected
    pages are kept with their reason in ``landing/_rejected_pages``. Write errors raise.
    """
    spark = pages.sparkSession
    outcome = sorted_pages(pages)
    warehouse.write(
        outcome.where(F.col("rejected")).select(
            "page_id", "category", "request_url", "http_status", "fetched_at", "reason", "body"
        ),
        "landing",
        REJECTED_TABLE,
    )
    present = [
        r.category
        for r in outcome.where(~F.col("rejected") | (F.col("reason") == "shape")).select("category").distinct().collect()
        if r.category in TABLE_SPECS
    ]
    usable = outcome.where(~F.col("rejected"))
    schemas = discover_category_schemas(usable)
    reports = []
    for category in sorted(present):
        spec = TABLE_SPECS[category]
        flat = flatten_category_pages(usable, category, schemas=schemas)
        flat = flat.withColumn("_bad_cells", rejected_cell_count(flat, spec.landing_schema))
        conformed = conform_text_table(flat, spec.landing_schema, carry=(*PROVENANCE, "_bad_cells"))
        conformed = conformed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            warehouse.write(conformed.drop("_bad_cells"), "landing", category)
            stats = conformed.agg(F.count("*").alias("rows"), F.sum("_bad_cells").alias("null_cells")).first()
        finally:
            conformed.unpersist()
        reports.append((category, int(stats["rows"]), int(stats["null_cells"] or 0)))
    return spark.createDataFrame(reports, "category string, rows bigint, null_cells bigint")


def read_landing(warehouse: Warehouse, category: str) -> DataFrame | None:
    """The current landing table of a category, or None if it was never loaded."""
    if not path_exists(warehouse.spark, warehouse.path("landing", category)):
        return None
    return warehouse.read("landing", category)


# ---------------------------------------------------------------- jobs (spark, root)


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return SourceTables(spark, root).api_pages


def _flatten_job(category: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return flatten_pages(_pages(spark, root), category)

    job.__name__ = f"flatten_{category}_pages_job"
    job.__doc__ = f"Flat text rows of the {category} pages of a source folder."
    return job


def _load_job(category: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        wh = Warehouse.for_source(spark, root)
        batch = landing_batch(_pages(spark, root), category, provenance=True)
        written = wh.write(batch, "landing", category)
        return written.drop(*PROVENANCE)

    job.__name__ = f"load_{category}_landing_job"
    job.__doc__ = f"Replace the {category} landing table from the pages of a source folder and return it."
    return job


flatten_result_pages_job = _flatten_job("results")
flatten_sprint_pages_job = _flatten_job("sprint")
flatten_qualifying_pages_job = _flatten_job("qualifying")
flatten_pitstop_pages_job = _flatten_job("pitstops")
flatten_lap_pages_job = _flatten_job("laps")
flatten_driver_standing_pages_job = _flatten_job("driverstandings")
flatten_constructor_standing_pages_job = _flatten_job("constructorstandings")

load_result_landing_job = _load_job("results")
load_sprint_landing_job = _load_job("sprint")
load_qualifying_landing_job = _load_job("qualifying")
load_pitstop_landing_job = _load_job("pitstops")
load_lap_landing_job = _load_job("laps")
load_driver_standing_landing_job = _load_job("driverstandings")
load_constructor_standing_landing_job = _load_job("constructorstandings")


def prepare_pages_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare_pages(_pages(spark, root), Warehouse.for_source(spark, root))


def load_landing_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return load_landing_tables(_pages(spark, root), Warehouse.for_source(spark, root))


__all__ = [
    "FETCHED_AT",
    "PAGE_ID",
    "flatten_pages",
    "landing_batch",
    "load_landing_tables",
    "prepare_pages",
]
