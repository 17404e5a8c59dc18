"""The daily run from fetched pages to the warehouse: every new page of all seven categories, once.

Page files are followed as a stream, whose checkpoint remembers the files that
were consumed. Each micro-batch is one load:

1. its usable pages go to the archive, except those that an earlier load stored;
2. unusable pages are set aside with their reason;
3. what the archive took in is flattened into the landing tables of its categories;
4. and upserted into the staged tables.

A stopped run repeats its last load under the same id, and every step takes
that: the archive replaces what this load wrote, and staged tables skip the
pages they hold. So the staged tables depend on the pages alone, not on how
these were split, ordered or interrupted. The marts are rebuilt after the last
load, if any is new to them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from paddock.operators.upsert import FETCH_DAY
from paddock.plans.landing import load_landing_tables, read_landing
from paddock.plans.refresh import Refresh, build_models
from paddock.plans.staging import STAGED_NAMES, staged_history, upsert_landing
from paddock.schemas import TABLE_SPECS
from paddock.sources.archive import archive_pages, complete_loads, load_page_ids
from paddock.sources.pages import FETCHED_AT, PAGE_ID, page_rejections
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse, table_exists, write_parquet
from paddock.streaming.pitstop_pages import PAGES_SCHEMA, pages_location

REJECTED = "rejected_pages"
#: The loads that the marts were built from.
BUILT_FROM = "_loads"


class DailyLoad:
    """A warehouse kept current from a folder of page files; the tables of ``root`` are its history."""

    def __init__(self, spark: SparkSession, root: str, warehouse: Warehouse):
        self.spark, self.root, self.wh = spark, root, warehouse
        self.tables = SourceTables(spark, root)
        self.archive = warehouse.path("raw", "archive")

    def apply(self, pages: DataFrame, load: str) -> None:
        """Take in one load of pages; repeating it changes nothing."""
        pages = pages.persist(StorageLevel.DISK_ONLY)
        try:
            rejected = page_rejections(pages).where("rejected").select(*pages.columns, "reason")
            write_parquet(rejected, self.wh.path("raw", f"{REJECTED}/load={load}"))
            archive_pages(pages, self.archive, load)
            new = load_page_ids(self.spark, self.archive, load)
            if new.isEmpty():
                return
            loaded = load_landing_tables(pages.join(new, "page_id", "left_semi"), self.wh)
            for (category,) in loaded.select("category").collect():
                self._stage(category, read_landing(self.wh, category))
        finally:
            pages.unpersist()

    def _stage(self, category: str, landing: DataFrame) -> None:
        upsert_landing(self.wh, category, landing, staged_history(self.tables, category))

    def staged(self, category: str, provenance: bool = False) -> DataFrame:
        """A staged table; with ``provenance`` the page id (NULL for history) and fetch day follow."""
        columns = [name for _, _, name in TABLE_SPECS[category].columns]
        table = self.wh.read("staging", STAGED_NAMES[category], order=[*columns, PAGE_ID, FETCH_DAY])
        return table if provenance else table.drop(PAGE_ID, FETCH_DAY)

    def run(self, pages_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> bool:
        """Take in every page file not consumed yet, then rebuild the marts; false if there was nothing new."""
        reader = self.spark.readStream.schema(PAGES_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(pages_dir).writeStream.trigger(availableNow=True)
        stream = stream.option("checkpointLocation", self.wh.path("streams", "daily_checkpoint"))
        stream.foreachBatch(lambda pages, number: self.apply(pages, f"{number:08}")).start().awaitTermination()
        return self._finish()

    def _finish(self) -> bool:
        for category, name in STAGED_NAMES.items():
            if not table_exists(self.spark, self.wh.path("staging", name)):
                schema = TABLE_SPECS[category].landing_schema.add(PAGE_ID, LongType()).add(FETCHED_AT, TimestampNTZType())
                self._stage(category, self.spark.createDataFrame([], schema))
        loads = complete_loads(self.spark, self.archive)
        if table_exists(self.spark, self.wh.path("marts", BUILT_FROM)):
            if loads == sorted(r.load for r in self.wh.read("marts", BUILT_FROM).collect()):
                return False
        checks = build_models(Refresh(self.spark, self.root, self.wh), self.staged)
        self.wh.write(checks, "marts", "_checks")
        self.wh.write(self.spark.createDataFrame([(load,) for load in loads], "load string"), "marts", BUILT_FROM)
        return True

    def summary(self) -> DataFrame:
        """Rows, fetched rows and distinct drivers (or constructors) of every staged table by season and round."""
        counts = []
        for category, name in STAGED_NAMES.items():
            entity = "constructor_id" if category == "constructorstandings" else "driver_id"
            counts.append(
                self.staged(category, provenance=True)
                .groupBy(F.lit(name).alias("relation"), "season", "round")
                .agg(
                    F.count("*").alias("rows"),
                    F.count(PAGE_ID).alias("fetched_rows"),
                    F.count_distinct(entity).alias("entities"),
                )
            )
        return reduce(DataFrame.unionByName, counts)


def daily_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Take the new pages of a source folder into its daily warehouse and sum up the staged tables."""
    load = DailyLoad(spark, root, Warehouse(spark, Warehouse.for_source(spark, root).path("daily", "warehouse")))
    load.run(*pages_location(spark, root))
    return load.summary()
