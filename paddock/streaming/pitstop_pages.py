"""Consume fetched pit-stop pages as a stream and upsert them into staged pit stops.

The pages table is read with the Parquet file stream source; the stream's
checkpoint records which files were consumed, so a restart resumes after
them and a run with no new pages changes nothing (``availableNow`` trigger).

Each micro-batch is upserted into a season-partitioned staged table with
``foreachBatch``. To make the result independent of how pages are split into
micro-batches, the table keeps each batch row's page id and fetch day:

- pages already applied (their id is in the table) are skipped, so a
  replayed micro-batch is a no-op;
- for every key the micro-batch touches, the key's stored batch rows and the
  incoming rows are pooled and only the rows of the latest fetch day stay;
  history rows (no fetch day) of a key are dropped once any batch row exists.

That is the same rule the batch merge applies to all pages at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.upsert import FETCH_DAY, merge_page_batch, season_filter, touched_seasons
from paddock.plans.landing import landing_batch
from paddock.plans.staging import rename_to_staged, staged_history
from paddock.schemas import TABLE_SPECS
from paddock.session import checkpoint_dir, path_join
from paddock.sources.pages import FETCHED_AT, PAGE_ID
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse, is_folder, path_exists, table_exists

CATEGORY = "pitstops"
TABLE = "stg_pitstops_stream"

PAGES_SCHEMA = (
    "page_id bigint, category string, season bigint, round bigint, request_url string, "
    "page_offset bigint, http_status bigint, fetched_at timestamp_ntz, body string"
)


class PitstopPageStream:
    """A restartable stream from a pages folder into a staged pit-stop table."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, history: DataFrame):
        self.spark = spark
        self.wh = warehouse
        self.history = history
        self.spec = TABLE_SPECS[CATEGORY]
        self.table_path = warehouse.path("staging", TABLE)
        self.checkpoint = warehouse.path("streams", f"{TABLE}_checkpoint")
        self.columns = [*history.columns, PAGE_ID, FETCH_DAY]

    def _schema(self) -> StructType:
        return StructType(
            [*self.history.schema.fields, *StructType.fromDDL(f"{PAGE_ID} bigint, {FETCH_DAY} date").fields]
        )

    def ensure_table(self) -> None:
        """Create the staged table from history on first use."""
        exists = table_exists(self.spark, self.table_path)
        if not exists and path_exists(self.spark, self.checkpoint):
            raise RuntimeError(
                f"stream checkpoint {self.checkpoint} exists without its table {self.table_path}; "
                "restore the table or start a new warehouse"
            )
        if not exists:
            initial = self.history.select(
                "*", F.lit(None).cast("bigint").alias(PAGE_ID), F.lit(None).cast("date").alias(FETCH_DAY)
            )
            self.wh.write(initial, "staging", TABLE, partition_by=["season"], gather=False)

    def read(self, provenance: bool = False) -> DataFrame:
        df = self.wh.read("staging", TABLE, schema=self._schema(), order=self.columns)
        return df if provenance else df.drop(PAGE_ID, FETCH_DAY)

    def apply(self, pages: DataFrame, epoch_id: int | None = None) -> None:
        """Upsert one micro-batch of pages (any categories; only pit stops are used)."""
        pit_pages = pages.where(F.col("category") == CATEGORY)
        landing = landing_batch(pit_pages, CATEGORY, provenance=True)
        incoming = rename_to_staged(landing, CATEGORY, carry=(PAGE_ID, FETCHED_AT)).withColumn(
            FETCH_DAY, F.to_date(F.col(FETCHED_AT))
        ).drop(FETCHED_AT)
        seasons = touched_seasons(incoming)
        if not seasons:
            return
        checkpoint_dir(self.spark)
        target = self.read(provenance=True).where(season_filter(seasons))
        merged = merge_page_batch(target, incoming.select(*self.columns), self.spec.upsert_key)
        merged = merged.checkpoint(eager=True)
        self.wh.write(
            merged,
            "staging",
            TABLE,
            partition_by=["season"],
            cluster_by=self.spec.cluster_by,
            mode="overwrite",
            dynamic=True,
        )

    def start(
        self,
        pages_dir: str,
        file_glob: str | None = None,
        max_files_per_trigger: int | None = None,
        every_seconds: int | None = None,
    ):
        """Start the stream and return its query handle.

        Without ``every_seconds`` it consumes what is there and stops
        (``availableNow``); with it, it keeps polling for new page files.
        """
        self.ensure_table()
        reader = self.spark.readStream.schema(PAGES_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (
            reader.parquet(pages_dir)
            .writeStream.foreachBatch(lambda df, epoch: self.apply(df, epoch))
            .option("checkpointLocation", self.checkpoint)
        )
        if every_seconds:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(
        self, pages_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Consume every page file of ``pages_dir`` not yet consumed, then return the staged table."""
        query = self.start(pages_dir, file_glob, max_files_per_trigger)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"page stream failed: {query.exception()}")
        return self.read()


def pages_location(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """The folder in which a stream finds the fetched pages of a source folder, and the file pattern if it holds more."""
    table = path_join(root, "api_pages.parquet")
    return (table, None) if is_folder(spark, table) else (root, "api_pages.parquet")


def stream_round_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stream the fetched pit-stop pages of a source folder into staged pit stops and return the table."""
    tables = SourceTables(spark, root)
    history = staged_history(tables, CATEGORY)
    stream = PitstopPageStream(spark, Warehouse.for_source(spark, root), history)
    return stream.run(*pages_location(spark, root))
