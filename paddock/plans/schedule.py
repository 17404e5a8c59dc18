"""Race schedules of all series, loaded from fetched schedule pages.

A run is what was fetched for one series on one UTC day. Only a run that holds
as many races as the API announced may replace a series' stored schedule; an
incomplete run is reported by ``schedule_runs`` and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.casting import lenient_cast, text_to_long
from paddock.plans.ingest import schedule_freshness
from paddock.schemas import CALENDAR_SCHEMA
from paddock.sources.pages import usable_pages
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse

RUN = ["series", "fetch_day"]


def _counted_pages(pages: DataFrame) -> DataFrame:
    """The latest usable page of each run and offset: its id, announced total and number of races."""
    body = F.col("_json")
    races = F.try_variant_get(body, "$.MRData.RaceTable.Races", "array<variant>")
    return (
        usable_pages(pages)
        .where(F.try_variant_get(body, "$.MRData.RaceTable", "variant").isNotNull())
        .select(
            "series",
            F.to_date("fetched_at").alias("fetch_day"),
            "page_offset",
            F.struct(
                "fetched_at",
                "page_id",
                text_to_long(F.try_variant_get(body, "$.MRData.total", "string")).alias("total"),
                F.coalesce(F.size(races), F.lit(0)).alias("races"),
            ).alias("page"),
        )
        .groupBy(*RUN, "page_offset")
        .agg(F.max("page").alias("page"))
        .select(*RUN, "page_offset", "page.page_id", "page.total", "page.races")
    )


def schedule_runs(pages: DataFrame) -> DataFrame:
    """Every run with the races found, the races announced by its first page, and whether they agree."""
    found = _counted_pages(pages).groupBy(*RUN).agg(
        F.sum("races").alias("races"), F.max(F.when(F.col("page_offset") == 0, F.col("total"))).alias("total")
    )
    return found.withColumn("complete", F.coalesce(F.col("races") == F.col("total"), F.lit(False)))


def latest_schedules(pages: DataFrame) -> DataFrame:
    """One row per race of each series' latest complete run, repeats kept, typed like the race calendar."""
    latest = schedule_runs(pages).where("complete").groupBy("series").agg(F.max("fetch_day").alias("fetch_day"))
    chosen = _counted_pages(pages).join(latest, RUN, "left_semi").select("page_id")
    races = F.try_variant_get(F.col("_json"), "$.MRData.RaceTable.Races", "array<variant>")
    entries = usable_pages(pages).join(chosen, "page_id", "left_semi").select("series", F.explode(races).alias("race"))
    return entries.select(
        "series",
        *[
            lenient_cast(
                F.try_variant_get("race", "$." + field.name.replace("_", "."), "string"), field.dataType
            ).alias(field.name)
            for field in CALENDAR_SCHEMA
        ],
    )


def load_schedule_landing(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the stored schedule of every series that has a complete run; keep all others."""
    return warehouse.write(
        latest_schedules(pages), "landing", "schedule", ["series"], ["season", "round"], dynamic=True
    )


def load_schedule_landing_job(spark: SparkSession, root: str) -> DataFrame:
    return load_schedule_landing(SourceTables(spark, root).schedule_pages, Warehouse.for_source(spark, root))


def archive_schedule_files(pages: DataFrame, folder: str) -> DataFrame:
    """Store the pages that count of every run as one file each, and list the files.

    The listing has ``series``, ``fetch_day``, ``page_offset``, ``bytes`` and
    ``digest``, the size and SHA-256 of the page's text. Storing a run again
    replaces its files alone.
    """
    chosen = _counted_pages(pages).select("page_id")
    place = [*RUN, "page_offset"]
    files = pages.withColumn("fetch_day", F.to_date("fetched_at")).join(chosen, "page_id", "left_semi").select(*place, "body")
    writer = files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*place).text(folder)
    return files.select(*place, F.octet_length("body").cast("bigint").alias("bytes"), F.sha2("body", 256).alias("digest"))


def file_changes(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files of each run that are new, changed or vanished since the previous run of its series.

    ``runs`` lists all runs, also those without any file; the first is compared with nothing.
    """
    following = F.lead("fetch_day").over(Window.partitionBy("series").orderBy("fetch_day"))
    place = [*RUN, "page_offset"]
    before = (
        files.join(runs.distinct().withColumn("next", following), RUN)
        .where(F.col("next").isNotNull())
        .select("series", F.col("next").alias("fetch_day"), "page_offset", F.struct("bytes", "digest").alias("old"))
    )
    both = before.join(files.select(*place, F.struct("bytes", "digest").alias("new")), place, "full")
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "vanished").otherwise("changed")
    return both.where(~F.col("old.digest").eqNullSafe(F.col("new.digest"))).select(
        "series",
        F.col("fetch_day").alias("run_date"),
        "page_offset",
        change.alias("change"),
        F.col("old.bytes").alias("old_bytes"),
        F.col("new.bytes").alias("new_bytes"),
    )


def archive_file_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the calendar pages of every refresh run as files and tell what changed from run to run."""
    pages = SourceTables(spark, root).schedule_pages
    files = archive_schedule_files(pages, Warehouse.for_source(spark, root).path("raw", "schedule_files"))
    return file_changes(files, pages.select("series", F.to_date("fetched_at").alias("fetch_day")))


def refresh_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    """The race calendar of a source folder; once it is stale, the schedules that were fetched since."""
    calendar = SourceTables(spark, root).race_calendar
    if not schedule_freshness(calendar).first()["stale"]:
        return calendar.select(CALENDAR_SCHEMA.fieldNames())
    return load_schedule_landing_job(spark, root).drop("series")
