"""The warehouse's data checks and source-data audits.

- Source assertions: season and round filled in every flat table, plus the
  circuit and date of lap timings, the calendar date and the standings ids.
- Model assertions: canonical constructor ids filled, fact keys filled, and
  one row per circuit, constructor and driver where the models promise it.
- Audits: lookup misses (countries, statuses), exact duplicates, and lap times
  recorded twice with different texts (see ``analytics``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.quality import check_not_null, check_unique, row_counts, union_all
from paddock.plans.intermediate import int_circuits, int_constructors, int_drivers, int_pitstops_strategy
from paddock.plans.marts import dim_circuits, dim_drivers, fact_results
from paddock.plans.staging import staged_frame
from paddock.schemas import SOURCE_TABLES
from paddock.sources.tables import SourceTables

# Columns each source table must fill, in assertion order.
SOURCE_NOT_NULL = {
    "race_calendar": ["season", "round", "date"],
    "race_results": ["season", "round"],
    "sprint_results": ["season", "round"],
    "qualifying_results": ["season", "round"],
    "pit_stops": ["season", "round"],
    "lap_timings": ["season", "round", "Circuit_circuitId", "date"],
    "driver_standings": ["season", "round", "DriverStandings_Driver_driverId"],
    "constructor_standings": ["season", "round", "ConstructorStandings_Constructor_constructorId"],
}

# Model columns that must be filled, and model columns that must be unique.
MODEL_NOT_NULL = {
    "int_constructors": ["constructor_id"],
    "fact_results": ["season", "round", "driver_id", "constructor_id"],
}
MODEL_UNIQUE = [
    ("int_circuits", "circuit_id"),
    ("int_constructors", "constructor_id"),
    ("dim_circuits", "circuit_id"),
    ("dim_drivers", "driver_id"),
]


def source_not_null_checks(tables: SourceTables) -> DataFrame:
    """NULL counts of the required source columns: ``table_name, column_name, failures``."""
    frames = [check_not_null(tables[t], cols, t) for t, cols in SOURCE_NOT_NULL.items()]
    return union_all(frames).withColumnRenamed("relation", "table_name")


def model_not_null_checks(models) -> DataFrame:
    """NULL counts of the required model columns: ``model, column_name, failures``.

    ``models`` maps a model name to its DataFrame (or to a function building it).
    """
    frames = [check_not_null(_model(models, m), cols, m) for m, cols in MODEL_NOT_NULL.items()]
    return union_all(frames).withColumnRenamed("relation", "model")


def unique_checks(models) -> DataFrame:
    """Repeated non-NULL values where a model promises one row each: ``model, column_name, value, n``."""
    frames = [check_unique(_model(models, m), c, m) for m, c in MODEL_UNIQUE]
    return union_all(frames).withColumnRenamed("relation", "model")


def _model(models, name: str) -> DataFrame:
    value = models[name]
    return value() if callable(value) else value


def country_lookup_misses(race_calendar: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Calendar countries the lookup does not match exactly, with their calendar row counts."""
    lookup = (country_regions.select(F.col("country").alias("__country")))
    countries = race_calendar.select(F.col("Circuit_Location_country").alias("country")).where(
        F.col("country").isNotNull()
    )
    misses = countries.join(lookup, countries["country"] == lookup["__country"], "left_anti")
    return misses.groupBy("country").agg(F.count("*").alias("rows"))


def status_lookup_misses(
    race_results: DataFrame, sprint_results: DataFrame, status_categories: DataFrame
) -> DataFrame:
    """Race and sprint statuses the lookup does not match exactly, counted per source table."""
    lookup = (status_categories.select(F.col("status").alias("__status")))
    frames = []
    for table, df, col in (
        ("race_results", race_results, "Results_status"),
        ("sprint_results", sprint_results, "SprintResults_status"),
    ):
        statuses = df.select(F.col(col).alias("status")).where(F.col("status").isNotNull())
        misses = statuses.join(lookup, statuses["status"] == lookup["__status"], "left_anti")
        frames.append(
            misses.groupBy("status").agg(F.count("*").alias("rows")).select(
                F.lit(table).alias("table_name"), "status", "rows"
            )
        )
    return union_all(frames)


def exact_duplicate_rows(tables: SourceTables) -> DataFrame:
    """Rows, distinct rows and repeats of every source table and of the fetched pages.

    Pages compare without their id and fetch time, so a page fetched twice
    with the same body counts as repeated.
    """
    frames = [row_counts(tables[t], t) for t in SOURCE_TABLES]
    pages = tables.api_pages.withColumn("body", F.sha2("body", 256))  # so that bodies need no shuffle
    frames.append(row_counts(pages, "api_pages", exclude=("page_id", "fetched_at")))
    return union_all(frames)


def model_frames(spark: SparkSession, root: str) -> dict:
    """Builders of the models the checks read; each model is built only when a check needs it."""
    t = SourceTables(spark, root)
    cache: dict[str, DataFrame] = {}

    def once(name, make):
        def build():
            if name not in cache:
                cache[name] = make()
            return cache[name]

        return build

    stg_results = once("stg_results", lambda: staged_frame(spark, root, "results"))
    circuits = once("int_circuits", lambda: int_circuits(t.race_calendar))
    return {
        "int_circuits": circuits,
        "int_constructors": once(
            "int_constructors", lambda: int_constructors(stg_results(), t.constructor_aliases)
        ),
        "dim_circuits": once("dim_circuits", lambda: dim_circuits(circuits(), t.country_regions)),
        "dim_drivers": once("dim_drivers", lambda: dim_drivers(int_drivers(stg_results()))),
        "fact_results": once(
            "fact_results",
            lambda: fact_results(
                stg_results(),
                staged_frame(spark, root, "sprint"),
                t.constructor_aliases,
                int_pitstops_strategy(staged_frame(spark, root, "pitstops")),
            ),
        ),
    }


# ---------------------------------------------------------------- jobs (spark, root)


def source_not_null_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return source_not_null_checks(SourceTables(spark, root))


def model_not_null_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return model_not_null_checks(model_frames(spark, root))


def unique_checks_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_checks(model_frames(spark, root))


def country_lookup_misses_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return country_lookup_misses(t.race_calendar, t.country_regions)


def status_lookup_misses_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return status_lookup_misses(t.race_results, t.sprint_results, t.status_categories)


def exact_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicate_rows(SourceTables(spark, root))
