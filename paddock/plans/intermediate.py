"""Intermediate models: circuits, constructors, drivers, pit strategy and standings.

These read the staged tables (or the calendar) and are lazy DataFrames; the
marts build on them. Group-wide values (a season's largest position, a
race's fastest stop) are partial aggregates joined back with NULL-safe keys,
which gives window semantics without putting a whole season in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import champion_flag, duration_seconds, strategy_bucket
from paddock.operators.relational import attach_group_value, id_remap, latest_per_key
from paddock.plans.staging import staged_frame
from paddock.sources.tables import SourceTables


def int_circuits(race_calendar: DataFrame) -> DataFrame:
    """Every calendar row of each circuit's last season (repeats kept)."""
    last = latest_per_key(race_calendar, "Circuit_circuitId", "season")
    return last.select(
        "raceName",
        F.col("Circuit_circuitId").alias("circuit_id"),
        F.col("Circuit_circuitName").alias("circuit_name"),
        F.col("Circuit_Location_lat").alias("circuit_lat"),
        F.col("Circuit_Location_long").alias("circuit_long"),
        F.col("Circuit_Location_locality").alias("circuit_locality"),
        F.col("Circuit_Location_country").alias("circuit_country"),
    )


CONSTRUCTOR_ATTRS = ["constructor_url", "constructor_name", "constructor_nationality"]


def int_constructors(stg_results: DataFrame, constructor_aliases: DataFrame) -> DataFrame:
    """Constructors seen in results under their canonical ids, with the canonical id's own attributes.

    A canonical id that never raced keeps NULL attributes; one with several
    attribute variants gives several rows.
    """
    seen = stg_results.select("constructor_id", *CONSTRUCTOR_ATTRS).distinct()
    canonical = id_remap(seen.select("constructor_id"), constructor_aliases, "constructor_id", out="canonical_id")
    attrs = seen.select(F.col("constructor_id").alias("__attr_id"), *CONSTRUCTOR_ATTRS)
    joined = canonical.select("canonical_id").join(
        attrs, F.col("canonical_id") == F.col("__attr_id"), "left"
    )
    return joined.select(F.col("canonical_id").alias("constructor_id"), *CONSTRUCTOR_ATTRS).distinct()


def int_drivers(stg_results: DataFrame) -> DataFrame:
    """Every staged result row of each driver's last season (all columns, repeats kept)."""
    return latest_per_key(stg_results, "driver_id", "season").select(*stg_results.columns)


def int_pitstops_strategy(stg_pitstops: DataFrame) -> DataFrame:
    """Per race and driver: stop count, fastest stop, strategy, and race and season bests.

    The stop count is the largest stop number, not a row count. NULL keys form
    their own groups.
    """
    per_driver = stg_pitstops.groupBy("season", "round", "driver_id").agg(
        F.max("stop").alias("pitstop_count"),
        F.min(duration_seconds("pit_duration")).alias("fastest_pitstop_duration"),
    )
    with_strategy = per_driver.withColumn("pitstop_strategy", strategy_bucket("pitstop_count"))
    with_race = attach_group_value(
        with_strategy, ["season", "round"], F.col("fastest_pitstop_duration"), "race_fastest_pitstop_duration"
    )
    with_season = attach_group_value(
        with_race, ["season"], F.col("fastest_pitstop_duration"), "season_fastest_pitstop_duration"
    )
    return with_season.select(
        "season",
        "round",
        "driver_id",
        "pitstop_count",
        "fastest_pitstop_duration",
        "pitstop_strategy",
        "race_fastest_pitstop_duration",
        "season_fastest_pitstop_duration",
    )


def int_driverstandings(stg_driverstandings: DataFrame) -> DataFrame:
    """Driver standings with zero-point drivers moved to the season's last position.

    The champion flag reads the original position.
    """
    with_last = attach_group_value(
        stg_driverstandings, ["season"], F.col("position"), "__season_last", how="max"
    )
    return with_last.select(
        "season",
        F.col("round").alias("total_race_count"),
        F.when(F.col("points") == 0, F.col("__season_last")).otherwise(F.col("position")).alias("driver_position"),
        F.col("points").alias("driver_points"),
        F.col("wins").alias("driver_wins"),
        "driver_id",
        "constructor_id",
        champion_flag("position").alias("driver_champion"),
    )


def int_constructorstandings(stg_constructorstandings: DataFrame) -> DataFrame:
    """Constructor standings renamed, with a champion flag."""
    return stg_constructorstandings.select(
        "season",
        F.col("round").alias("total_race_count"),
        F.col("position").alias("constructor_position"),
        F.col("points").alias("constructor_points"),
        F.col("wins").alias("constructor_wins"),
        "constructor_id",
        champion_flag("position").alias("constructor_champion"),
    )


# ---------------------------------------------------------------- jobs (spark, root)


def int_circuits_job(spark: SparkSession, root: str) -> DataFrame:
    return int_circuits(SourceTables(spark, root).race_calendar)


def int_constructors_job(spark: SparkSession, root: str) -> DataFrame:
    aliases = SourceTables(spark, root).constructor_aliases
    return int_constructors(staged_frame(spark, root, "results"), aliases)


def int_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    return int_drivers(staged_frame(spark, root, "results"))


def int_pitstops_strategy_job(spark: SparkSession, root: str) -> DataFrame:
    return int_pitstops_strategy(staged_frame(spark, root, "pitstops"))


def int_driverstandings_job(spark: SparkSession, root: str) -> DataFrame:
    return int_driverstandings(staged_frame(spark, root, "driverstandings"))


def int_constructorstandings_job(spark: SparkSession, root: str) -> DataFrame:
    return int_constructorstandings(staged_frame(spark, root, "constructorstandings"))
