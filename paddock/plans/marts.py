"""Marts: the star schema of dimensions and facts, rebuilt on every run.

Dimensions are distinct projections of the intermediate models, enriched by
exact lookups (broadcast after a size check). Facts join staged results to
sprint results, canonical constructors and pit strategy, or driver standings
to constructor standings. Fact tables are written partitioned by season and
clustered (range-partitioned and sorted) by their clustering columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import composite_key
from paddock.operators.relational import id_remap, latest_per_key, lookup_enrich
from paddock.plans.intermediate import (
    int_circuits,
    int_constructors,
    int_constructorstandings,
    int_drivers,
    int_driverstandings,
    int_pitstops_strategy,
)
from paddock.plans.staging import staged_frame
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse, clustered

DRIVER_ATTRS = [
    "driver_id",
    "permanent_number",
    "driver_code",
    "driver_given_name",
    "driver_family_name",
    "driver_birthdate",
    "driver_nationality",
]

PIT_COLUMNS = [
    "pitstop_count",
    "fastest_pitstop_duration",
    "pitstop_strategy",
    "race_fastest_pitstop_duration",
    "season_fastest_pitstop_duration",
]

SNAPSHOT = ["constructor_position", "constructor_points", "constructor_wins", "constructor_champion"]

# Clustering of the fact tables within each season partition.
FACT_RESULTS_CLUSTER = ("round",)
FACT_PERFORMANCES_CLUSTER = ("constructor_id", "driver_id")


def dim_circuits(circuits: DataFrame, country_regions: DataFrame) -> DataFrame:
    """Circuits with the continent of their exact country name (NULL when the lookup misses)."""
    return lookup_enrich(circuits, country_regions, "circuit_country", "country", "continent")


def dim_constructors(constructors: DataFrame) -> DataFrame:
    """Distinct constructor rows."""
    return constructors.distinct()


def dim_drivers(drivers: DataFrame) -> DataFrame:
    """Distinct driver attributes as seen in each driver's last season."""
    return drivers.select(*DRIVER_ATTRS).distinct()


def dim_race_status(stg_results: DataFrame, status_categories: DataFrame) -> DataFrame:
    """Every race status seen in results (NULL included once) with its exact-match category."""
    statuses = stg_results.select(F.col("race_status").alias("status")).distinct()
    return lookup_enrich(
        statuses.withColumnRenamed("status", "__s"), status_categories, "__s", "status", "category"
    ).select(F.col("__s").alias("status"), "category")


def dim_schedule(race_calendar: DataFrame) -> DataFrame:
    """Distinct races with a race key and a season-round key (NULL when a part is NULL)."""
    return race_calendar.select(
        composite_key("season", "round", "Circuit_circuitId").alias("schedule_id"),
        composite_key("season", "round").alias("season_round"),
        "season",
        "round",
        F.col("Circuit_circuitId").alias("circuit_id"),
        "date",
    ).distinct()


def dim_seasons(race_calendar: DataFrame) -> DataFrame:
    """The distinct seasons of the calendar."""
    return race_calendar.select("season").distinct()


def fact_results(
    stg_results: DataFrame,
    stg_sprint: DataFrame,
    constructor_aliases: DataFrame,
    pit_strategy: DataFrame,
) -> DataFrame:
    """Each staged result with its sprint results, canonical constructor and pit strategy.

    Several sprint rows of one driver and race multiply the result row; NULL
    keys never match; a driver without stops has NULL pit columns.
    """
    keys = ["season", "round", "driver_id"]
    sprint = stg_sprint.select(
        *keys,
        F.col("race_status").alias("sprint_status"),
        F.col("final_position").alias("sprint_final_position"),
        F.col("points_scored").alias("sprint_points"),
    )
    results = stg_results.select(
        *keys,
        "Circuit_circuitId",
        "constructor_id",
        F.col("grid_position").alias("race_grid_position"),
        "race_status",
        F.col("final_position").alias("race_final_position"),
        F.col("points_scored").alias("race_points"),
    )
    joined = results.join(sprint, keys, "left")
    joined = id_remap(joined, constructor_aliases, "constructor_id")
    joined = joined.join(pit_strategy.select(*keys, *PIT_COLUMNS), keys, "left")
    return joined.select(
        composite_key("season", "round", "Circuit_circuitId").alias("schedule_id"),
        *keys,
        "constructor_id",
        "sprint_status",
        "sprint_final_position",
        "sprint_points",
        "race_grid_position",
        "race_status",
        "race_final_position",
        "race_points",
        *PIT_COLUMNS,
    )


def fact_performances(
    driver_standings: DataFrame,
    constructor_standings: DataFrame,
    constructor_aliases: DataFrame,
    latest_only: bool = False,
    gather: bool = False,
) -> DataFrame:
    """Driver standings joined to constructor standings of the same season and team.

    Round is not compared, so k snapshots of a driver and team give k*k rows;
    with ``latest_only`` each side first keeps its latest snapshot per season
    and id (ties kept), which avoids the repeated pairs.

    A driver's row carries its team's snapshots as a list, equal ones counted,
    until it is paired. With ``gather`` the rows come by season, sorted by the
    clustering columns, to be written as they are; only the unpaired rows are
    exchanged and sorted for it.
    """
    d, c = driver_standings, constructor_standings
    if latest_only:
        d = latest_per_key(d, ["season", "driver_id"], "total_race_count")
        c = latest_per_key(c, ["season", "constructor_id"], "total_race_count")
    team = ["season", "constructor_id"]
    snapshots = c.groupBy(*team, *SNAPSHOT).agg(F.count("*").cast("int").alias("__copies"))
    snapshots = snapshots.groupBy(*team).agg(F.collect_list(F.struct(*SNAPSHOT, "__copies")).alias("__snapshots"))
    listed = id_remap(d.join(snapshots, team, "left"), constructor_aliases, "constructor_id")
    if gather:
        listed = clustered(listed, ["season"], FACT_PERFORMANCES_CLUSTER)
    paired = listed.select("*", F.inline_outer("__snapshots"))
    return paired.select("*", F.explode_outer(F.array_repeat(F.lit(True), F.col("__copies")))).select(
        "season",
        "total_race_count",
        "driver_position",
        "driver_points",
        "driver_wins",
        "driver_id",
        "driver_champion",
        *SNAPSHOT,
        "constructor_id",
    )


# ---------------------------------------------------------------- jobs (spark, root)


def _write_mart(spark, root, name, df, partition_by=(), cluster_by=(), gather=True):
    return Warehouse.for_source(spark, root).write(df, "marts", name, partition_by, cluster_by, gather=gather)


def dim_circuits_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return _write_mart(spark, root, "dim_circuits", dim_circuits(int_circuits(t.race_calendar), t.country_regions))


def dim_constructors_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    cons = int_constructors(staged_frame(spark, root, "results"), t.constructor_aliases)
    return _write_mart(spark, root, "dim_constructors", dim_constructors(cons))


def dim_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    drivers = int_drivers(staged_frame(spark, root, "results"))
    return _write_mart(spark, root, "dim_drivers", dim_drivers(drivers))


def dim_race_status_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    df = dim_race_status(staged_frame(spark, root, "results"), t.status_categories)
    return _write_mart(spark, root, "dim_race_status", df)


def dim_schedule_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_mart(spark, root, "dim_schedule", dim_schedule(SourceTables(spark, root).race_calendar))


def dim_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_mart(spark, root, "dim_seasons", dim_seasons(SourceTables(spark, root).race_calendar))


def fact_results_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    df = fact_results(
        staged_frame(spark, root, "results"),
        staged_frame(spark, root, "sprint"),
        t.constructor_aliases,
        int_pitstops_strategy(staged_frame(spark, root, "pitstops")),
    )
    return _write_mart(spark, root, "fact_results", df, ["season"], FACT_RESULTS_CLUSTER)


def _performances(spark: SparkSession, root: str, latest_only: bool, gather: bool = False) -> DataFrame:
    t = SourceTables(spark, root)
    return fact_performances(
        int_driverstandings(staged_frame(spark, root, "driverstandings")),
        int_constructorstandings(staged_frame(spark, root, "constructorstandings")),
        t.constructor_aliases,
        latest_only=latest_only,
        gather=gather,
    )


def fact_performances_job(spark: SparkSession, root: str) -> DataFrame:
    df = _performances(spark, root, latest_only=False, gather=True)
    return _write_mart(spark, root, "fact_performances", df, ["season"], gather=False)


def fact_performances_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return _performances(spark, root, latest_only=True)
