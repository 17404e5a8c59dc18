"""Racing analytics over the flat source tables.

Each analysis has a DataFrame function (tables in, DataFrame out) and a job
function ``(spark, root)`` that reads the tables from a source folder.

Lap timings are the largest table, and one shared circuit can carry a large
share of its rows, so lap analyses never window over a circuit or a race:
per-group extremes are partial aggregates joined back (see
``paddock.operators.relational``). Every aggregation is partial before its
exchange, so repeated rows and heavy keys are reduced on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import duration_seconds
from paddock.operators.relational import attach_group_value, id_remap, rows_at_extreme
from paddock.operators.stretches import least_in_stretches, slots
from paddock.sources.tables import SourceTables

RACE_KEYS = ["season", "round", "circuit_id"]
DRIVER_RACE_KEYS = ["season", "round", "circuit_id", "driver_id"]


def _not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


# ---------------------------------------------------------------- conversions


def pit_durations(pit_stops: DataFrame) -> DataFrame:
    """Every pit stop with its duration text and its seconds (repeats kept)."""
    return pit_stops.select(
        "season",
        "round",
        F.col("PitStops_driverId").alias("driver_id"),
        F.col("PitStops_stop").alias("stop"),
        F.col("PitStops_duration").alias("pit_duration"),
        duration_seconds("PitStops_duration").alias("seconds"),
    )


def lap_times(lap_timings: DataFrame) -> DataFrame:
    """Every lap timing with its time text and its seconds (repeats kept)."""
    return lap_timings.select(
        "season",
        "round",
        F.col("Laps_number").alias("lap"),
        F.col("Laps_Timings_driverId").alias("driver_id"),
        F.col("Laps_Timings_time").alias("lap_time"),
        duration_seconds("Laps_Timings_time").alias("seconds"),
    )


def timed_laps(lap_timings: DataFrame) -> DataFrame:
    """Lap rows in analysis names: race keys, driver, lap number, position and seconds."""
    return lap_timings.select(
        "season",
        "round",
        F.col("Circuit_circuitId").alias("circuit_id"),
        F.col("Laps_Timings_driverId").alias("driver_id"),
        F.col("Laps_number").alias("lap"),
        F.col("Laps_Timings_position").alias("position"),
        F.col("Laps_Timings_time").alias("lap_time"),
        duration_seconds("Laps_Timings_time").alias("seconds"),
    )


# ---------------------------------------------------------------- lap analyses


def best_lap_stretches(lap_timings: DataFrame) -> DataFrame:
    """The least time recorded for every lap of each driver and race, as stretches of laps.

    Repeats and late corrections of a lap collapse. A lap without any time that
    parses is present, with NULL.
    """
    base = _not_null(timed_laps(lap_timings), *DRIVER_RACE_KEYS, "lap")
    return least_in_stretches(base, DRIVER_RACE_KEYS, "lap", "seconds")


def driver_race_lap_stats(lap_timings: DataFrame) -> DataFrame:
    """Per race and driver: distinct laps timed, best lap and mean of per-lap best times.

    Both levels are partial aggregates: copies of a lap collapse on the map
    side before the first exchange, which holds one row for many laps, and each
    driver-race reaches the second as a few. So neither a repeated lap nor a
    heavy driver-race can load one task.
    """
    times = [F.col(s) for s in slots()]
    stretches = best_lap_stretches(lap_timings).select(
        *DRIVER_RACE_KEYS,
        reduce(Column.__add__, [t.isNotNull().cast("bigint") for t in times]).alias("laps"),
        F.least(*times).alias("best"),
        reduce(Column.__add__, [F.coalesce(t, F.lit(0.0)) for t in times]).alias("total"),
    )
    return (
        stretches.where(F.col("laps") > 0)
        .groupBy(*DRIVER_RACE_KEYS)
        .agg(
            F.sum("laps").alias("laps"),
            F.min("best").alias("best_lap_seconds"),
            (F.sum("total") / F.sum("laps")).alias("mean_lap_seconds"),
        )
    )


def _driver_race_best(lap_timings: DataFrame) -> DataFrame:
    """Per driver and race: the best lap seconds and the first lap number that set it.

    One pass over the lap rows, partially aggregated on the map side. The
    minimum of ``(no time, seconds, no lap, lap)`` prefers a parsed time and,
    among equal times, a known and then the smallest lap; driver-races
    without any parsed time are dropped after the aggregation.
    """
    base = _not_null(timed_laps(lap_timings), *DRIVER_RACE_KEYS)
    best = base.groupBy(*DRIVER_RACE_KEYS).agg(
        F.min(
            F.struct(
                F.col("seconds").isNull().alias("no_time"),
                "seconds",
                F.col("lap").isNull().alias("no_lap"),
                "lap",
            )
        ).alias("b")
    )
    return best.select(
        *DRIVER_RACE_KEYS, F.col("b.seconds").alias("seconds"), F.col("b.lap").alias("lap")
    ).where(F.col("seconds").isNotNull())


def race_fastest_laps(lap_timings: DataFrame) -> DataFrame:
    """The fastest lap of each race, one row per driver who set it, with their first such lap.

    Lap rows are reduced to one row per driver and race first; the race's
    fastest time is then taken over those rows, so a race shared by many
    series never concentrates its lap rows in one task.
    """
    per_driver = _driver_race_best(lap_timings)
    hits = rows_at_extreme(per_driver, RACE_KEYS, "seconds", how="min")
    return hits.select(*DRIVER_RACE_KEYS, "lap", "seconds")


def circuit_lap_records(lap_timings: DataFrame) -> DataFrame:
    """Fastest lap ever timed at each circuit, one row per race and driver that set it."""
    per_driver = _driver_race_best(lap_timings)
    hits = rows_at_extreme(per_driver, ["circuit_id"], "seconds", how="min")
    return hits.select("circuit_id", "season", "round", "driver_id", "seconds")


def lap_time_quantiles(lap_timings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Row count and approximate median and 90th percentile lap time per circuit and season.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregation is partial on the map side; relative rank error is
    ``1 / accuracy``. Unparsed times are skipped by the aggregates themselves.
    """
    base = _not_null(timed_laps(lap_timings), "circuit_id", "season")
    return (
        base.groupBy("circuit_id", "season")
        .agg(
            F.count("seconds").alias("n"),
            F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("q"),
        )
        .where(F.col("n") > 0)
        .select("circuit_id", "season", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def lap_leaders(lap_timings: DataFrame) -> DataFrame:
    """Number of distinct laps each driver led (position 1) in each race."""
    base = _not_null(timed_laps(lap_timings), *DRIVER_RACE_KEYS, "lap").where(F.col("position") == 1)
    per_lap = base.select(*DRIVER_RACE_KEYS, "lap").distinct()
    return per_lap.groupBy(*DRIVER_RACE_KEYS).agg(F.count("*").alias("laps_led"))


def conflicting_lap_times(lap_timings: DataFrame) -> DataFrame:
    """Laps recorded more than once for one driver with different time texts.

    ``times`` counts distinct non-NULL texts, ``rows`` all rows of the lap.
    """
    keys = ["season", "round", "lap", "driver_id"]
    base = lap_timings.select(
        "season",
        "round",
        F.col("Laps_number").alias("lap"),
        F.col("Laps_Timings_driverId").alias("driver_id"),
        F.col("Laps_Timings_time").alias("lap_time"),
    )
    # Few laps have copies to merge beforehand. Next to each other, a driver's laps take far less room in the exchange.
    base = _not_null(base, *keys).repartition("season", "round", "driver_id")
    per_text = base.groupBy(*keys, "lap_time").agg(F.count("*").alias("n"))
    return (
        per_text.groupBy(*keys)
        .agg(F.count("lap_time").alias("times"), F.sum("n").alias("rows"))
        .where(F.col("times") >= 2)
    )


# ---------------------------------------------------------------- results analyses


def position_changes(race_results: DataFrame) -> DataFrame:
    """Places gained from grid to finish for each distinct entry that started from a grid slot."""
    started = race_results.where(
        F.col("Results_grid").isNotNull()
        & (F.col("Results_grid") > 0)
        & F.col("Results_position").isNotNull()
    ).distinct()
    return started.select(
        "season",
        "round",
        F.col("Circuit_circuitId").alias("circuit_id"),
        F.col("Results_Driver_driverId").alias("driver_id"),
        F.col("Results_grid").alias("grid"),
        F.col("Results_position").alias("final_position"),
        (F.col("Results_grid") - F.col("Results_position")).alias("places_gained"),
    )


def driver_season_summary(race_results: DataFrame) -> DataFrame:
    """Per season and driver: races entered, wins, podiums and points.

    Exact repeated rows count once. Every step is a partial aggregate (copies
    collapse on the map side, then per-race and per-driver roll-ups), so a
    repeated row or a heavy driver never concentrates in one task.
    """
    rows = race_results.where(
        F.col("season").isNotNull() & F.col("Results_Driver_driverId").isNotNull()
    )
    keys = ["season", "Results_Driver_driverId"]
    unique_rows = rows.distinct()
    per_race = unique_rows.groupBy(*keys, "round", "Circuit_circuitId").agg(
        F.count_if(F.col("Results_positionText") == "1").alias("wins"),
        F.count_if(F.col("Results_positionText").isin("1", "2", "3")).alias("podiums"),
        F.sum(F.coalesce(F.col("Results_points"), F.lit(0.0))).alias("points"),
    )
    return per_race.groupBy(*keys).agg(
        F.count("*").alias("races"),
        F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"),
        F.sum("points").alias("points"),
    ).select(
        "season",
        F.col("Results_Driver_driverId").alias("driver_id"),
        "races",
        "wins",
        "podiums",
        "points",
    )


def constructor_season_summary(race_results: DataFrame, constructor_aliases: DataFrame) -> DataFrame:
    """Per season and canonical constructor: races entered, wins, podiums and points.

    Exact repeated rows count once; rows with NULL season or constructor are
    ignored. Constructors are merged under their canonical id (one hop through
    the alias lookup), so a renamed team's seasons add up under one id. A race
    is a distinct (round, circuit) pair with at least one entry of the team;
    wins and podiums count entries, points sum both cars (NULL as 0).
    """
    rows = race_results.where(
        F.col("season").isNotNull() & F.col("Results_Constructor_constructorId").isNotNull()
    ).distinct()
    remapped = id_remap(
        rows.select(
            "season",
            "round",
            "Circuit_circuitId",
            F.col("Results_Constructor_constructorId").alias("constructor_id"),
            "Results_positionText",
            "Results_points",
        ),
        constructor_aliases,
        "constructor_id",
    )
    keys = ["season", "constructor_id"]
    per_race = remapped.groupBy(*keys, "round", "Circuit_circuitId").agg(
        F.count_if(F.col("Results_positionText") == "1").alias("wins"),
        F.count_if(F.col("Results_positionText").isin("1", "2", "3")).alias("podiums"),
        F.sum(F.coalesce(F.col("Results_points"), F.lit(0.0))).alias("points"),
    )
    return per_race.groupBy(*keys).agg(
        F.count("*").alias("races"),
        F.sum("wins").alias("wins"),
        F.sum("podiums").alias("podiums"),
        F.sum("points").alias("points"),
    )


def pit_stop_time_loss(pit_stops: DataFrame, race_results: DataFrame) -> DataFrame:
    """Per race and driver with pit stops: stops, seconds stationary, race time and their share.

    Rows with NULL season, round, driver or stop number are ignored. Each
    stop counts once at its least parsed duration (repeats and corrections
    collapse); ``pit_seconds`` sums those, NULL when none parses. Race time
    is the least ``Results_Time_millis`` of the driver's result rows for that
    race, in seconds (NULL when unknown, e.g. retirements), and ``pit_share``
    is ``pit_seconds / race_seconds``. Both sides are reduced to one row per
    driver and race (partial aggregates) before they are joined.
    """
    keys = ["season", "round", "driver_id"]
    stops = _not_null(
        pit_stops.select(
            "season",
            "round",
            F.col("PitStops_driverId").alias("driver_id"),
            F.col("PitStops_stop").alias("stop"),
            duration_seconds("PitStops_duration").alias("seconds"),
        ),
        *keys,
        "stop",
    )
    per_stop = stops.groupBy(*keys, "stop").agg(F.min("seconds").alias("seconds"))
    per_driver = per_stop.groupBy(*keys).agg(
        F.count("*").alias("stops"), F.sum("seconds").alias("pit_seconds")
    )
    race_time = (
        race_results.select(
            "season",
            "round",
            F.col("Results_Driver_driverId").alias("driver_id"),
            "Results_Time_millis",
        )
        .groupBy(*keys)
        .agg((F.min("Results_Time_millis") / 1000.0).alias("race_seconds"))
    )
    joined = per_driver.join(race_time, keys, "left")
    return joined.select(
        *keys,
        "stops",
        "pit_seconds",
        "race_seconds",
        (F.col("pit_seconds") / F.col("race_seconds")).alias("pit_share"),
    )


def qualifying_gap_to_pole(qualifying_results: DataFrame) -> DataFrame:
    """Each distinct qualifying entry's best session time and its gap to the session's best."""
    rows = qualifying_results.where(F.col("QualifyingResults_Driver_driverId").isNotNull()).distinct()
    best = rows.select(
        "season",
        "round",
        F.col("Circuit_circuitId").alias("circuit_id"),
        F.col("QualifyingResults_Driver_driverId").alias("driver_id"),
        F.least(
            duration_seconds("QualifyingResults_Q1"),
            duration_seconds("QualifyingResults_Q2"),
            duration_seconds("QualifyingResults_Q3"),
        ).alias("best_seconds"),
    )
    with_pole = attach_group_value(best, RACE_KEYS, F.col("best_seconds"), "pole_seconds", "min")
    return with_pole.select(
        *DRIVER_RACE_KEYS,
        "best_seconds",
        (F.col("best_seconds") - F.col("pole_seconds")).alias("gap_seconds"),
    )


def retirement_categories(race_results: DataFrame, status_categories: DataFrame) -> DataFrame:
    """Share of each season's distinct race entries per status category ('Unknown' when unmatched)."""
    entries = race_results.distinct().select("season", "Results_status")
    lookup = (
        status_categories.select(F.col("status").alias("__status"), "category")
    )
    categorized = entries.join(lookup, entries["Results_status"] == lookup["__status"], "left").select(
        "season", F.coalesce(F.col("category"), F.lit("Unknown")).alias("category")
    )
    counts = categorized.groupBy("season", "category").agg(F.count("*").alias("entries"))
    totals = counts.groupBy(F.col("season").alias("__season")).agg(F.sum("entries").alias("__total"))
    with_total = counts.join(totals, counts["season"].eqNullSafe(totals["__season"]), "left")
    return with_total.select(
        "season", "category", "entries", (F.col("entries") / F.col("__total")).alias("share")
    )


# ---------------------------------------------------------------- jobs (spark, root)


def pit_duration_seconds_job(spark: SparkSession, root: str) -> DataFrame:
    return pit_durations(SourceTables(spark, root).pit_stops)


def lap_time_seconds_job(spark: SparkSession, root: str) -> DataFrame:
    return lap_times(SourceTables(spark, root).lap_timings)


def driver_race_lap_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_race_lap_stats(SourceTables(spark, root).lap_timings)


def race_fastest_laps_job(spark: SparkSession, root: str) -> DataFrame:
    return race_fastest_laps(SourceTables(spark, root).lap_timings)


def circuit_lap_records_job(spark: SparkSession, root: str) -> DataFrame:
    return circuit_lap_records(SourceTables(spark, root).lap_timings)


def lap_time_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return lap_time_quantiles(SourceTables(spark, root).lap_timings)


def lap_leaders_job(spark: SparkSession, root: str) -> DataFrame:
    return lap_leaders(SourceTables(spark, root).lap_timings)


def conflicting_lap_times_job(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_lap_times(SourceTables(spark, root).lap_timings)


def position_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return position_changes(SourceTables(spark, root).race_results)


def driver_season_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_season_summary(SourceTables(spark, root).race_results)


def constructor_season_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return constructor_season_summary(t.race_results, t.constructor_aliases)


def pit_stop_time_loss_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return pit_stop_time_loss(t.pit_stops, t.race_results)


def qualifying_gap_to_pole_job(spark: SparkSession, root: str) -> DataFrame:
    return qualifying_gap_to_pole(SourceTables(spark, root).qualifying_results)


def retirement_categories_job(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return retirement_categories(t.race_results, t.status_categories)
