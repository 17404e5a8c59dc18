"""What changed and what is missing among the stored racing records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.upsert import latest_fetch_rows, season_filter, touched_seasons
from paddock.plans.landing import landing_batch
from paddock.plans.staging import STAGED_NAMES, rename_to_staged, staged_history
from paddock.session import checkpoint_dir
from paddock.sources.pages import FETCHED_AT
from paddock.sources.tables import SourceTables

#: The column that tells a driver's records of one race apart.
ITEMS = {"laps": "Laps_number", "pitstops": "stop"}


def corrections(history: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``change`` and ``changed_columns`` of every record that ``batch`` adds to ``history`` or changes in it.

    A record is all rows with the same ``keys``, none of them NULL. Of each
    column its set of distinct values counts, so repeated rows change nothing.
    ``changed_columns`` names those that differ, sorted and joined by commas.
    """
    values = [c for c in batch.columns if c not in keys]

    def sets(df: DataFrame, side: str) -> DataFrame:
        distinct = [F.sort_array(F.collect_set(F.struct(F.col(f"`{c}`").alias("v")))) for c in values]
        return df.dropna(subset=keys).groupBy(*keys).agg(F.struct(*[s.alias(c) for s, c in zip(distinct, values)]).alias(side))

    new = sets(batch, "new")
    known = history.join(new.select(*keys), keys, "left_semi")
    both = new.join(sets(known, "old"), keys, "left")
    differing = F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), c) for c in sorted(values)])
    changed = F.when(F.col("old").isNotNull(), F.array_join(F.array_compact(differing), ","))
    return both.select(
        *keys, F.when(F.col("old").isNull(), "added").otherwise("corrected").alias("change"), changed.alias("changed_columns")
    ).where("changed_columns IS NULL OR changed_columns != ''")


def late_corrections(tables: SourceTables) -> DataFrame:
    """The corrections that the fetched pages bring to every staged table's history.

    Unlike the upsert keys, a record has no position in its key, so a driver
    who was moved is a correction and not a new record.
    """
    checkpoint_dir(tables.spark)
    found = []
    for category, name in STAGED_NAMES.items():
        entity = "constructor_id" if category == "constructorstandings" else "driver_id"
        item = ITEMS.get(category)
        keys = ["season", "round", entity, *([item] if item else [])]
        landed = rename_to_staged(landing_batch(tables.api_pages, category, provenance=True), category, carry=(FETCHED_AT,))
        batch = latest_fetch_rows(landed.dropna(subset=keys), keys).drop(FETCHED_AT).checkpoint()
        # Only the races in the batch can hold its records, and they are a small part of a long history.
        fetched = season_filter(touched_seasons(batch)) & season_filter(touched_seasons(batch, "round"), "round")
        found.append(
            corrections(staged_history(tables, category).where(fetched), batch, keys).select(
                F.lit(name).alias("relation"),
                "season",
                "round",
                F.col(entity).alias("entity_id"),
                (F.col(item) if item else F.lit(None)).cast("bigint").alias("item"),
                "change",
                "changed_columns",
            )
        )
    return reduce(DataFrame.unionByName, found)


RACE = ["season", "round", "circuit_id"]


def _numbered(table: DataFrame, number: str, *driver: str) -> DataFrame:
    """Race, driver (if given) and number of all rows that have them."""
    named = [F.col(c).alias(n) for c, n in zip((number, *driver), ("number", "driver"))]
    return table.select("season", "round", F.col("Circuit_circuitId").alias("circuit_id"), *named).dropna()


def missing_records(tables: SourceTables) -> DataFrame:
    """Per table and race, how many records its rows imply and how many of these the table lacks.

    Results and qualifying imply every position up to the race's last, pit
    stops every stop up to a driver's last, and race results every lap that a
    driver completed.
    """

    def gaps(name: str, implied: DataFrame, found: DataFrame) -> DataFrame:
        """``implied`` has the greatest ``number`` that must exist for each key; ``found`` those that do."""
        keys = [c for c in implied.columns if c != "number"]
        last = implied.where("number >= 1").groupBy(*keys).agg(F.max("number").alias("last"))
        # One row has a bit for each of 64 numbers, so that not every lap of a driver is exchanged and joined.
        sets = (
            found.where("number >= 1")
            .withColumn("block", F.shiftright("number", 6))
            .groupBy(*keys, "block")
            .agg(F.expr("bit_or(shiftleft(1L, CAST(number & 63 AS INT)))").alias("found"))
        )
        implied_bits = F.expr("shiftrightunsigned(-1L, IF(last >= block * 64 + 63, 0, 63 - CAST(last & 63 AS INT)))")
        there = (
            sets.join(last, keys)
            .where("last >= block * 64")
            .groupBy(*keys)
            .agg(F.sum(F.bit_count(F.col("found").bitwiseAND(implied_bits))).alias("there"))
        )
        counts = last.join(there, keys, "left").withColumn("there", F.coalesce("there", F.lit(0)))
        return (
            counts.groupBy(F.lit(name).alias("table_name"), *RACE)
            .agg(F.sum("last").alias("expected"), F.sum(F.col("last") - F.col("there")).alias("missing"))
        )

    results = _numbered(tables.race_results, "Results_position")
    sprint = _numbered(tables.sprint_results, "SprintResults_position")
    qualifying = _numbered(tables.qualifying_results, "QualifyingResults_position")
    stops = _numbered(tables.pit_stops, "PitStops_stop", "PitStops_driverId")
    laps = _numbered(tables.lap_timings, "Laps_number", "Laps_Timings_driverId")
    driven = _numbered(tables.race_results, "Results_laps", "Results_Driver_driverId")
    return reduce(
        DataFrame.unionByName,
        [
            gaps("race_results", results, results),
            gaps("sprint_results", sprint, sprint),
            gaps("qualifying_results", qualifying, qualifying),
            gaps("pit_stops", stops, stops),
            gaps("lap_timings", driven, laps),
        ],
    )


def driver_team_history(race_results: DataFrame, constructor_aliases: DataFrame) -> DataFrame:
    """Every driver's spells with one team: from which race to which, and how many races.

    Teams count under their canonical ids. A driver's races are few enough for
    one window per driver, after repeated rows have been merged.
    """
    aliases = constructor_aliases.select(F.col("constructor_id").alias("named"), "new_id")
    entries = race_results.select(
        F.col("Results_Driver_driverId").alias("driver_id"),
        F.struct("season", "round").alias("race"),
        F.col("Results_Constructor_constructorId").alias("named"),
    ).where("race.season IS NOT NULL AND race.round IS NOT NULL AND driver_id IS NOT NULL AND named IS NOT NULL")
    team = F.coalesce("new_id", "named")
    races = entries.join(aliases, "named", "left").groupBy("driver_id", "race").agg(F.min(team).alias("constructor_id"))

    in_time = Window.partitionBy("driver_id").orderBy("race")
    changed: Column = F.col("constructor_id") != F.lag("constructor_id").over(in_time)
    begun = races.withColumn("begins", F.coalesce(changed, F.lit(True)).cast("int"))
    spells = begun.withColumn("spell", F.sum("begins").over(in_time)).groupBy("driver_id", "spell").agg(
        F.first("constructor_id").alias("constructor_id"),
        F.min("race").alias("first"),
        F.max("race").alias("last"),
        F.count("*").alias("races"),
    )
    return spells.select(
        "driver_id",
        "spell",
        "constructor_id",
        F.col("first.season").alias("first_season"),
        F.col("first.round").alias("first_round"),
        F.col("last.season").alias("last_season"),
        F.col("last.round").alias("last_round"),
        "races",
    )


# ---------------------------------------------------------------- jobs (spark, root)


def late_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    return late_corrections(SourceTables(spark, root))


def missing_records_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_records(SourceTables(spark, root))


def driver_team_history_job(spark: SparkSession, root: str) -> DataFrame:
    tables = SourceTables(spark, root)
    return driver_team_history(tables.race_results, tables.constructor_aliases)
