"""How much the analyses exchange between tasks: lap tables are far larger than what has to be compared."""

from __future__ import annotations

import pytest
from conftest import data_root
from pyspark.sql import Row

from paddock.operators.quality import row_counts
from paddock.operators.upsert import keyed_merge, merge_touched
from paddock.plans import records
from paddock.plans.analytics import conflicting_lap_times, driver_race_lap_stats
from paddock.plans.marts import fact_performances
from paddock.plans.records import missing_records
from paddock.sources.warehouse import Warehouse

DRIVERS, LAPS = ("ada", "bo", "cy"), 62


@pytest.fixture
def tables(spark):
    """One race of three drivers, of whom the second never set a time on lap 20; made up for the tests."""
    laps = [
        (2020, 1, "ring", lap, driver, place + 1, None if (driver, lap) == ("bo", 20) else f"1:1{place}.000")
        for lap in range(1, LAPS + 1)
        for place, driver in enumerate(DRIVERS)
    ]
    race = "season bigint, round bigint, Circuit_circuitId string"
    named = f"{race}, Laps_number bigint, Laps_Timings_driverId string, Laps_Timings_position bigint, Laps_Timings_time string"
    stops = spark.createDataFrame([], f"{race}, PitStops_driverId string, PitStops_lap bigint, PitStops_stop bigint")
    return {"lap_timings": spark.createDataFrame(laps, named).coalesce(1), "pit_stops": stops}


def exchanged(spark, df, metric: str = "shuffleRecordsWritten") -> tuple[list, int]:
    """The rows of a query, and what all its exchanges wrote."""

    def total(node) -> int:
        own = node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        return own + sum(total(node.children().apply(i)) for i in range(node.children().size()))

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = df.collect()
        return rows, total(df._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_lap_stats_exchange_stretches(spark, tables):
    rows, written = exchanged(spark, driver_race_lap_stats(tables["lap_timings"]))
    assert {r.driver_id: (r.laps, r.best_lap_seconds) for r in rows} == {"ada": (62, 70.0), "bo": (61, 71.0), "cy": (62, 72.0)}
    assert written < LAPS


@pytest.mark.parametrize("driven", [62, 63, 64, 128])
def test_missing_laps_exchange_sets(spark, tables, driven):
    race = "season bigint, round bigint, Circuit_circuitId string"

    class Tables:
        lap_timings, pit_stops = tables["lap_timings"], tables["pit_stops"]
        race_results = spark.createDataFrame(
            [(2020, 1, "ring", None, driven, d) for d in DRIVERS],
            f"{race}, Results_position bigint, Results_laps bigint, Results_Driver_driverId string",
        )
        sprint_results = spark.createDataFrame([], f"{race}, SprintResults_position bigint")
        qualifying_results = spark.createDataFrame([], f"{race}, QualifyingResults_position bigint")

    rows, written = exchanged(spark, missing_records(Tables))
    assert [(r.table_name, r.expected, r.missing) for r in rows] == [("lap_timings", 3 * driven, 3 * (driven - LAPS))]
    assert written < LAPS


def test_conflicts_exchange_each_lap_once(spark, tables):
    laps = tables["lap_timings"]
    corrected = laps.where("Laps_number = 7").replace({"1:10.000": "1:09.000"}, subset=["Laps_Timings_time"])
    plan = conflicting_lap_times(laps.union(corrected))
    rows, written = exchanged(spark, plan)
    assert [(r.lap, r.driver_id, r.times, r.rows) for r in rows] == [(7, "ada", 2, 2)]
    assert written == 3 * LAPS + 3


def test_row_counts_exchange_hashes(spark):
    rows = [("x" * 500, None, i // 2) for i in range(100)] + [(None, "x" * 500, 0)]
    counted, size = exchanged(spark, row_counts(spark.createDataFrame(rows, "a string, b string, n long"), "t"), "dataSize")
    assert [tuple(r) for r in counted] == [("t", 101, 51, 50)]
    assert size < 101 * 100


def test_merge_passes_other_seasons_by(spark):
    history = spark.createDataFrame(
        [(None if i == 99 else 1950 + i % 50, f"d{i}", "old") for i in range(100)], "season bigint, driver string, note string"
    )
    batch = spark.createDataFrame([(1999, "d49", "new"), (1999, "d0", "new")], history.schema)
    merged = merge_touched(history, batch, lambda rows: keyed_merge(rows, batch, ["season", "driver"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, written = exchanged(spark, merged)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(rows) == 101 and sum(r.note == "new" for r in rows) == 2
    assert ("d49", "old") not in {(r.driver, r.note) for r in rows}
    assert written < 10


def test_corrections_leave_old_races_alone(spark, monkeypatch):
    compared = []
    whole = records.corrections

    def noted(history, batch, keys):
        compared.append(history.select("season").distinct().collect())
        return whole(history, batch, keys)

    monkeypatch.setattr(records, "corrections", noted)
    root = data_root("sf0.001")
    records.late_corrections_job(spark, root)
    fetched = {r.season for r in spark.read.parquet(f"{root}/api_pages.parquet").select("season").distinct().collect()}
    assert compared and all(r.season in fetched for rows in compared for r in rows)


@pytest.fixture
def standings(spark):
    """A season of 20 races with two teams of two drivers each, and rows that match no team; made up for the tests."""
    measures = "total_race_count bigint, {0}_position bigint, {0}_points double, {0}_wins bigint, {0}_champion bigint"
    of_drivers = [
        (2020, driver, team, race, 1, float(race), 0, 1)
        for race in range(1, 21)
        for driver, team in (("cy", "b"), ("ada", "b"), ("di", "a"), ("bo", "a"))
    ]
    of_drivers += [(2020, "eve", None, 1, 5, 0.0, 0, 0), (None, "eve", "a", 1, 5, 0.0, 0, 0)]
    # Team a never scores, so its snapshots are all equal.
    of_teams = [(2020, team, race, 1, points * race, 0, 1) for race in range(1, 21) for team, points in (("a", 0.0), ("b", 2.0))]
    of_teams += [(2020, None, 1, 3, 0.0, 0, 0), (None, "a", 1, 3, 0.0, 0, 0)]
    return (
        spark.createDataFrame(of_drivers, "season bigint, driver_id string, constructor_id string, " + measures.format("driver")),
        spark.createDataFrame(of_teams, "season bigint, constructor_id string, " + measures.format("constructor")),
        spark.createDataFrame([("b", "z"), ("a", None)], "constructor_id string, new_id string"),
    )


def test_standings_are_exchanged_before_they_are_paired(spark, standings):
    drivers, teams, aliases = standings
    rows, written = exchanged(spark, fact_performances(drivers, teams, aliases, gather=True))
    expected = drivers.join(teams, ["season", "constructor_id"], "left").replace({"b": "z"}, subset=["constructor_id"])
    fields = ["season", "driver_id", "driver_points", "constructor_points", "constructor_id"]
    assert sorted(map(str, expected.select(fields).collect())) == sorted(str(Row(**{f: r[f] for f in fields})) for r in rows)
    assert len(rows) == 4 * 20 * 20 + 2
    assert written < 400


def test_written_standings_are_sorted_by_team_and_driver(spark, standings, tmp_path):
    facts = fact_performances(*standings, gather=True)
    Warehouse(spark, str(tmp_path)).write(facts, "marts", "facts", ["season"], gather=False)
    files = list(tmp_path.glob("marts/facts/season=2020/*.parquet"))
    assert files
    for file in files:
        order = [(r.constructor_id or "", r.driver_id) for r in spark.read.parquet(str(file)).coalesce(1).collect()]
        assert order == sorted(order)
