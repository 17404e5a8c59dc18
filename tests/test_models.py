"""Models on small made-up rows, with the results worked out by hand."""

from __future__ import annotations

from paddock.plans import intermediate as I
from paddock.plans import marts as M


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_pit_strategy_counts_stops_and_finds_the_fastest(spark):
    stops = spark.createDataFrame(
        [(2020, 1, "a", 1, "25.000"), (2020, 1, "a", 2, "1:01.500"), (2020, 1, "b", 1, "24.500"), (2020, 2, "a", 4, None)],
        "season long, round long, driver_id string, stop long, pit_duration string",
    )
    found = rows(
        I.int_pitstops_strategy(stops), "round", "driver_id", "pitstop_count", "pitstop_strategy",
        "fastest_pitstop_duration", "race_fastest_pitstop_duration", "season_fastest_pitstop_duration",
    )
    assert found == [
        (1, "a", 2, "2 pitstops", 25.0, 24.5, 24.5),
        (1, "b", 1, "1 pitstop", 24.5, 24.5, 24.5),
        (2, "a", 4, "3+ pitstops", None, None, 24.5),
    ]


ALIASES = "constructor_id string, constructor_url string, constructor_name string, constructor_nationality string, new_id string"


def test_renamed_constructors_take_the_attributes_of_their_new_id(spark):
    results = spark.createDataFrame(
        [("old", "u1", "Old", "X"), ("new", "u2", "New", "Y"), ("new", "u2", "New", "Y"), ("other", "u3", "Other", "Z")],
        "constructor_id string, constructor_url string, constructor_name string, constructor_nationality string",
    )
    aliases = spark.createDataFrame([("old", "", "", "", "new"), ("other", "", "", "", None)], ALIASES)
    found = rows(I.int_constructors(results, aliases), "constructor_id", "constructor_name")
    assert found == [("new", "New"), ("other", "Other")]


def test_drivers_without_points_share_the_last_position(spark):
    standings = spark.createDataFrame(
        [(2020, 3, 1, 50.0, 2, "a", "t"), (2020, 3, 2, 0.0, 0, "b", "t"), (2020, 3, 9, 0.0, 0, "c", "u")],
        "season long, round long, position long, points double, wins long, driver_id string, constructor_id string",
    )
    found = rows(I.int_driverstandings(standings), "driver_id", "driver_position", "driver_champion", "total_race_count")
    assert found == [("a", 1, 1, 3), ("b", 9, 0, 3), ("c", 9, 0, 3)]


def test_performances_join_teams_by_season_and_can_keep_the_last_snapshot(spark):
    drivers = spark.createDataFrame(
        [(2020, r, 1, 10.0 * r, r, "a", 1, "old") for r in (1, 2)],
        "season long, total_race_count long, driver_position long, driver_points double, driver_wins long, "
        "driver_id string, driver_champion int, constructor_id string",
    )
    teams = spark.createDataFrame(
        [(2020, r, 1, 20.0 * r, r, "old", 1) for r in (1, 2)],
        "season long, total_race_count long, constructor_position long, constructor_points double, "
        "constructor_wins long, constructor_id string, constructor_champion int",
    )
    aliases = spark.createDataFrame([("old", "", "", "", "new")], ALIASES)
    every = rows(M.fact_performances(drivers, teams, aliases), "driver_points", "constructor_points", "constructor_id")
    assert every == [(d, c, "new") for d in (10.0, 20.0) for c in (20.0, 40.0)]
    last = M.fact_performances(drivers, teams, aliases, latest_only=True)
    assert rows(last, "driver_points", "constructor_points") == [(20.0, 40.0)]


def test_circuits_keep_every_race_of_their_last_season(spark):
    columns = "season long, raceName string, Circuit_circuitId string, Circuit_circuitName string, " \
        "Circuit_Location_lat double, Circuit_Location_long double, Circuit_Location_locality string, " \
        "Circuit_Location_country string"
    calendar = spark.createDataFrame(
        [
            (2019, "Old", "a", "A", 1.0, 2.0, "town", "Italy"),
            (2020, "New", "a", "A", 1.0, 2.0, "town", "Italy"),
            (2020, "New", "a", "A", 1.0, 2.0, "town", "Italy"),
            (2020, "Second", "a", "A", 1.0, 2.0, "town", "italy"),
            (2018, "Only", "b", None, None, None, None, None),
            (2021, "Nowhere", None, "N", 1.0, 2.0, "town", "Italy"),
            (None, "Undated", "c", "C", 1.0, 2.0, "town", "Italy"),
        ],
        columns,
    )
    circuits = I.int_circuits(calendar)
    expected = [("New", "a", "Italy"), ("New", "a", "Italy"), ("Only", "b", None), ("Second", "a", "italy")]
    assert rows(circuits, "raceName", "circuit_id", "circuit_country") == expected
    regions = spark.createDataFrame([("Italy", "Europe")], "country string, continent string")
    found = rows(M.dim_circuits(circuits, regions), "raceName", "continent")
    assert found == [("New", "Europe"), ("New", "Europe"), ("Only", None), ("Second", None)]
