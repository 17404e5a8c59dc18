"""Edge cases of the column functions and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import composite_key, duration_seconds, strategy_bucket, text_to_date, text_to_long
from paddock.functions.casting import text_to_double
from paddock.operators.conform import conform_text_table, union_by_name, union_relaxed
from paddock.operators.nested import list_explode, recursive_flatten
from paddock.operators.relational import attach_group_value, id_remap, latest_per_key, lookup_enrich
from paddock.operators.upsert import keyed_merge, latest_fetch_rows


def _values(df, col="v"):
    return [r[col] for r in df.collect()]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("23.456", 23.456),
        ("1:05.250", 65.25),
        ("+1:05.250", 65.25),
        ("+3.500", 3.5),
        ("24.5", 24.005),
        ("-1.500", -0.5),
        ("24", None),
        ("24.", None),
        ("1:05", None),
        ("1:30:00.000", None),
        ("a.b", None),
        ("", None),
        (None, None),
    ],
)
def test_duration_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(duration_seconds("t").alias("v"))
    got = _values(df)[0]
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_composite_key_null_part(spark):
    df = spark.createDataFrame([(2024, 3, "monza"), (2024, None, "monza")], "s bigint, r bigint, c string")
    assert _values(df.select(composite_key("s", "r", "c").alias("v"))) == ["2024_3_monza", None]


def test_lenient_casts(spark):
    df = spark.createDataFrame([(x,) for x in ["7", "1.0", "1e3", "1.5", "R", "", None]], "t string")
    assert _values(df.select(text_to_long("t").alias("v"))) == [7, 1, 1000, None, None, None, None]
    doubles = _values(spark.createDataFrame([("NaN",), ("1d",), ("2.5",)], "t string").select(
        text_to_double("t").alias("v")))
    assert doubles == [None, None, 2.5]
    dates = spark.createDataFrame([("2024-3-2",), ("2024-02-30",), ("2024",)], "t string")
    assert _values(dates.select(text_to_date("t").alias("v"))) == [dt.date(2024, 3, 2), None, None]


def test_strategy_bucket_null_is_three_plus(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], "n bigint")
    assert _values(df.select(strategy_bucket("n").alias("v"))) == [
        "No pitstop", "1 pitstop", "2 pitstops", "3+ pitstops", "3+ pitstops",
    ]


def test_sibling_lists_zip_not_cross(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a", "b"])], "id int, n array<int>, s array<string>")
    rows = list_explode(df).collect()
    assert [(r.n, r.s) for r in rows] == [(1, "a"), (2, "b")]


def test_unequal_sibling_lists_raise(spark):
    df = spark.createDataFrame([(1, [1, 2], ["a"])], "id int, n array<int>, s array<string>")
    with pytest.raises(Exception):
        list_explode(df).collect()


def test_empty_and_null_lists_keep_a_row(spark):
    df = spark.createDataFrame([(1, []), (2, None)], "id int, n array<int>")
    rows = sorted(list_explode(df).collect())
    assert [(r.id, r.n) for r in rows] == [(1, None), (2, None)]


def test_recursive_flatten_two_levels(spark):
    df = spark.createDataFrame(
        [(1, [(1, [("d1", "1:10.000"), ("d2", "1:11.000"), ("d3", "1:12.000")]), (2, [("d1", "1:09.000"), ("d2", "1:10.500")])])],
        "id int, Laps array<struct<number:int, Timings:array<struct<driverId:string, time:string>>>>",
    )
    flat = recursive_flatten(df)
    assert flat.columns == ["id", "Laps_number", "Laps_Timings_driverId", "Laps_Timings_time"]
    assert flat.count() == 5


def test_relaxed_union_widens_and_strict_union_raises(spark):
    a = spark.createDataFrame([(1,)], "pos bigint")
    b = spark.createDataFrame([("R",)], "pos string")
    assert sorted(_values(union_relaxed(a, b), "pos")) == ["1", "R"]
    with pytest.raises(TypeError):
        union_by_name(a, b)


def test_conform_adds_missing_and_keeps_extras(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("q1", StringType()), StructField("q3", StringType()), StructField("n", LongType())])
    df = spark.createDataFrame([("1:20.000", "7.0", "x")], "q1 string, n string, penaltySeconds string")
    out = conform_text_table(df, schema)
    assert out.columns == ["q1", "q3", "n", "penaltySeconds"]
    row = out.first()
    assert (row.q1, row.q3, row.n, row.penaltySeconds) == ("1:20.000", None, 7, "x")


def test_keyed_merge_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    batch = spark.createDataFrame([("b", 2), ("c", 2), (None, 2)], "k string, v int")
    merged = sorted((tuple(r) for r in keyed_merge(target, batch, ["k"]).collect()), key=str)
    assert merged == sorted([("a", 1), ("b", 2), ("c", 2), (None, 1), (None, 2)], key=str)
    keyed_only = batch.where("k IS NOT NULL")
    once = keyed_merge(target, keyed_only, ["k"])
    twice = keyed_merge(once, keyed_only, ["k"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_keyed_merge_with_sources_is_idempotent_for_null_keys(spark):
    target = spark.createDataFrame([("a", 1, None), (None, 1, None)], "k string, v int, src bigint")
    batch = spark.createDataFrame([("b", 2, 7), (None, 2, 7)], "k string, v int, src bigint")
    once = keyed_merge(target, batch, ["k"], source="src")
    twice = keyed_merge(once, batch, ["k"], source="src")
    expected = [("a", 1, None), (None, 1, None), ("b", 2, 7), (None, 2, 7)]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(expected, key=str)


def test_keyed_merge_keeps_all_rows_of_a_repeated_key(spark):
    target = spark.createDataFrame([("d1", "team_a")], "driver string, team string")
    batch = spark.createDataFrame([("d1", "team_a"), ("d1", "team_b")], "driver string, team string")
    once = keyed_merge(target, batch, ["driver"])
    twice = keyed_merge(once, batch, ["driver"])
    assert twice.count() == 2


def test_latest_fetch_day_per_key(spark):
    rows = [
        ("k1", "old", dt.datetime(2026, 12, 7, 6, 0)),
        ("k1", "new", dt.datetime(2026, 12, 9, 6, 0)),
        ("k1", "new", dt.datetime(2026, 12, 9, 7, 0)),
        ("k2", "only", dt.datetime(2026, 12, 8, 6, 0)),
        (None, "nullkey", dt.datetime(2026, 12, 1, 6, 0)),
    ]
    df = spark.createDataFrame(rows, "k string, v string, _fetched_at timestamp")
    got = sorted((tuple(r)[:2] for r in latest_fetch_rows(df, ["k"]).collect()), key=str)
    assert got == sorted([("k1", "new"), ("k1", "new"), ("k2", "only"), (None, "nullkey")], key=str)


def test_zero_point_drivers_take_the_season_last_position(spark):
    from paddock.plans.intermediate import int_driverstandings

    df = spark.createDataFrame(
        [(2024, 5, 1, 10.0, 1, "a", "t"), (2024, 5, 2, 0.0, 0, "b", "t"), (2024, 5, 3, 0.0, 0, "c", "t"),
         (2024, 5, None, 0.0, 0, "d", "t")],
        "season bigint, round bigint, position bigint, points double, wins bigint, driver_id string, constructor_id string",
    )
    rows = {r.driver_id: (r.driver_position, r.driver_champion) for r in int_driverstandings(df).collect()}
    assert rows == {"a": (1, 1), "b": (3, 0), "c": (3, 0), "d": (3, 0)}


def test_stop_count_is_largest_stop_number(spark):
    from paddock.plans.intermediate import int_pitstops_strategy

    df = spark.createDataFrame(
        [(2024, 1, "d1", 1, "22.500"), (2024, 1, "d1", 3, "21.000"), (2024, 1, "d2", 1, "1:02.000")],
        "season bigint, round bigint, driver_id string, stop bigint, pit_duration string",
    )
    rows = {r.driver_id: r for r in int_pitstops_strategy(df).collect()}
    assert rows["d1"].pitstop_count == 3 and rows["d1"].pitstop_strategy == "3+ pitstops"
    assert rows["d1"].fastest_pitstop_duration == pytest.approx(21.0)
    assert rows["d2"].race_fastest_pitstop_duration == pytest.approx(21.0)
    assert rows["d2"].season_fastest_pitstop_duration == pytest.approx(21.0)


def test_latest_per_key_keeps_ties(spark):
    df = spark.createDataFrame([("c", 2023, 1), ("c", 2024, 2), ("c", 2024, 3), (None, 2025, 4)], "k string, s bigint, r int")
    assert sorted(_values(latest_per_key(df, "k", "s"), "r")) == [2, 3]


def test_alias_one_hop_and_lookup_miss(spark):
    df = spark.createDataFrame([("old",), ("keep",), (None,)], "constructor_id string")
    aliases = spark.createDataFrame([("old", "new"), ("x", None)], "constructor_id string, new_id string")
    assert sorted(_values(id_remap(df, aliases, "constructor_id"), "constructor_id"), key=str) == sorted(
        ["new", "keep", None], key=str
    )
    countries = spark.createDataFrame([("Italy", "Europe")], "country string, continent string")
    circuits = spark.createDataFrame([("Italy",), ("italy",), ("USA",)], "circuit_country string")
    got = {r.circuit_country: r.continent for r in lookup_enrich(circuits, countries, "circuit_country", "country", "continent").collect()}
    assert got == {"Italy": "Europe", "italy": None, "USA": None}


def test_canonical_constructor_without_results_has_null_attributes(spark):
    from paddock.plans.intermediate import int_constructors

    results = spark.createDataFrame(
        [("old_team", "u", "Old Team", "X")],
        "constructor_id string, constructor_url string, constructor_name string, constructor_nationality string",
    )
    aliases = spark.createDataFrame([("old_team", "new_team")], "constructor_id string, new_id string")
    rows = [tuple(r) for r in int_constructors(results, aliases).collect()]
    assert rows == [("new_team", None, None, None)]


def test_group_value_treats_null_keys_as_one_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), (1, 5.0)], "s bigint, v double")
    got = sorted(((r.s, r.best) for r in attach_group_value(df, ["s"], F.col("v"), "best").collect()), key=str)
    assert got == sorted([(None, 1.0), (None, 1.0), (1, 5.0)], key=str)


def test_repeated_snapshots_pair_up_unless_latest_only(spark):
    from paddock.plans.marts import fact_performances

    d = spark.createDataFrame(
        [(2024, 1, 1, 10.0, 1, "d1", "t1", 1), (2024, 2, 1, 20.0, 2, "d1", "t1", 1)],
        "season bigint, total_race_count bigint, driver_position bigint, driver_points double, "
        "driver_wins bigint, driver_id string, constructor_id string, driver_champion bigint",
    )
    c = spark.createDataFrame(
        [(2024, 1, 1, 30.0, 1, "t1", 1), (2024, 2, 1, 50.0, 2, "t1", 1)],
        "season bigint, total_race_count bigint, constructor_position bigint, constructor_points double, "
        "constructor_wins bigint, constructor_id string, constructor_champion bigint",
    )
    aliases = spark.createDataFrame([("t1", "t9")], "constructor_id string, new_id string")
    assert fact_performances(d, c, aliases).count() == 4
    latest = fact_performances(d, c, aliases, latest_only=True).collect()
    assert len(latest) == 1 and latest[0].constructor_id == "t9" and latest[0].constructor_points == 50.0

