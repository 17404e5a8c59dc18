"""Effects of drivers and cars against a direct solution of the same least squares problem."""

from __future__ import annotations

import random

import numpy as np

from paddock.plans.strength import driver_car_strength

RESULTS = (
    "season bigint, round bigint, Circuit_circuitId string, Results_Driver_driverId string, "
    "Results_Constructor_constructorId string, Results_position bigint"
)


def solved(rows, penalty=10.0):
    """The same effects from the normal equations of all entries."""
    entries = sorted({r for r in rows if None not in r})
    names = sorted({("driver", r[3], None) for r in entries} | {("constructor", r[4], r[0]) for r in entries}, key=str)
    place = {name: i for i, name in enumerate(names)}
    x = np.zeros((len(entries), len(names) + 1))
    x[:, -1] = 1
    for i, r in enumerate(entries):
        x[i, place["driver", r[3], None]] = x[i, place["constructor", r[4], r[0]]] = 1
    ridge = np.diag([penalty] * len(names) + [0.0])
    effects = np.linalg.solve(x.T @ x + ridge, x.T @ np.array([float(r[5]) for r in entries]))
    return {name: (int(x[:, i].sum()), effects[i]) for name, i in place.items()}


def found(df):
    return {(r["kind"], r["id"], r["season"]): (r["entries"], r["places"]) for r in df.collect()}


def test_effects_minimise_the_penalised_errors(spark):
    rng = random.Random(5)
    rows = []
    for season in range(2000, 2006):
        seats = [(f"driver {d}", f"team {rng.randrange(6)}") for d in range(14) if rng.random() < 0.8]
        for number in range(1, 12):
            field = sorted(seats, key=lambda seat: int(seat[0][7:]) + 2 * int(seat[1][5:]) + rng.gauss(0, 4))
            rows += [(season, number, "c", *seat, place) for place, seat in enumerate(field, 1)]
    odd = [rows[0], rows[0], (2001, 1, "c", None, "team 1", 3), (2001, 1, "c", "driver 1", "team 1", None),
           (2001, 1, "c", "", "team 1", 9), (2001, 2, "c", "Driver 1", "team 1", 30)]
    got, expected = found(driver_car_strength(spark.createDataFrame(rows + odd, RESULTS))), solved(rows + odd)
    assert got.keys() == expected.keys()
    for name, (entries, places) in expected.items():
        assert got[name][0] == entries and abs(got[name][1] - places) < 1e-3, name


def test_equal_positions_tell_nothing_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(2000, 1, "c", "a", "t", 4), (2000, 1, "c", "b", "t", 4)], RESULTS)
    assert all(abs(places) < 1e-3 for _, places in found(driver_car_strength(one)).values())
    empty = driver_car_strength(one.where("season = 1"))
    assert empty.count() == 0 and empty.columns == ["kind", "id", "season", "entries", "places"]


def test_long_careers_in_few_cars_are_told_apart(spark):
    rows = [
        (season, number, "c", f"driver {d}", f"team {(d + season // 20) % 3}", 1 + (7 * d + number + season) % 20)
        for season in range(2000, 2040)
        for number in range(1, 25)
        for d in range(4)
    ]
    got, expected = found(driver_car_strength(spark.createDataFrame(rows, RESULTS))), solved(rows)
    assert got.keys() == expected.keys()
    assert all(abs(got[name][1] - places) < 1e-6 for name, (_, places) in expected.items())


def test_effects_stay_in_the_rows(spark):
    rows = [(2000, 1, "c", "a", "t", 1), (2000, 1, "c", "b", "u", 2)]
    plan = driver_car_strength(spark.createDataFrame(rows, RESULTS))._jdf.queryExecution().toString()
    assert "UDF" not in plan  # a function would hold the effects of all drivers and cars in every task
