"""Comparisons of laps, drivers and tables on small made-up rows with results worked out by hand."""

from __future__ import annotations

from conftest import assert_same_rows
from paddock.plans.staging import key_conflicts

LAPS = (
    "season bigint, round bigint, Circuit_circuitId string, Laps_Timings_driverId string, "
    "Laps_number bigint, Laps_Timings_position bigint, Laps_Timings_time string"
)
STOPS = "season bigint, round bigint, Circuit_circuitId string, PitStops_driverId string, PitStops_lap bigint"


def laps(spark, *rows):
    return spark.createDataFrame([(1, 1, "c", driver, lap, None, time) for driver, lap, time in rows], LAPS)


def test_key_conflicts_count_rows_and_versions(spark):
    batch = spark.createDataFrame(
        [(1, 1, "a", 5.0), (1, 1, "a", 5.0), (1, 1, "b", 5.0), (1, 1, "b", 6.0), (1, 1, "c", 1.0), (1, None, "d", 1.0)]
        + [(1, None, "d", 1.0)],
        "season bigint, round bigint, driver_id string, points double",
    )
    assert_same_rows(key_conflicts(batch, "driverstandings").collect(), [(1, 1, "a", 2, 1), (1, 1, "b", 2, 2)])
