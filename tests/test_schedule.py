"""Schedules from made-up pages: only complete runs replace what is stored."""

from __future__ import annotations

import datetime as dt
import json

from conftest import assert_same_rows

from paddock.plans.schedule import load_schedule_landing, schedule_runs
from paddock.sources.warehouse import Warehouse

PAGES = (
    "page_id bigint, series string, request_url string, page_offset bigint, "
    "http_status bigint, fetched_at timestamp_ntz, body string"
)


def page(page_id, series, day, offset, rounds, total, status=200):
    races = [{"season": "2020", "round": r, "Circuit": {"Location": {"lat": "1.5"}}, "date": "2020-3-1"} for r in rounds]
    body = json.dumps({"MRData": {"total": total, "RaceTable": {"Races": races}}})
    return (page_id, series, "u", offset, status, dt.datetime(2020, 1, day, 8, page_id), body)


def stored(table):
    return table.select("series", "season", "round", "Circuit_Location_lat", "date").collect()


def test_incomplete_runs_leave_the_stored_schedule(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first = [
        page(1, "a", 1, 0, ["1", "9"], "3"),
        page(2, "a", 1, 0, ["1", "2.0"], "3"),
        page(3, "a", 1, 2, ["x"], "3"),
        page(4, "a", 2, 0, ["7"], "2"),
        page(5, "b", 1, 0, ["5"], "1"),
        page(6, "c", 1, 1, ["5"], "1"),
    ]
    frame = spark.createDataFrame(first, PAGES)
    day = dt.date(2020, 3, 1)
    expected_a = [("a", 2020, 1, 1.5, day), ("a", 2020, 2, 1.5, day), ("a", 2020, None, 1.5, day)]
    assert_same_rows(stored(load_schedule_landing(frame, warehouse)), [*expected_a, ("b", 2020, 5, 1.5, day)])
    assert {(r.series, r.fetch_day.day, r.complete) for r in schedule_runs(frame).collect()} == {
        ("a", 1, True), ("a", 2, False), ("b", 1, True), ("c", 1, False)
    }

    later = [page(7, "a", 3, 0, ["8"], "2"), page(8, "a", 3, 1, ["9"], "2", 500), page(9, "b", 3, 0, ["6"], "1")]
    table = load_schedule_landing(spark.createDataFrame(later, PAGES), warehouse)
    assert_same_rows(stored(table), [*expected_a, ("b", 2020, 6, 1.5, day)])
