"""Requests and their answers: every request is answered, short of records, or not answered at all. All pages are made up."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from conftest import data_root

from paddock.plans.requests import (
    daily_ingest,
    full_history_load,
    full_history_load_job,
    history_requests,
    plan_requests,
)
from paddock.sources.archive import archive_summary
from paddock.sources.warehouse import Warehouse

PAGES = (
    "page_id bigint, category string, season bigint, round bigint, request_url string, page_offset bigint, "
    "http_status bigint, fetched_at timestamp_ntz, body string"
)
ROOT = "http://api.test/"


def page(page_id, path, offset, stops, total, status=200, day=1):
    races = [{"season": "2026", "round": "1", "PitStops": [{"driverId": d, "stop": "1", "duration": "20.1"} for d in stops]}]
    body = json.dumps({"MRData": {"total": total, "limit": "2", "RaceTable": {"Races": races}}}) if status == 200 else None
    url = ROOT + path + (f"?limit=2&offset={offset}" if offset else "")
    return page_id, path.split("/")[-1], 2026, 1, url, offset, status, dt.datetime(2026, 12, day, 8), body


def stored_pages(spark, *rows):
    return spark.createDataFrame(rows, PAGES)


def races(spark, *rows):
    return spark.createDataFrame(rows, "series string, season bigint, round bigint, date date")


def test_requests_cover_the_window_and_the_whole_history(spark):
    day = dt.date(2026, 12, 1)
    schedules = races(
        spark, ("a", 2026, 1, day), ("a", 2026, 1, day), ("a", 2026, 2, day - dt.timedelta(5)), ("b", 2026, 1, day - dt.timedelta(6)),
        ("b", 2027, 3, dt.date(2027, 3, 1)), ("b", 2026, 9, None), ("b", None, 9, day),
    )
    planned = {r.url for r in plan_requests(schedules, base_url=ROOT).collect()}
    seasonal = {"results", "sprint", "qualifying", "driverstandings", "constructorstandings"}
    expected = {f"{ROOT}a/2026/{r}/{c}" for r in (1, 2) for c in ("pitstops", "laps")} | {f"{ROOT}a/2026/{c}" for c in seasonal}
    assert planned == expected
    rows = history_requests(schedules, ROOT).collect()
    assert len(rows) == len({r.url for r in rows}) == 5 * 2 + 3 * 5
    assert plan_requests(schedules, dt.date(2020, 1, 1)).count() == 0


def test_answers_are_complete_only_with_all_records(spark, tmp_path):
    schedules = races(spark, *[("s", 2026, n, dt.date(2026, 12, 1)) for n in range(1, 7)])
    pages = stored_pages(
        spark,
        page(1, "s/2026/1/pitstops", 0, ["a", "b"], "3"),
        page(2, "s/2026/1/pitstops", 2, ["c"], "3"),
        page(3, "s/2026/2/pitstops", 0, ["a", "b"], "3"),  # its second page is missing
        page(4, "s/2026/3/pitstops", 0, ["a"], "1"),  # fetched again: the later page counts alone
        page(5, "s/2026/3/pitstops", 0, ["b"], "1", day=2),
        page(6, "s/2026/4/pitstops", 0, [], None, status=503, day=2),  # the first page failed
        page(7, "s/2026/4/pitstops", 2, ["c"], "3", day=1),
        page(8, "s/2026/5/pitstops", 0, [], "0"),
        page(9, "t/2026/5/pitstops", 0, ["z"], "1"),  # nobody asked
    )
    warehouse = Warehouse(spark, str(tmp_path))
    requests = history_requests(schedules, ROOT)
    found = full_history_load(requests, pages, warehouse).where("category = 'pitstops'")
    outcome = {r["round"]: (r.total, r.records, r.complete) for r in found.collect()}
    assert outcome == {
        1: (3, 3, True), 2: (3, 2, False), 3: (1, 1, True), 4: (None, 1, False), 5: (0, 0, True), 6: (None, 0, False)
    }
    errors = warehouse.read("raw", "incomplete_requests").where("category = 'pitstops'").collect()
    assert {(r["round"], r.last_status, r.error) for r in errors} == {
        (2, 200, "2 of 3 records"), (4, 503, "no usable first page"), (6, None, "never answered")
    }
    staged = warehouse.read("staging", "stg_pitstops")
    stops = staged.groupBy("driver_id").count().collect()
    assert {r.driver_id for r in stops} == {"a", "b", "c"}

    # The missing page arrives later, together with all that was there before.
    late = stored_pages(spark, page(10, "s/2026/2/pitstops", 2, ["d"], "3", day=3))
    again = full_history_load(requests, pages.union(late), warehouse)
    assert again.where("category = 'pitstops' AND round = 2").first().complete
    assert "d" in {r.driver_id for r in warehouse.read("staging", "stg_pitstops").collect()}

    daily = daily_ingest(requests, pages, Warehouse(spark, str(tmp_path / "daily")))
    assert [tuple(r) for r in daily.where("category = 'pitstops'").collect()] == [("s", "pitstops", 2026, 6, 3, 4, 6)]
    assert archive_summary(spark, str(tmp_path / "daily" / "raw" / "archive")).first().pages == 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_requests_against_a_plain_reading(spark, scale):
    root = data_root(scale)
    latest, sizes = {}, {}
    for page_id, url, offset, status, at, body in duckdb.connect().execute(
        f"SELECT page_id, request_url, page_offset, http_status, fetched_at, body FROM '{root}/api_pages.parquet'"
    ).fetchall():
        try:
            data = json.loads(body)["MRData"] if status == 200 else None
        except (TypeError, ValueError):
            data = None
        if data is not None:
            key = url.split("?")[0], offset
            latest[key] = max(latest.get(key, (at, page_id, None)), (at, page_id, None))
            table = data.get("RaceTable", {}).get("Races") or data.get("StandingsTable", {}).get("StandingsLists") or []
            lists = [v for entry in table for v in entry.values() if isinstance(v, list)]
            sizes[page_id] = data["total"], sum(len(x["Timings"]) if "Timings" in x else 1 for v in lists for x in v)
    rows = full_history_load_job(spark, root).collect()
    for r in rows:
        mine = {offset: sizes[found[1]] for (url, offset), found in latest.items() if url == r.url}
        total = int(float(mine[0][0])) if 0 in mine else None
        records = sum(n for _, n in mine.values())
        assert (r.total, r.records, r.complete) == (total, records, total is not None and records == total)
    assert any(r.complete and r.records for r in rows)
