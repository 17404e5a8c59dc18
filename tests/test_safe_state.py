"""What must not happen to stored tables: lost corrections, lost pages, half-written starts. All input is made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.functions.casting import text_to_long
from paddock.operators.upsert import FETCH_DAY, upsert_table
from paddock.plans.ingest import refresh_schedule
from paddock.plans.landing import landing_batch
from paddock.plans.staging import stage_category
from paddock.sources.fetch import fetch_pages
from paddock.sources.pages import usable_pages
from paddock.sources.warehouse import Warehouse
from paddock.streaming.pitstop_pages import stream_round_pages

SCHEMA = f"season long, k string, v string, _page_id long, {FETCH_DAY} date"


def test_an_old_batch_loaded_again_keeps_the_newer_correction(spark):
    wh = Warehouse(spark, tempfile.mkdtemp())
    history = spark.createDataFrame([(1, "a", "history", None, None), (1, "z", "history", None, None)], SCHEMA)
    days = [
        spark.createDataFrame([(1, "a", "first", 10, dt.date(2026, 1, 1)), (1, None, "n", 10, dt.date(2026, 1, 1))], SCHEMA),
        spark.createDataFrame([(1, "a", "corrected", 20, dt.date(2026, 1, 2))], SCHEMA),
    ]
    os.makedirs(wh.path("staging", "t"))  # what an aborted first write leaves
    for batch in (days[0], days[1], days[0], days[1]):
        table = upsert_table(wh, "staging", "t", batch, ["season", "k"], bootstrap=history, source="_page_id")
    assert sorted(r.v for r in table.collect()) == ["corrected", "history", "n"]


class Api:
    """A made-up API: answers every request with this status and body."""

    def __init__(self, status: int, body: str | None):
        self.status, self.body = status, body

    def get(self, url, timeout):
        return self.status, self.body, None


def test_two_fetches_give_different_page_ids(spark):
    body = '{"MRData": {"limit": "100", "offset": "0", "total": "0", "RaceTable": {"Races": []}}}'
    ids = set()
    for number in (1, 2):
        plan = spark.createDataFrame(
            [("pitstops", 2026, number, f"http://api.test/{number}")], "category string, season long, round long, url string"
        )
        ids |= {r.page_id for r in fetch_pages(plan, Api(200, body), pause=0.0)[0].collect()}
    assert len(ids) == 2


@pytest.mark.parametrize("api", [Api(500, None), Api(200, '{"MRData": {"limit": "100", "offset": "0", "total": "3", "RaceTable": {"Races": []}}}')])
def test_an_incomplete_fetch_leaves_the_stored_calendar(spark, small_root, api):
    stored = os.path.join(tempfile.mkdtemp(), "calendar")
    spark.read.parquet(os.path.join(small_root, "race_calendar.parquet")).drop("time").write.parquet(stored)
    before = spark.read.parquet(stored).count()
    with pytest.raises(RuntimeError):
        refresh_schedule(spark, stored, api, "http://api.test/races", as_of=dt.date(2030, 1, 1), pause=0.0)
    assert spark.read.parquet(stored).count() == before


def test_only_whole_json_values_are_usable(spark):
    good = ['{"a": 1}\n', '{"a": 1, "a": 2}', " [1, 2] ", '{"a": "}"}']
    bad = ['{"a": 1}}', '{"a": 1} {"b": 2}', '{"a": 1', "", "1, 2", '{"a": 1}]', None]
    pages = spark.createDataFrame([(200, b) for b in good + bad], "http_status long, body string")
    assert sorted(r.body for r in usable_pages(pages).collect()) == sorted(good)


def test_integers_are_told_from_their_digits(spark):
    cases = {
        "7": 7, " 7.0 ": 7, "-12.": -12, "7.0000000001": None, "0.9999999999": None, "1.5": None, "1.5e1": 15,
        "15e-1": None, "150e-1": 15, "0.0": 0, ".0": 0, "": None, "x": None, "9223372036854775807": 9223372036854775807,
        "1e40": None,
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string").select("t", text_to_long(F.col("t")).alias("n"))
    assert {r.t: r.n for r in df.collect()} == cases


def test_the_stream_reads_a_table_of_several_files(spark, small_root):
    root = tempfile.mkdtemp()
    for name in ("api_pages", "pit_stops"):
        table = spark.read.parquet(os.path.join(small_root, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    count = lambda folder: sorted(map(str, stream_round_pages(spark, folder).collect()))
    assert count(root) == count(small_root)


def test_a_strict_load_refuses_two_rows_for_one_key(spark, small_root):
    wh = Warehouse(spark, tempfile.mkdtemp())
    pages = spark.read.parquet(f"{small_root}/api_pages.parquet")
    rows = landing_batch(pages, "driverstandings", provenance=True).dropDuplicates(
        ["season", "round", "DriverStandings_Driver_driverId"]
    )
    staged = stage_category(spark, small_root, "driverstandings", wh, rows, strict=True)
    before = staged.count()
    with pytest.raises(ValueError, match="several rows"):
        stage_category(spark, small_root, "driverstandings", wh, rows.union(rows), strict=True)
    assert wh.read("staging", "stg_driverstandings").count() == before
