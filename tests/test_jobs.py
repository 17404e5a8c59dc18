"""Job behaviours: preparation rejects, landing replacement, archive appends, refresh blocking."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from conftest import data_root
from pyspark.sql import functions as F

from paddock.plans.landing import REJECTED_TABLE, load_landing_tables, prepare_pages, read_landing
from paddock.plans.refresh import Refresh, warehouse_refresh
from paddock.sources.archive import archive_pages, archive_summary
from paddock.sources.pages import usable_pages
from paddock.sources.warehouse import Warehouse


def _pages(spark):
    return spark.read.parquet(os.path.join(data_root("sf0.001"), "api_pages.parquet"))


def test_prepare_pages_reports_each_page_and_writes_rejects(spark):
    pages = _pages(spark)
    # A made-up failed fetch and a made-up body without a race or standings table, for the test.
    extra = spark.createDataFrame(
        [
            (1, "results", 2026, None, "u1", 0, 503, dt.datetime(2026, 12, 9), None),
            (2, "results", 2026, None, "u2", 0, 200, dt.datetime(2026, 12, 9), '{"MRData": {"total": "0"}}'),
        ],
        pages.schema,
    )
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    out = {r.page_id: r for r in prepare_pages(pages.unionByName(extra), wh).collect()}
    assert (out[1].rejected, out[1].reason, out[1].records) == (True, "status", None)
    assert (out[2].rejected, out[2].reason, out[2].records) == (True, "shape", None)
    usable = [r for r in out.values() if not r.rejected]
    assert usable and all(r.records is not None for r in usable)
    assert any(r.reason == "json" for r in out.values())
    rejected = wh.read("prepared", REJECTED_TABLE)
    assert {r.page_id for r in rejected.collect()} == {pid for pid, r in out.items() if r.rejected}


def test_landing_leaves_absent_categories_untouched(spark):
    pages = _pages(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = {r.category: r.rows for r in load_landing_tables(pages, wh).collect()}
    assert set(first) == {"results", "sprint", "qualifying", "pitstops", "laps", "driverstandings",
                          "constructorstandings"}
    only_results = pages.where(F.col("category") == "results")
    second = {r.category: r.rows for r in load_landing_tables(only_results, wh).collect()}
    assert set(second) == {"results"}
    assert read_landing(wh, "laps").count() == first["laps"]


def test_archive_stores_each_page_once_and_never_overwrites(spark):
    pages = _pages(spark)
    root = tempfile.mkdtemp(prefix="archive-")
    files = lambda: {
        os.path.join(b, f): os.path.getmtime(os.path.join(b, f)) for b, _d, fs in os.walk(root) for f in fs if f.startswith("part-")
    }
    summary = lambda: {(r.category, r.season): (r.pages, r.records) for r in archive_summary(spark, root).collect()}
    archive_pages(pages.where("page_id % 2 = 0"), root)
    half = files()
    archive_pages(pages, root)
    once, whole = files(), summary()
    assert half.items() < once.items()
    assert sum(n for n, _ in whole.values()) == usable_pages(pages).count()
    archive_pages(pages, root)
    assert files() == once and summary() == whole
    archive_pages(pages.withColumn("page_id", F.col("page_id") + 10**9), root)  # the same bodies, fetched again
    assert summary() == {k: (2 * p, 2 * n) for k, (p, n) in whole.items()}


def test_archive_ignores_what_a_stopped_load_left(spark):
    pages = _pages(spark).where("category = 'results'")
    root = tempfile.mkdtemp(prefix="archive-")
    archive_pages(pages, root, load="1")
    expected = archive_summary(spark, root).collect()
    os.remove(os.path.join(root, "index", "load=1", "_SUCCESS"))
    assert archive_summary(spark, root).count() == 0
    for _ in range(2):
        archive_pages(pages, root, load="1")
        assert archive_summary(spark, root).collect() == expected


def test_refresh_blocks_models_downstream_of_a_failed_check(spark):
    source = data_root("sf0.001")
    root = tempfile.mkdtemp(prefix="src-")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(source, name), os.path.join(root, name))
    calendar = spark.read.parquet(os.path.join(source, "race_calendar.parquet"))
    # A made-up calendar row without a date, so the calendar's date check fails.
    broken = calendar.unionByName(calendar.limit(1).withColumn("date", F.lit(None).cast("date")))
    os.remove(os.path.join(root, "race_calendar.parquet"))
    broken.write.parquet(os.path.join(root, "race_calendar.parquet"))
    report = {(r.relation, r.check_name, r.column_name): r for r in warehouse_refresh(spark, root).collect()}
    assert len(report) == 30
    assert report[("race_calendar", "not_null", "date")].failures == 1
    for key in (("int_circuits", "unique", "circuit_id"), ("dim_circuits", "unique", "circuit_id")):
        assert report[key].skipped and report[key].failures is None
    assert not report[("fact_results", "not_null", "season")].skipped
    assert report[("fact_results", "not_null", "season")].failures == 0
    # The models between staged tables and marts are views for this session; the blocked one isn't there.
    assert spark.table("intermediate_int_pitstops_strategy").count() > 0


def test_nulls_of_a_mart_are_counted_while_it_is_written(spark):
    columns = "season long, round long, driver_id string, constructor_id string"
    facts = {
        "filled": [(2020, 1, "a", "t"), (2020, 2, "b", "t"), (2021, 1, "a", "u")],
        "empty": [],
        "missing": [(2020, 1, None, "t"), (2020, 2, None, "t"), (2021, 1, "a", None)],
    }
    counts = {}
    for name, rows in facts.items():
        run = Refresh(spark, data_root("sf0.001"), Warehouse(spark, tempfile.mkdtemp(prefix="marts-")))
        table = run.write_mart(spark.createDataFrame(rows, columns), "fact_results", ["season"], ["round"])
        assert ("fact_results" in run.filled) == (name != "missing")
        run.check("fact_results", table)
        counts[name] = {r.column_name: r.failures for r in run.results}
        assert ("fact_results" in run.failed) == (name == "missing")
    none = dict.fromkeys(("season", "round", "driver_id", "constructor_id"), 0)
    assert counts == {"filled": none, "empty": none, "missing": none | {"driver_id": 2, "constructor_id": 1}}
