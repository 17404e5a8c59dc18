"""The daily load gives the same tables however its pages are split, ordered, repeated or interrupted."""

from __future__ import annotations

import tempfile

import pytest
from conftest import assert_same_rows, data_root
from pyspark.sql import functions as F

from paddock.plans.staging import STAGED_NAMES, staged_frame
from paddock.sources.pages import PAGE_ID
from paddock.sources.warehouse import Warehouse
from paddock.streaming import daily_load
from paddock.streaming.daily_load import DailyLoad, daily_warehouse_load


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_any_split_order_and_stop_gives_the_staged_tables(spark, monkeypatch):
    root = data_root("sf0.001")
    pages = spark.read.parquet(f"{root}/api_pages.parquet")
    incoming = tempfile.mkdtemp(prefix="pages-")
    load = DailyLoad(spark, root, Warehouse(spark, tempfile.mkdtemp(prefix="wh-")))

    # The latest pages first; the second run stops between two staged tables.
    pages.where("page_id % 3 = 0").orderBy(F.desc("fetched_at")).coalesce(1).write.parquet(f"{incoming}/a")
    assert load.run(f"{incoming}/*")
    pages.where("page_id % 3 != 0").coalesce(1).write.parquet(f"{incoming}/b")
    staged = []

    def stops(category, landing):
        if len(staged) == 2:
            raise RuntimeError("made-up stop")
        staged.append(category)
        DailyLoad._stage(load, category, landing)

    monkeypatch.setattr(load, "_stage", stops)
    with pytest.raises(Exception, match="made-up stop"):
        load.run(f"{incoming}/*")
    monkeypatch.undo()
    assert load.run(f"{incoming}/*")
    for category in STAGED_NAMES:
        assert rows_of(load.staged(category)) == rows_of(staged_frame(spark, root, category)), category

    # The same pages in another file, and a run without any file, change nothing.
    before = rows_of(load.summary())
    pages.coalesce(1).write.parquet(f"{incoming}/c")
    assert not load.run(f"{incoming}/*") and not load.run(f"{incoming}/*")
    assert rows_of(load.summary()) == before
    assert load.wh.read("marts", "fact_results").count() > 0
    assert {r.reason for r in spark.read.parquet(load.wh.path("raw", daily_load.REJECTED)).collect()} <= {"status", "json", "shape"}


def test_summary_counts_the_staged_tables(spark):
    root = data_root("odd")
    expected = []
    for category, name in STAGED_NAMES.items():
        entity = "constructor_id" if category == "constructorstandings" else "driver_id"
        groups: dict = {}
        for r in staged_frame(spark, root, category).select("season", "round", entity).collect():
            groups.setdefault((r[0], r[1]), []).append(r[2])
        expected += [(name, *key, len(ids), len(set(ids) - {None})) for key, ids in groups.items()]
    found = daily_warehouse_load(spark, root)
    assert_same_rows(found.drop("fetched_rows").collect(), expected)
    assert 0 < found.agg(F.sum("fetched_rows")).first()[0] < found.agg(F.sum("rows")).first()[0]
    assert PAGE_ID not in found.columns
