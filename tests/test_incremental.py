"""Incremental behaviour: season-scoped upserts, the page stream, and the fetcher with a fake API."""

from __future__ import annotations

import json
import os
import tempfile

from conftest import data_root
from pyspark.sql import functions as F

from paddock.operators.upsert import upsert_table
from paddock.plans.staging import staged_frame, staged_history
from paddock.sources.fetch import fetch_pages
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse
from paddock.streaming.pitstop_pages import PitstopPageStream


def _files_under(path):
    out = {}
    for base, _dirs, files in os.walk(path):
        for f in files:
            if f.endswith(".parquet"):
                full = os.path.join(base, f)
                out[full] = os.path.getmtime(full)
    return out


def test_upsert_rewrites_only_touched_seasons(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    history = spark.createDataFrame(
        [(2023, 1, "a", "old"), (2024, 1, "a", "old"), (2024, 2, "b", "old")],
        "season bigint, round bigint, driver_id string, v string",
    )
    batch = spark.createDataFrame([(2024, 1, "a", "new"), (2024, 3, "c", "new")], history.schema)
    keys = ["season", "round", "driver_id"]
    upsert_table(wh, "staging", "t", batch.limit(0), keys, bootstrap=history)
    path = wh.path("staging", "t")
    before = {p: m for p, m in _files_under(path).items() if "season=2023" in p}
    result = upsert_table(wh, "staging", "t", batch, keys, bootstrap=history)
    rows = sorted(tuple(r) for r in result.collect())
    assert rows == [(2023, 1, "a", "old"), (2024, 1, "a", "new"), (2024, 2, "b", "old"), (2024, 3, "c", "new")]
    after = {p: m for p, m in _files_under(path).items() if "season=2023" in p}
    assert before == after
    replay = sorted(tuple(r) for r in upsert_table(wh, "staging", "t", batch, keys, bootstrap=history).collect())
    assert replay == rows


def test_first_write_leaves_history_in_its_tasks(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    history = spark.range(0, 40, 1, 2).select(
        F.when(F.col("id") % 4 > 0, 2020 + F.col("id") % 4).alias("season"), "id", F.spark_partition_id().alias("task")
    )
    batch = spark.createDataFrame([(2023, 3, -1), (2023, 99, -1)], history.schema)
    table = upsert_table(wh, "staging", "t", batch, ["season", "id"], bootstrap=history)
    assert sorted(r.id for r in table.collect()) == [*range(40), 99]
    assert {r.id for r in table.where("task = -1").collect()} == {3, 99}
    files = spark.read.parquet(wh.path("staging", "t")).where("season IS NULL OR season < 2023")
    tasks = files.groupBy("_metadata.file_path").agg(F.count_distinct("task").alias("tasks")).collect()
    assert len(tasks) == 6 and all(r.tasks == 1 for r in tasks)


def test_page_stream_equals_batch_merge_across_splits_and_restarts(spark):
    root = data_root("sf0.001")
    pages = spark.read.parquet(f"{root}/api_pages.parquet")
    incoming = tempfile.mkdtemp(prefix="pages-")
    ordered = pages.orderBy("page_id").withColumn("part", (F.col("page_id") % 3))
    parts = [ordered.where(F.col("part") == i).drop("part") for i in range(3)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    history = staged_history(SourceTables(spark, root), "pitstops")
    stream = PitstopPageStream(spark, wh, history)

    parts[0].write.parquet(os.path.join(incoming, "batch0"))
    stream.run(os.path.join(incoming, "*"), max_files_per_trigger=1)
    for i in (1, 2):
        parts[i].write.parquet(os.path.join(incoming, f"batch{i}"))
    result = stream.run(os.path.join(incoming, "*"), max_files_per_trigger=1)
    expected = staged_frame(spark, root, "pitstops")
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    again = stream.run(os.path.join(incoming, "*"))
    assert again.count() == expected.count()


class FakeApi:
    """Serves one paged category like the racing API; made up for the test."""

    def __init__(self, total: int, server_limit: int):
        self.total = total
        self.limit = server_limit
        self.calls = []

    def get(self, url: str, timeout: float):
        if "broken" in url:
            return 503, None, "HTTP 503"
        limit, offset = self.limit, 0
        if "?" in url:
            query = dict(p.split("=") for p in url.split("?", 1)[1].split("&"))
            limit, offset = int(query["limit"]), int(query["offset"])
        stops = [
            {"driverId": f"d{i}", "lap": "10", "stop": "1", "time": "14:00:00", "duration": "22.100"}
            for i in range(offset, min(offset + limit, self.total))
        ]
        body = {
            "MRData": {
                "limit": str(limit),
                "offset": str(offset),
                "total": str(self.total),
                "RaceTable": {"Races": [{"season": "2024", "round": "1", "PitStops": stops}]},
            }
        }
        return 200, json.dumps(body), None


def test_fetch_reads_every_record_once_and_reports_failures(spark):
    from paddock.sources.pages import page_record_counts

    plan = spark.createDataFrame(
        [("pitstops", 2024, 1, "https://api.example/2024/1/pitstops"),
         ("pitstops", 2024, 2, "https://api.example/broken/2024/2/pitstops")],
        "category string, season bigint, round bigint, url string",
    )
    pages, failures = fetch_pages(plan, FakeApi(total=43, server_limit=30), pause=0.0)
    counts = page_record_counts(pages).agg(F.sum("records")).first()[0]
    assert counts == 43
    assert pages.where(F.col("http_status") == 200).count() == 2
    assert [r.http_status for r in failures.collect()] == [503]
