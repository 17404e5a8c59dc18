"""File sources and sinks on small files built here."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from paddock.sources.files import (
    discover_files,
    read_json_files,
    read_lookup_csv,
    read_prepared_tables,
    write_gzip_parquet,
)
from paddock.sources.warehouse import Warehouse


def test_discovery_names_tables_by_parent_folder(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    for table, name in (("results", "2024_results.json"), ("laps", "2024_laps.json"), ("laps", "notes.txt")):
        os.makedirs(os.path.join(root, table), exist_ok=True)
        with open(os.path.join(root, table, name), "w") as handle:
            handle.write("[]")
    got = sorted((r.table, os.path.basename(r.path)) for r in discover_files(spark, root, "*.json").collect())
    assert got == [("laps", "2024_laps.json"), ("results", "2024_results.json")]


def test_whole_file_json_array_gives_one_row_per_element(spark):
    root = tempfile.mkdtemp(prefix="json-")
    path = os.path.join(root, "pages.json")
    # Two made-up pages in one file, as an array.
    pages = [{"MRData": {"total": "2", "RaceTable": {"Races": [{"season": "2024"}]}}},
             {"MRData": {"total": "0", "RaceTable": {"Races": []}}}]
    with open(path, "w") as handle:
        handle.write(json.dumps(pages, indent=2))
    df = read_json_files(spark, path)
    assert df.count() == 2
    assert [r.total for r in df.select("MRData.total").collect()] == ["2", "0"]


def test_lookup_csv_and_gzip_parquet_round_trip(spark):
    root = tempfile.mkdtemp(prefix="seed-")
    csv = os.path.join(root, "status.csv")
    with open(csv, "w") as handle:
        handle.write("status,category\r\nFinished,Finished\r\n+1 Lap,Lapped\r\n")
    seeds = read_lookup_csv(spark, csv, "status string, category string")
    out = os.path.join(root, "out")
    write_gzip_parquet(seeds, out)
    assert any(f.endswith(".gz.parquet") for f in os.listdir(out))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [("+1 Lap", "Lapped"), ("Finished", "Finished")]


def test_prepared_tables_union_by_name_and_reject_conflicts(spark):
    root = tempfile.mkdtemp(prefix="prep-")
    qualifying = os.path.join(root, "qualifying")
    spark.createDataFrame([(1, "a")], "round bigint, q1 string").write.mode("append").parquet(qualifying)
    spark.createDataFrame([(2, "b", "c")], "round bigint, q1 string, q3 string").write.mode("append").parquet(
        qualifying
    )
    tables = read_prepared_tables(spark, os.path.join(root))
    rows = sorted(tuple(r) for r in tables["qualifying"].select("round", "q1", "q3").collect())
    assert rows == [(1, "a", None), (2, "b", "c")]
    results = os.path.join(root, "results")
    spark.createDataFrame([("R",)], "pos string").write.mode("append").parquet(results)
    spark.createDataFrame([(1,)], "pos bigint").write.mode("append").parquet(results)
    with pytest.raises(Exception):
        read_prepared_tables(spark, root)["results"].collect()


def test_publish_as_view_and_inline(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    df = spark.createDataFrame([(2024,)], "season bigint")
    assert wh.publish(df, "marts", "dim_seasons", kind="inline") is df
    wh.publish(df, "marts", "dim_seasons", kind="view")
    assert spark.table("marts_dim_seasons").count() == 1
    assert wh.publish(df, "marts", "dim_seasons", kind="table").count() == 1
