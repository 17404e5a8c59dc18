"""Physical plans: no Python on the executors, broadcast lookups, pruned scans and partitions."""

from __future__ import annotations

import tempfile

import pytest
from conftest import data_root

from paddock.operators.upsert import season_filter
from paddock.plans import analytics as A
from paddock.plans import intermediate as I
from paddock.plans import marts as M
from paddock.plans.staging import staged_frame
from paddock.sources.tables import SourceTables
from paddock.sources.warehouse import Warehouse

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        A.driver_race_lap_stats_job,
        A.race_fastest_laps_job,
        A.lap_time_quantiles_job,
        A.qualifying_gap_to_pole_job,
        I.int_pitstops_strategy_job,
        I.int_constructors_job,
        M.fact_performances_latest_job,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_query_plans(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_lookups_are_broadcast(spark):
    root = data_root("sf0.001")
    t = SourceTables(spark, root)
    df = M.fact_results(
        staged_frame(spark, root, "results"),
        staged_frame(spark, root, "sprint"),
        t.constructor_aliases,
        I.int_pitstops_strategy(staged_frame(spark, root, "pitstops")),
    )
    plan = _plan(df)
    assert "BroadcastExchange" in plan and "new_id" in plan


def test_scans_read_only_needed_columns(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df = A.lap_leaders_job(spark, data_root("sf0.001"))
    plan = _plan(df)
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "Laps_Timings_time" not in read_schema and "raceName" not in read_schema
    assert "Laps_Timings_position" in read_schema


def test_touched_seasons_prune_partitions(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    df = spark.createDataFrame([(2023, "a"), (2024, "b")], "season bigint, v string")
    wh.write(df, "staging", "t", partition_by=["season"])
    read = wh.read("staging", "t", schema=df.schema, order=df.columns).where(season_filter([2024]))
    plan = _plan(read)
    assert "PartitionFilters: [isnotnull(season" in plan and "2024" in plan
    assert [r.v for r in read.collect()] == ["b"]
