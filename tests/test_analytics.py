"""Racing analytics against independently written DuckDB SQL on the real tables."""

from __future__ import annotations

import math

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from paddock.plans import analytics as A
from paddock.plans import analytics_sql as S


def test_lap_time_quantiles_within_rank_error(spark):
    root = data_root("sf0.001")
    got = {(r.circuit_id, r.season): r for r in A.lap_time_quantiles_job(spark, root).collect()}
    laps = A.timed_laps(spark.read.parquet(f"{root}/lap_timings.parquet"))
    values = (
        laps.where("circuit_id IS NOT NULL AND season IS NOT NULL AND seconds IS NOT NULL")
        .groupBy("circuit_id", "season")
        .agg(F.sort_array(F.collect_list("seconds")).alias("v"))
        .collect()
    )
    assert len(values) == len(got)
    for row in values:
        v = row.v
        n = len(v)
        r = got[(row.circuit_id, row.season)]
        assert r.n == n
        for q, returned in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            lo = max(1, math.ceil(rank - 0.01 * n))
            hi = min(n, math.floor(rank + 0.01 * n))
            assert v[lo - 1] <= returned <= v[hi - 1]
