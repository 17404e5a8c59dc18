"""Page-fed warehouse queries against independently written DuckDB SQL, on the real tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_root, duck_rows

from paddock.plans import landing as L
from paddock.plans import marts as M
from paddock.plans import staging as S
from paddock.plans import warehouse_sql as W
from paddock.schemas import TABLE_SPECS

CASES = [
    *[(f"flatten_{c}", L._flatten_job(c), W.FLATTEN_SQL[c]) for c in TABLE_SPECS],
    *[(f"landing_{c}", lambda spark, root, c=c: L.landing_batch(S.SourceTables(spark, root).api_pages, c),
       W.LANDING_SQL[c]) for c in TABLE_SPECS],
    *[(f"staged_{c}", lambda spark, root, c=c: S.staged_frame(spark, root, c), W.STAGED_SQL[c]) for c in TABLE_SPECS],
    ("dim_race_status", M.dim_race_status_job, W.DIM_RACE_STATUS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, name, job, sql, scale):
    root = data_root(scale)
    actual = [tuple(r) for r in job(spark, root).collect()]
    assert_same_rows(actual, duck_rows(root, sql))
