"""Page envelope queries against independently written DuckDB SQL on the real tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_root, duck_rows

from paddock.plans import ingest as G
from paddock.plans import pages_sql as P

CASES = [
    (G.page_metadata_job, P.PAGE_METADATA_SQL),
    (G.drop_empty_pages_job, P.DROP_EMPTY_PAGES_SQL),
    (G.page_offsets_job, P.PAGE_OFFSETS_SQL),
    (G.envelope_unwrap_job, P.ENVELOPE_UNWRAP_SQL),
    (G.page_schema_drift_job, P.PAGE_SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_matches_expected_sql(spark, job, sql, scale):
    root = data_root(scale)
    actual = [tuple(r) for r in job(spark, root).collect()]
    assert_same_rows(actual, duck_rows(root, sql, ["api_pages"]))
