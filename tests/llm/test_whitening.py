"""Whitened vectors against covariances computed pair by pair in exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.rows import read_table
from paddock.llm.whitening import covariance, square_sums, whiten, whitened_vectors


def exact_covariance(rows):
    n, dims = len(rows), range(len(rows[0]))
    means = [Fraction(sum(r[i] for r in rows), n) for i in dims]
    return np.array([[float(sum((r[i] - means[i]) * (r[j] - means[j]) for r in rows) / n) for j in dims] for i in dims])


def test_differences_of_variances_are_exact_for_any_size():
    rng = np.random.default_rng(3)
    for most in (50, 2**40):
        values = rng.integers(-most, most, (4, 30))
        sums = square_sums(values)
        got = covariance({(i, j): int(sums[i, j]) for i in range(4) for j in range(i, 4)}, [int(v.sum()) for v in values], 30)
        assert np.allclose(got, exact_covariance([[int(x) for x in r] for r in values.T]), rtol=1e-15, atol=0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_vectors(spark, small_root, scale):
    root = small_root.replace("sf0.001", scale)
    stored = [(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()]
    usable = [(i, v) for i, v in stored if v and all(x is not None and math.isfinite(x) for x in v)]
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in usable])
    n, total = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(exact_covariance(x.tolist()))
    found = whitened_vectors(spark, root).collect()
    assert len(found) == 8 * n
    assert sorted((r.vec_id, r.deviation) for r in found if r.component == 1) == sorted(
        (i, int(d)) for (i, _), d in zip(usable, ((n * x - total) ** 2).sum(axis=1))
    )
    for k in range(1, 9):
        mine = [r for r in found if r.component == k]
        expected = (x - total / n) @ directions[:, -k] / math.sqrt(values[-k])
        want = sorted(zip([i for i, _ in usable], np.abs(expected)))
        got = sorted((r.vec_id, abs(r.whitened)) for r in mine)
        assert [i for i, _ in got] == [i for i, _ in want]
        assert np.allclose([w for _, w in got], [w for _, w in want], atol=1e-7)
        assert {r.n for r in mine} == {n} and math.isclose(mine[0].explained, values[-k] / values.sum(), rel_tol=1e-9)
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9


def test_odd_rows(spark):
    schema = "vec_id long, vector array<long>, component string, n string, dims int"
    made = lambda rows: spark.createDataFrame([(*r, "x", "y", 1) for r in rows], schema)
    rows = [(1, [1, 5]), (1, [1, 5]), (None, [3, 5]), (2, None), (3, []), (4, [1, 2, 3])]
    found = whiten(made(rows)).orderBy(F.col("vec_id").desc_nulls_last(), "component").collect()
    assert [(r.vec_id, r.component, r.n) for r in found] == [(1, 1, 3), (1, 1, 3), (1, 2, 3), (1, 2, 3), (None, 1, 3), (None, 2, 3)]
    assert math.isclose(abs(found[0].whitened), math.sqrt(0.5)) and found[2].whitened is None and found[0].deviation == 4
    same = whiten(made([(1, [7, 7]), (2, [7, 7])])).collect()
    assert len(same) == 4 and all(r.whitened is None and r.deviation == 0 for r in same)
    assert whiten(made([])).count() == 0


def test_deviations_beyond_64_bits(spark):
    rows = spark.createDataFrame([(1, [2**40]), (2, [-(2**40)])], "vec_id long, vector array<long>")
    assert {int(r.deviation) for r in whiten(rows).collect()} == {2**82}
