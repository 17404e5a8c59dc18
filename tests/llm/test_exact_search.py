"""Nearest vectors against a full sort of all scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm.exact_search import read_lists, top_neighbours, vector_neighbours
from paddock.llm.ranking import NONE
from paddock.llm.rows import read_table

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def full_sort(rows, k=20, step=20):
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for n, (i, q) in enumerate(usable):
        if i % step == 0:
            others = [(-sum(a * b for a, b in zip(q, v)), j) for m, (j, v) in enumerate(usable) if m != n and len(v) == len(q)]
            found += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_vectors(spark, small_root, scale):
    root = small_root.replace("sf0.001", scale)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()]
    assert sorted(map(tuple, vector_neighbours(spark, root).collect())) == full_sort(rows)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (20, [-1.0, 0.5]), (1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0])]
    rows += [(5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (40, [1.0]), (41, [-1.0]), *((i, [1.0, 1.0]) for i in range(100, 130))]
    vectors = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    is_query = F.col("vec_id") % 20 == 0
    assert sorted(map(tuple, top_neighbours(vectors, is_query).collect())) == full_sort(rows)
    assert top_neighbours(vectors.limit(0), is_query).count() == 0


def test_a_part_of_the_result(spark, small_root):
    found = vector_neighbours(spark, small_root)
    assert found.count() == len(found.select("vec_id").collect()) > 0


@pytest.mark.parametrize("most", [200, 200_000, 2**29])
def test_large_components_keep_exact_scores_and_ties(spark, most):
    rng = np.random.default_rng(9)
    rows = [(i, (rng.integers(most // 2, most, 8) / 64).tolist()) for i in range(300)]
    rows += [(1_000 - i, v) for i, v in rows[:150]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_neighbours(vectors, F.col("vec_id") % 20 == 0).collect())) == full_sort(rows)


def test_reading_stops_early_without_losing_a_result():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_normal((3_000, 3)) * 50).astype(np.int64)
    queries, read = vectors[:40], 0
    best, found = np.full((3, 40, 5), NONE), [[] for _ in queries]
    for active, scores, new in read_lists(queries, vectors, best):
        read += scores.size
        for i, row in zip(active, scores):
            found[i] = sorted([*found[i], *zip(-row, new)])[:5]
            best[0, i] = [-s for s, _ in found[i]]
    assert read < 0.8 * len(queries) * len(vectors)
    for q, mine in zip(queries, found):
        assert mine == sorted(zip(-(vectors @ q), range(len(vectors))))[:5]
