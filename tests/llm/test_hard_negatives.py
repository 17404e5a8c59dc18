"""Hard negatives against a full sort of all scores, and exact products from remainders."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import hard_negatives
from paddock.llm.hard_negatives import ResidueProduct, mine_hard_negatives
from paddock.llm.rows import read_table


def full_sort(rows, step, positives=5, negatives=10, low=30, high=90):
    """``rows`` are (vec_id, label, embedding)."""
    usable = [
        (i, label, [math.floor(256 * x) for x in v], n)
        for n, (i, label, v) in enumerate(rows)
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, label, q, n in usable:
        if i % step:
            continue
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j, m, other) for j, other, v, m in usable if m != n and len(v) == len(q))
        for score, j, _, _ in [s for s in scores if s[3] == label][:positives]:
            fit = [s for s in scores if s[3] != label and low * -score <= 100 * -s[0] <= high * -score]
            found += [(i, j, rank, s[1], -score, -s[0]) for rank, s in enumerate(fit[:negatives], 1)]
    return sorted(found)


def test_products_from_remainders_are_exact():
    rng = np.random.default_rng(5)
    for dims, most in ((64, 256), (3, 2**29), (2000, 1000), (1, 1)):
        a, b = rng.integers(-most, most + 1, (20, dims)), rng.integers(-most, most + 1, (30, dims))
        product = ResidueProduct(dims, dims * most * most)
        assert (product.scores(product.residues(a), product.residues(b)) == a @ b.T).all()
    with pytest.raises(ValueError):
        ResidueProduct(64, 2**63)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_vectors(spark, small_root, scale, monkeypatch):
    vectors = read_table(spark, small_root.replace("sf0.001", scale), "embeddings")
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    assert sorted(map(tuple, mine_hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect())) == full_sort(rows, 20)


def test_odd_rows(spark):
    copies = [(i, i % 3, [1.0, 1.0]) for i in range(100, 150)]
    rows = [(0, 1, [1.0, 2.0]), (0, 1, [1.0, 2.0]), (1, 1, None), (2, 1, []), (3, 1, [1.0, None]), (4, None, [1.0, 1.0])]
    rows += [(5, 2, [float("inf"), 1.0]), (None, 2, [1.0, 1.0]), (6, 2, [float("nan"), 1.0]), (7, 2, [3.0]), (20, 3, [2.0]), *copies]
    schema = "vec_id long, label int, embedding array<double>, search string, row string, score string, rank int"
    vectors = spark.createDataFrame([(*r, "", "", "", 0) for r in rows], schema)
    is_anchor = F.col("vec_id") % 20 == 0
    expected = full_sort(rows, 20)
    assert expected and sorted(map(tuple, mine_hard_negatives(vectors, is_anchor).collect())) == expected
    assert mine_hard_negatives(vectors.limit(0), is_anchor).count() == 0
