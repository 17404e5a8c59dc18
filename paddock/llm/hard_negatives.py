"""Hard negatives for training embeddings: near vectors of other labels, by exact scores."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paddock.llm.exact_search import whole_numbers
from paddock.llm.ranking import NONE, Scored, best_matches, row_blocks, vector_matrix
from paddock.llm.rows import freeze

#: Components are scaled by this and cut down to whole numbers.
SCALE = 256
#: Positives of an anchor, and negatives for each of them.
POSITIVES, NEGATIVES = 5, 10
#: A negative scores from the first to the second percentage of its positive's score.
LOWEST, HIGHEST = 30, 90
#: So many anchors are sent to all tasks at once, and so many of them are scored together.
ANCHOR_BLOCK, ANCHOR_SLICE = 16_384, 256
#: float32 holds all whole numbers up to twice this, and their remainders come out right up to it.
EXACT = 2**23


class ResidueProduct:
    """Exact inner products of whole vectors by float32 matrix products of their remainders.

    For each of several primes the components are replaced by their remainders,
    so small that no sum of products passes :data:`EXACT`. Chinese remaindering
    puts the exact signed result together from its remainders.
    """

    def __init__(self, dims: int, most: int) -> None:
        """For vectors of ``dims`` components whose inner products are at most ``most`` either way."""
        largest = 2 * isqrt((EXACT - 1) // max(dims, 1)) + 1
        self.primes: list[int] = []
        for p in range(largest, 2, -1):
            if prod(self.primes) > 2 * most:
                break
            if all(p % q for q in range(2, isqrt(p) + 1)):
                self.primes.append(p)
        if prod(self.primes) <= 2 * most or most >= 2**63:
            raise ValueError("the components are too large for exact 64-bit scores")

    def residues(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The remainders of ``vectors`` next to 0, one float32 matrix per prime."""
        return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    def scores(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """All inner products of two lists of vectors, given by their :meth:`residues`."""
        total, weight = np.zeros((len(left[0]), len(right[0])), np.int64), 1
        for p, a, b in zip(self.primes, left, right):
            found = a @ b.T
            found -= np.rint(found / np.float32(p)) * np.float32(p)
            # What this prime still lacks, as a digit next to 0 of the place that earlier primes leave open.
            digit = (found.astype(np.int64) - total % p) * pow(weight, -1, p) % p
            digit[digit > p // 2] -= p
            total += digit * np.int64((weight + 2**63) % 2**64 - 2**63)
            weight *= p
        return total


def _mine_block(rows: DataFrame, anchors: list[Row], product: ResidueProduct, low: int, high: int, positives: int, negatives: int) -> DataFrame:
    """The hard negatives of some anchors among all ``rows``."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(
        (np.array([a.vector for a in anchors], np.int64), np.array([a.label for a in anchors]), np.array([a.row for a in anchors]))
    )

    def same_label(batch: pa.RecordBatch, best: np.ndarray) -> Iterator[Scored]:
        vectors, labels, own = shared.value
        others, rows, found = batch["label"].to_numpy(), batch["row"].to_numpy(), vector_matrix(batch)
        for label in np.intersect1d(labels, others):
            here, mine = np.flatnonzero(others == label), np.flatnonzero(labels == label)
            right = product.residues(found[here])
            for at in range(0, len(mine), ANCHOR_SLICE):
                some = mine[at : at + ANCHOR_SLICE]
                scores = product.scores(product.residues(vectors[some]), right)
                scores[own[some, None] == rows[here]] = NONE
                yield some, scores, here

    close = sorted(best_matches(rows, len(anchors), positives, same_label).collect(), key=lambda p: p.search)
    limits = [(p.search, -(-low * p.score // 100), high * p.score // 100) for p in close]
    chosen = spark.sparkContext.broadcast(np.array(limits, np.int64).reshape(-1, 3))

    def other_labels(batch: pa.RecordBatch, best: np.ndarray) -> Iterator[Scored]:
        (vectors, labels, _), limits = shared.value, chosen.value
        others, right = batch["label"].to_numpy(), product.residues(vector_matrix(batch))
        for at in range(0, len(vectors), ANCHOR_SLICE):
            scores = product.scores(product.residues(vectors[at : at + ANCHOR_SLICE]), right)
            scores[labels[at : at + ANCHOR_SLICE, None] == others] = NONE
            first, last = np.searchsorted(limits[:, 0], [at, at + ANCHOR_SLICE])
            for begin in range(first, last, ANCHOR_SLICE):
                some = np.arange(begin, min(begin + ANCHOR_SLICE, last))
                mine = scores[limits[some, 0] - at]
                mine[(mine < limits[some, 1, None]) | (mine > limits[some, 2, None])] = NONE
                yield some, mine, np.arange(len(others))

    pairs = [(i, anchors[p.search].vec_id, p.vec_id, p.score) for i, p in enumerate(close)]
    schema = "search long, anchor_id long, positive_id long, positive_score long"
    found = best_matches(rows, len(close), negatives, other_labels)
    return found.join(F.broadcast(spark.createDataFrame(pairs, schema)), "search").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low: int = LOWEST,
    high: int = HIGHEST,
) -> DataFrame:
    """For each anchor and each of its nearest vectors of the same label, the nearest fitting vectors of other labels.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Scores are inner products of the components times :data:`SCALE`,
    cut down to whole numbers; ties go to smaller ids. A fitting negative
    scores ``low`` to ``high`` percent of the positive's score, so that it is
    hard but unlikely to be another positive. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label or vector, an empty one, or null or non-finite
    components take no part. Vectors of different lengths are never compared.
    Repeated rows are rows of their own, as anchors, positives and negatives.
    Anchors without positives, and an empty table, give no rows.

    Anchors go to all tasks in blocks of fixed size, so vectors are never
    shuffled: only the best that each task found for an anchor travel on.
    """
    vector, label = whole_numbers(F.col("embedding"), SCALE), F.col("label").cast("long")
    whole = vectors.select("vec_id", label.alias("label"), vector.alias("vector"), is_anchor.alias("is_anchor"))
    rows = freeze(whole.dropna(subset=["vec_id", "label", "vector"]).withColumn("row", F.monotonically_increasing_id()))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    found = []
    for dims, most in rows.groupBy(F.size("vector")).agg(F.max(square)).collect():
        product = ResidueProduct(dims, int(most * (1 + 1e-9)) + 1)
        alike = rows.where(F.size("vector") == dims).select("vec_id", "label", "row", "vector")
        for block in row_blocks(rows.where(F.col("is_anchor") & (F.size("vector") == dims)), ANCHOR_BLOCK):
            found.append(freeze(_mine_block(alike, block, product, low, high, positives, negatives)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = vectors.sparkSession.createDataFrame([], schema)
    for part in found:
        result = result.union(part)
    return result
