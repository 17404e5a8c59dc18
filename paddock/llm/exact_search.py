"""Exact top-k search by inner product with the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paddock.llm.ranking import NONE, Scored, best_matches, row_blocks, vector_matrix
from paddock.llm.rows import freeze, read_table

NEIGHBOURS = 20
#: Components are scaled by this and cut down to whole numbers, so scores are exact.
SCALE = 64
#: Every vector whose id is divisible by this is a query.
QUERY_STEP = 20
#: So many queries are sent to all tasks at once, and so many of them are scored together.
QUERY_BLOCK, QUERY_SLICE = 16_384, 512
#: Entries read from each sorted list in the first round; the depth doubles from round to round.
FIRST_DEPTH = 64


def read_lists(queries: np.ndarray, vectors: np.ndarray, best: np.ndarray) -> Iterator[Scored]:
    """Scores of all vectors that can be among the best of any query, round by round.

    Each dimension has its vectors in a list sorted by value, read from the top
    for queries with a positive component and from the bottom for the others.
    All vectors met in any list get their full score. What is still unread in
    list d is no better than its next value v_d, so no unread vector scores
    above the sum of q_d * v_d; once that is below the last of a query's
    ``best`` scores, which earlier vectors count for as well, the query is
    done. Queries share their reading: each then sees at least the vectors
    that it would have met alone.
    """
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    if most >= 2**63:
        raise ValueError("the components are too large for exact 64-bit scores")
    kind = np.float64 if most < 2**53 else np.int64  # both are exact, and the first is faster
    count, vectors, queries = len(vectors), vectors.astype(kind), queries.astype(kind)
    order = np.argsort(vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    for at in range(0, len(queries), QUERY_SLICE):
        active, depth, seen = np.arange(at, min(at + QUERY_SLICE, len(queries))), 0, np.zeros(count, bool)
        while depth < count and len(active):
            reach = min(count, max(FIRST_DEPTH, 2 * depth))
            met = np.zeros(count, bool)
            met[order[depth:reach]] = met[order[count - reach : count - depth]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new], depth = True, reach
            yield active, (queries[active] @ vectors[new].T).astype(np.int64), new
            if depth < count:
                ahead = queries[active]
                bound = np.maximum(ahead * ranked[depth], ahead * ranked[count - 1 - depth]).sum(axis=1)
                active = active[bound >= best[0, active, -1]]


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """The components times ``scale``, cut down to whole numbers; null if the vector can't be compared."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(finite & (F.size(vector) > 0), whole)


def _search_block(rows: DataFrame, asked: list[Row], k: int) -> DataFrame:
    """The neighbours of some queries among all ``rows``."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((np.array([q.vector for q in asked], np.int64), np.array([q.row for q in asked])))

    def scored(batch: pa.RecordBatch, best: np.ndarray) -> Iterator[Scored]:
        (queries, own), rows = shared.value, batch["row"].to_numpy()
        for active, scores, new in read_lists(queries, vector_matrix(batch), best):
            scores[own[active, None] == rows[new]] = NONE
            yield active, scores, new

    ids = spark.createDataFrame([(i, q.vec_id) for i, q in enumerate(asked)], "search long, query_id long")
    found = best_matches(rows, len(asked), k, scored).join(F.broadcast(ids), "search")
    return found.select("query_id", "rank", "vec_id", "score")


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's ``k`` highest scores among all other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Ties go to the smaller id. Vectors that are null, empty, or hold a null or
    non-finite component take no part, nor do those with a null id. Vectors of
    different lengths are never compared. Repeated rows are rows of their own,
    as queries and as candidates. An empty table gives an empty result.

    Queries go to all tasks in blocks of fixed size, so vectors are never
    shuffled, and a task's best scores so far shorten its further reading.
    """
    usable = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"), is_query.alias("is_query"))
    rows = freeze(usable.dropna(subset=["vec_id", "vector"]).withColumn("row", F.monotonically_increasing_id()))
    result = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for (dims,) in rows.select(F.size("vector")).distinct().collect():
        alike = rows.where(F.size("vector") == dims)
        for block in row_blocks(alike.where("is_query"), QUERY_BLOCK):
            result = result.union(freeze(_search_block(alike.drop("is_query"), block, k)))
    return result


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The neighbours of every twentieth vector of ``root`` among all its vectors."""
    return top_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
