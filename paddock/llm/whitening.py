"""Whitening of vectors, from exact variances of their dimensions and of sums of two dimensions."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.exact_search import whole_numbers
from paddock.llm.rows import freeze, read_table

COMPONENTS = 8
#: Components are scaled by this and cut down to whole numbers, so sums over any number of rows are exact.
SCALE = 1024
#: Added to every whole number; it moves the mean and leaves the variances alone.
OFFSET = 100_000
#: Directions with less than this share of the variance count as having none.
NO_VARIANCE = 1e-12
WHOLE = pa.decimal128(38, 0)


def _matrix(vectors: pa.Array, centre: np.ndarray) -> np.ndarray:
    """Vectors of whole numbers as columns, less their ``centre``."""
    return np.ascontiguousarray(vectors.flatten().to_numpy().reshape(-1, len(centre)).T) - centre[:, None]


def _roomy(values: np.ndarray, most: int) -> np.ndarray:
    """``values`` as Python integers if results up to ``most`` would not fit in 64 bits."""
    return values if most < 2**63 else values.astype(object)


def square_sums(values: np.ndarray) -> np.ndarray:
    """For every two rows of ``values`` the sum of squares of their sum; on the diagonal that of each row alone."""
    values = _roomy(values, (2 * int(np.abs(values).max(initial=0))) ** 2 * max(values.shape[1], 1))
    sums = np.zeros((len(values), len(values)), object)
    for i, row in enumerate(values):
        sums[i, i] = (row * row).sum()
        for j in range(i + 1, len(values)):
            both = row + values[j]
            sums[i, j] = both @ both
    return sums


def covariance(squares: dict[tuple[int, int], int], sums: list[int], n: int) -> np.ndarray:
    """The covariance matrix, divisor ``n``, from sums of squares around whole numbers near the means.

    ``sums`` holds what each dimension's centred values add up to, so that the
    small distance to the true mean comes off exactly. The variance of a sum
    of two dimensions less the variance of each is twice their covariance.
    """
    size = range(len(sums))
    spread = {(i, j): n * squares[i, j] - (sums[i] + (sums[j] if i != j else 0)) ** 2 for i in size for j in size if i <= j}
    matrix = np.zeros((len(sums), len(sums)))
    for i, j in spread:
        twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = twice / (2 * n * n)
    return matrix


def _covariance_of(rows: DataFrame, n: int, means: np.ndarray, rest: list[int]) -> np.ndarray:
    """The covariance matrix of all ``rows.vector``; every task adds up squares, and only their sums are merged."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((square_sums(_matrix(batch.column(0), means)) for batch in batches), np.zeros((len(means), len(means)), object))
        i, j = np.triu_indices(len(means))
        found = pa.array([Decimal(int(x)) for x in total[i, j]], WHOLE)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), found], ["i", "j", "squares"])

    sums = rows.select("vector").mapInArrow(add_up, "i int, j int, squares decimal(38,0)").groupBy("i", "j").agg(F.sum("squares"))
    return covariance({(i, j): int(total) for i, j, total in sums.collect()}, rest, n)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the main directions of all vectors, each with variance 1.

    ``vectors`` needs ``vec_id`` and ``vector``, an array of whole numbers;
    other columns are ignored. Returns per row and component (from 1, by
    falling variance) ``vec_id``, ``component``, ``n`` (rows in the fit),
    ``deviation`` (the row's squared distance from the mean, times n squared,
    exact), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error``: how far the covariance of all results is from the
    identity matrix at most.

    Null vectors take no part, nor do those of another than the most common
    length. Repeated rows count and are returned one by one. Directions without
    variance, as in a table of equal vectors, have null coordinates. An empty
    table gives an empty result.
    """
    usable = vectors.where(F.size("vector") > 0).select("vec_id", "vector", F.size("vector").alias("dims"))
    lengths = usable.groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, n = lengths or (0, 0)
    rows = usable.where(F.col("dims") == dims).select("vec_id", "vector")
    totals = dict(rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())
    means = np.array([round(totals[i] / n) for i in range(dims)], np.int64)
    rest = [totals[i] - n * int(m) for i, m in enumerate(means)]

    matrix = _covariance_of(rows, n, means, rest) if n else np.zeros((0, 0))
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    whole = float(np.trace(matrix))
    varied = values > whole * NO_VARIANCE
    directions = directions[:, varied] / np.sqrt(values[varied])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _matrix(batch.column(1), means)
            most = n * (int(np.abs(near).max(initial=0)) + 1)
            away = _roomy(near, most * most * dims) * n - np.array(rest)[:, None]
            squares = pa.array((away * away).sum(axis=0)).cast(WHOLE) if away.dtype != object else pa.array(
                [Decimal(x) for x in (away * away).sum(axis=0)], WHOLE
            )
            found = np.full((len(values), batch.num_rows), np.nan)
            found[varied] = directions.T @ (away / n).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), squares, pa.array(list(found.T), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"]
            )

    found = freeze(rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>"))
    kept = [i for i in range(len(values)) if varied[i]]
    entries = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - int(i == j)) for i in kept for j in kept if i <= j]
    error = found.agg(F.array_max(F.array(*entries))).first()[0] if entries else None
    explained = F.array(*[F.lit(float(v) / whole if whole else None).cast("double") for v in values])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
        F.get(explained, "place").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All vectors of ``root`` whitened.

    ``deviation`` is null where it passes a 64-bit integer, as it can in tables of millions of rows.
    """
    whole = F.transform(whole_numbers(F.col("embedding"), SCALE), lambda x: x + OFFSET)
    vectors = read_table(spark, root, "embeddings").select("vec_id", whole.alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
