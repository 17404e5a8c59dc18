"""Searches whose queries go to all tasks, so that only the best that each task finds travel on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Stands for no score.
NONE = np.iinfo(np.int64).min

#: Numbers of searches, their scores as one row each, and which rows of the batch the columns stand for.
Scored = tuple[np.ndarray, np.ndarray, np.ndarray]


def row_blocks(df: DataFrame, size: int) -> Iterator[list[Row]]:
    """The rows of ``df`` in lists of ``size``, one list at a time."""
    rows = df.toLocalIterator()
    while block := list(islice(rows, size)):
        yield block


def best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest entries of every row; equal ones go to earlier columns.

    Entries equal to :data:`NONE` are never among them.
    """
    taken = scores > NONE
    if scores.shape[1] > k:
        last = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k, None]
        taken &= scores >= last
        crowded = np.flatnonzero(taken.sum(axis=1) > k)
        ties = scores[crowded] == last[crowded]
        room = k - (scores[crowded] > last[crowded]).sum(axis=1, keepdims=True)
        taken[crowded] &= ~ties | (np.cumsum(ties, axis=1) <= room)
    return np.nonzero(taken)


def best_matches(
    candidates: DataFrame, searches: int, k: int, scored: Callable[[pa.RecordBatch, np.ndarray], Iterator[Scored]]
) -> DataFrame:
    """The ``k`` best candidates for each of ``searches`` searches: ``search``, ``score``, ``vec_id``, ``row``, ``rank``.

    ``candidates`` has ``vec_id`` and ``row``, by which ties are settled.
    ``scored`` scores a batch of them, and is also given what the task has
    found so far: score, vec_id and row of every search's best, the best first.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((3, searches, k), NONE)
        for batch in batches:
            batch = batch.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            ids, rows = batch["vec_id"].to_numpy(), batch["row"].to_numpy()
            for numbers, scores, places in scored(batch, best):
                found, column = best_places(scores, k)
                fresh = np.full((3, len(numbers), k), NONE)
                slot = np.arange(len(found)) - np.searchsorted(found, found)
                fresh[:, found, slot] = scores[found, column], ids[places[column]], rows[places[column]]
                both = np.concatenate([best[:, numbers], fresh], axis=2)
                order = np.lexsort((both[2], both[1], ~both[0]), axis=-1)[None, :, :k]
                best[:, numbers] = np.take_along_axis(both, order, axis=2)
        number, slot = np.nonzero(best[0] > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), *(pa.array(column[number, slot]) for column in best)], ["search", "score", "vec_id", "row"]
        )

    found = candidates.mapInArrow(search, "search long, score long, vec_id long, row long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def vector_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The column ``vector`` of a batch, whose vectors have one length, as a matrix."""
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)
