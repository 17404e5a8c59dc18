"""Helpers shared by the text operators: tables, words, row ids and frozen results."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import checkpoint_dir, path_join

#: The ASCII white space that separates words.
SEPARATORS = r"[\x20\x09-\x0D]+"
#: Row ids up to this number, 16 MB, are broadcast.
BROADCAST_ROWS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
#: Row ids leave room for so many rows in each file.
FILE_ROWS = 1 << 40


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``root``."""
    return spark.read.parquet(path_join(root, f"{name}.parquet"))


def word_array(text: Column) -> Column:
    """The words of a text in order; none for an empty or null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps then see one fixed set of rows, whatever executors are lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _by_number(path: str) -> list[str | int]:
    """Sorts paths by the numbers in them: part-9 before part-10."""
    return [int(part) if i % 2 else part for i, part in enumerate(re.split("([0-9]+)", path))]


def with_row_id(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique number per row, and that column's name.

    The number follows from the row's file, in order of path, and its index in
    that file. So two scans of the same table agree, however each splits the
    files, and repeated or null document ids stay apart. ``docs`` must be a
    table scan with row-wise steps only. Rows that don't come from Parquet
    files are numbered by partition.
    """
    name = "row_id"
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    path, number = f"{name}_path", f"{name}_file"

    def plain(path: Column) -> Column:  # file:/a and file:///a are the same
        return F.regexp_replace(path, "^([^:/]+):/+", "$1:/")

    try:
        place = docs.metadataColumn("_metadata")
        placed = docs.withColumns({name: place["row_index"], path: plain(place["file_path"])})
    except AnalysisException:
        return docs.withColumn(name, F.monotonically_increasing_id()), name
    paths = F.split(F.lit("\n".join(sorted(docs.inputFiles(), key=_by_number))), "\n")
    files = docs.sparkSession.range(0, 1, 1, 1).select(F.posexplode(paths).alias(number, path))
    files = files.select(F.col(number).cast("long"), plain(F.col(path)).alias(path))
    known = F.coalesce(number, F.raise_error(F.concat(F.lit("not among the table's files: "), path)).cast("long"))
    numbered = placed.join(F.broadcast(files), path, "left")
    return numbered.select(*docs.columns, (known * FILE_ROWS + F.col(name)).alias(name)), name


def broadcast_if_small(frozen: DataFrame) -> DataFrame:
    """A frozen table of row ids, with the hint to broadcast it if it has at most :data:`BROADCAST_ROWS` rows.

    Whole texts then needn't be shuffled to meet a few ids; Spark plans the
    join itself for more.
    """
    return F.broadcast(frozen) if frozen.count() <= BROADCAST_ROWS else frozen


def drop_rows(docs: DataFrame, row_ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ids (see :func:`with_row_id`) are listed in ``row_ids.row_id``."""
    numbered, name = with_row_id(docs)
    gone = freeze(row_ids.select(F.col("row_id").alias(name)))
    return numbered.join(broadcast_if_small(gone), name, "left_anti").select(*docs.columns)


def first_rows(docs: DataFrame, order: Column, most: int) -> DataFrame:
    """Up to ``most`` rows of ``docs``, the first by ``order``; only row ids travel to be sorted."""
    numbered, name = with_row_id(docs)
    ids = freeze(numbered.select(name, order.alias("order")).orderBy("order", name).limit(most).select(name))
    return numbered.join(broadcast_if_small(ids), name, "left_semi").select(*docs.columns)
