"""Data-quality checks as DataFrame aggregations.

Each check is a lazy DataFrame, so many checks over one table become one
scan: NULL counts for all columns of a table are a single aggregate with one
``count_if`` per column, unpivoted into rows. Uniqueness checks group by the
value and keep groups with more than one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: Sequence[str], relation: str) -> DataFrame:
    """One row per column: ``relation, column_name, failures`` (rows where it is NULL)."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("failures"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("r")
    )
    return stacked.select(F.lit(relation).alias("relation"), "r.column_name", "r.failures")


def check_unique(df: DataFrame, column: str, relation: str) -> DataFrame:
    """Non-NULL values occurring in more than one row: ``relation, column_name, value, n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "n")
    )


def unique_failures(df: DataFrame, column: str, relation: str) -> DataFrame:
    """One row: the number of rows carrying a repeated non-NULL value (0 when none)."""
    repeated = check_unique(df, column, relation)
    return repeated.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "failures"
    )


def row_counts(df: DataFrame, name: str, exclude: Sequence[str] = ()) -> DataFrame:
    """``table_name, rows, distinct_rows, repeated`` of one table (NULLs compare equal).

    One pass: rows are grouped by two unrelated hashes of all compared columns,
    then the group sizes are summed and the groups counted. Hashes of 96 bits
    take a fraction of a row's room; the chance that any two of a billion
    different rows share them is about one in a hundred billion. They are
    exchanged as they are: most rows are distinct, so a partial aggregate would
    hold them all and merge hardly any.
    """
    columns = [F.col(f"`{c}`") for c in df.columns if c not in exclude]
    # Hashes pass over NULLs, so where these are counts as a value too.
    compared = [F.array(*[c.isNull() for c in columns]), *columns]
    hashed = df.select(F.xxhash64(*compared).alias("__long"), F.hash(*compared).alias("__short")).repartition("__long")
    groups = hashed.groupBy("__long", "__short").agg(F.count("*").alias("__n"))
    totals = groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("*").alias("distinct_rows"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
