"""Readers for the flat racing tables, the API pages and the lookups.

Every table is one Parquet dataset named ``<table>.parquet`` under a root
folder (a local path or any Hadoop URI). Reads are lazy, so column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import path_join


def table_path(root: str, name: str) -> str:
    return path_join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a source folder."""
    return spark.read.parquet(table_path(root, name))


class SourceTables:
    """Lazy access to the tables of one source folder by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
