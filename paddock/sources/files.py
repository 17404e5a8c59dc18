"""File-level sources and sinks: discovery, JSON and CSV scans, prepared Parquet tables.

- ``discover_files``: every file under a root matching a glob, with the name
  of its parent folder as the table it belongs to (the ``binaryFile`` source
  lists files without reading their content when only paths are selected).
- ``read_json_files``: whole-file JSON (a top-level array gives one row per
  element) with its nested schema inferred, or a declared schema.
- ``read_lookup_csv``: a small lookup file with a header, under a declared schema.
- ``write_gzip_parquet``: a flattened table as gzip-compressed Parquet.
- ``read_prepared_tables``: all Parquet files of each table folder, combined
  by column name (missing columns become NULL; conflicting types raise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def discover_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """``table, path`` of every file under ``root`` (recursively) whose name matches ``glob``."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .select("path")
    )
    return listed.select(F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("table"), "path")


def read_json_files(
    spark: SparkSession, paths: str | list[str], schema: StructType | None = None, multiline: bool = True
) -> DataFrame:
    """JSON files as a DataFrame; whole-file documents by default, line-delimited otherwise."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A lookup CSV with a header row, typed by the declared schema."""
    return spark.read.csv(path, schema=schema, header=True)


def write_gzip_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as gzip-compressed Parquet."""
    df.write.mode(mode).option("compression", "gzip").parquet(path)


def read_prepared_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table folder under ``root``: its Parquet files in one scan, combined by column name.

    Only file paths (metadata) come to the driver. Schema merging fills
    columns missing from some files with NULL and raises on conflicting types.
    """
    files = discover_files(spark, root, "*.parquet").collect()
    by_table: dict[str, list[str]] = {}
    for row in files:
        by_table.setdefault(row.table, []).append(row.path)
    return {
        table: spark.read.option("mergeSchema", "true").parquet(*sorted(paths))
        for table, paths in sorted(by_table.items())
    }
