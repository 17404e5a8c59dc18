"""Warehouse tables on plain Parquet folders.

A warehouse is a root folder (local path or any Hadoop URI) holding one
folder per table, grouped by layer: ``landing``, ``staging``, ``marts``.
Writes go through the DataFrame writer; reads come back with the writer's
schema so that partition columns keep their declared types.

Partitioned tables are shuffled once, by partition column, with the rebalance
hint: Spark then splits large seasons over several tasks and merges small
ones when it has seen their sizes, without computing the source twice to
sample it. Rows are sorted within each task, which leaves every file sorted by
the clustering columns.

A long history that is taken over whole is written where it is read instead:
nothing is shuffled or sorted, and each task writes one file for each partition
that it has rows of.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import dataset_tag, path_join, warehouse_root

# Upper bound on rows per written file, so one task never writes a huge file.
MAX_RECORDS_PER_FILE = 5_000_000
# Partitions that a task writes side by side. It sorts the rest of its rows if it meets more.
OPEN_PARTITIONS = 200


class Warehouse:
    """Tables of one warehouse root, addressed by layer and name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str) -> Warehouse:
        """The warehouse built from one source folder, under the session's warehouse root."""
        return cls(spark, path_join(warehouse_root(spark), dataset_tag(source_root)))

    def path(self, layer: str, name: str) -> str:
        return path_join(self.root, layer, name)

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str, schema=None, order: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(layer, name))
        return df.select(*order) if order else df

    def publish(self, df: DataFrame, layer: str, name: str, kind: str = "table", **write_options) -> DataFrame:
        """Expose a model as a ``table`` (written), a ``view`` (temporary view ``{layer}_{name}``) or ``inline``."""
        if kind == "table":
            return self.write(df, layer, name, **write_options)
        if kind == "view":
            df.createOrReplaceTempView(f"{layer}_{name}")
            return df
        if kind == "inline":
            return df
        raise ValueError(f"unknown publication kind {kind!r}")

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        mode: str = "overwrite",
        dynamic: bool = False,
        gather: bool = True,
    ) -> DataFrame:
        """Write ``df`` as a table and return it read back (which also cuts its lineage)."""
        path = self.path(layer, name)
        write_parquet(df, path, partition_by, cluster_by, mode, dynamic, gather)
        return self.read(layer, name, schema=df.schema, order=df.columns)


def clustered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    """Bring each partition's rows together, in as many tasks as their size needs, and sort within tasks."""
    keys = [*partition_by, *cluster_by]
    gathered = df.hint("rebalance", *[F.col(k) for k in partition_by or cluster_by])
    return gathered.sortWithinPartitions(*keys)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    mode: str = "overwrite",
    dynamic: bool = False,
    gather: bool = True,
) -> None:
    """Write Parquet, partitioned and clustered; ``dynamic`` replaces only the partitions written.

    Without ``gather`` rows are written by the tasks that have them, in their order.
    """
    out = clustered(df, partition_by, cluster_by) if gather and (partition_by or cluster_by) else df
    writer = out.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if gather:
        writer.parquet(path)
        return
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_PARTITIONS)
    try:
        writer.parquet(path)
    finally:
        conf.set(name, before)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside a folder; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end; an aborted first write leaves a folder without this mark."""
    return path_exists(spark, path_join(path, "_SUCCESS"))
