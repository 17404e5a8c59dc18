"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.paddock.warehouse.dir"


def build_session(
    app_name: str = "paddock",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins at runtime (broadcasting sides that turn out small and
    splitting skewed partitions), and timestamps are read in UTC so that fetch
    days are calendar days in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder already set on the context, else ``spark.checkpoint.dir``
    from the session configuration, else a folder inside the SQL warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables this library writes."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "paddock")


def dataset_tag(source_root: str) -> str:
    """A stable folder name for the warehouse built from one source folder."""
    absolute = os.path.abspath(source_root) if "://" not in source_root else source_root
    digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(absolute.rstrip("/")) or "root"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def new_run_id() -> str:
    """A unique id for folders that belong to one run."""
    return os.urandom(6).hex()


def path_join(root: str, *parts: str) -> str:
    """Join folder names onto a local path or URI."""
    return _join(root, *parts)
