"""Placing records in weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.rows import freeze, read_table

SHARDS = 16


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins the record with this key.

    Each shard draws a number from the hash of the key and its own index, and
    the largest draw wins; a shard wins in proportion to its weight. A draw
    does not depend on the other shards, so an added shard takes records only
    into itself, and a removed one gives away only its own. Records with a
    null key share one shard.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            raise ValueError("shard weights must be positive")
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(df: DataFrame, group: str, name: str) -> DataFrame:
    """``df``, frozen, with gapless numbers from 0 within each ``group``.

    Rows are numbered within each group's share of a partition, and each share
    starts after the earlier ones, so a group that holds most rows is numbered
    by many tasks.
    """
    rows = freeze(df.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_part")
        .agg(F.count("*").alias("_n"))
        .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    rank = F.row_number().over(Window.partitionBy(group, "_part").orderBy("_row")) - 1
    return (
        rows.withColumn("_rank", rank)
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_rank"))
        .drop("_part", "_row", "_rank", "_start")
    )


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Shard, place within the shard and content digest of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``size`` (UTF-8 bytes plus one separator), ``text_crc32``,
    ``law``, ``shard``, ``slot`` (gapless from 0 within the shard) and
    ``grown_shard``, the shard after one more of weight 1 joins. A null text
    counts as empty; repeated rows are placed one by one, in the same shard;
    an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"),
    )
    return number_within(placed, "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents of ``root`` in sixteen equal shards."""
    return shard_documents(read_table(spark, root, "documents"))
