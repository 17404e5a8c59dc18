"""Rendezvous shards against a plain reading of the same rows."""

import zlib
from collections import Counter

from paddock.llm.rows import read_table
from paddock.llm.sharding import number_within, rendezvous_shard, shard_documents
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, slot string, shard string"


def test_places_every_row_and_moves_rows_only_to_the_new_shard(spark, small_root):
    docs = read_table(spark, small_root, "documents")
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    rows = shard_documents(docs).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == texts
    assert all(r.grown_shard in (r.shard, 16) for r in rows)
    assert {r.shard for r in rows} <= set(range(16))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_follow_their_weights(spark):
    keys = spark.range(40_000).select(rendezvous_shard(F.col("id"), (1.0, 2.0, 1.0)).alias("shard"))
    counts = {r["shard"]: r["count"] for r in keys.groupBy("shard").count().collect()}
    assert abs(counts[1] - 20_000) < 800 and abs(counts[0] - 10_000) < 800


def test_odd_rows(spark):
    rows = [(None, "a", "x", "y"), (None, "a", "x", "y"), (1, None, None, None), (1, None, None, None), (2, "", "", ""), (3, "é" * 50_000, "", "")]
    result = shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == 6
    assert len({r.shard for r in result if r.doc_id is None}) == 1
    assert sorted(r["size"] for r in result) == [1, 1, 1, 2, 2, 100_001]
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_numbers_a_group_that_spans_partitions(spark):
    rows = spark.range(0, 1_000, 1, 7).withColumn("g", F.when(F.col("id") % 3 == 0, 1).otherwise(0))
    numbered = number_within(rows, "g", "n").collect()
    for g in (0, 1):
        assert sorted(r.n for r in numbered if r.g == g) == list(range(sum(r.g == g for r in numbered)))
