"""Packed sequences follow the training order."""

import os
import tempfile

from pyspark.sql import functions as F

from corpus_pipeline import pack_sequences


def test_sequences_follow_the_written_order(spark, scratch_dir):
    """Later files are larger, so a scan deals them out first."""
    docs = spark.range(0, 600, 1, 1).select(
        F.col("id").alias("doc_id"),
        F.array_join(F.transform(F.sequence(F.lit(0), F.col("id")), lambda i: F.xxhash64("id", i)), " ").alias("text"),
    )
    folder = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "mix")
    docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    try:
        scan = spark.read.parquet(folder)
        assert [r.doc_id for r in scan.select("doc_id").collect()] != list(range(600))
        pieces = pack_sequences(spark, scan, "").select("doc_id", "sequence_id", "offset").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    order = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))]
    assert order == sorted(order) and set(order) == set(range(600))
