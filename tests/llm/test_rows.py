"""Row ids, however a scan splits the files."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock.llm import ngram_join
from paddock.llm.rows import with_row_id

SPLIT = "spark.sql.files.maxPartitionBytes"


def written(df, scratch_dir):
    folder = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "some docs")
    df.write.option("parquet.block.size", 4096).parquet(folder)
    return folder


def test_row_ids_do_not_depend_on_splits(spark, scratch_dir):
    rows = spark.range(0, 4_000, 1, 3).select("id", F.sha2(F.col("id").cast("string"), 256).alias("row_id"))
    docs = spark.read.parquet(written(rows, scratch_dir))
    found = []
    try:
        for size in ("128m", "20k"):
            spark.conf.set(SPLIT, size)
            numbered, name = with_row_id(docs.where("id % 2 = 0"))
            assert numbered.columns == ["id", "row_id", name]
            found.append((numbered.rdd.getNumPartitions(), {r[name]: r["id"] for r in numbered.collect()}))
    finally:
        spark.conf.unset(SPLIT)
    assert found[0][0] < found[1][0]
    assert found[0][1] == found[1][1] and len(found[0][1]) == 2_000


def test_groups_hold_when_later_scans_split_otherwise(spark, scratch_dir, monkeypatch):
    """The texts are read a second time; here that scan has smaller splits."""
    words = F.transform(F.sequence(F.lit(0), F.lit(39)), lambda i: F.xxhash64(F.floor(F.col("doc_id") / 2), i).cast("string"))
    last = F.when(F.col("doc_id") % 2 == 0, " more").otherwise("")
    docs = spark.range(0, 400, 1, 2).withColumnRenamed("id", "doc_id")
    docs = spark.read.parquet(written(docs.withColumn("text", F.concat(F.array_join(words, " "), last)), scratch_dir))
    read = ngram_join._sets

    def split_smaller(*args):
        spark.conf.set(SPLIT, "20k")
        return read(*args)

    monkeypatch.setattr(ngram_join, "_sets", split_smaller)
    try:
        groups = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs, 3, 90).collect()}
    finally:
        spark.conf.unset(SPLIT)
    assert groups == {i: i - i % 2 for i in range(400)}
