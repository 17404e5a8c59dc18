"""All stages in a row, on the test documents with made-up odd rows among them."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm.packing import SEQUENCE_TOKENS
from paddock.llm.rows import read_table


def test_odd_rows_come_through_all_stages(spark, small_root, tmp_path):
    docs = read_table(spark, small_root, "documents").withColumn("score", F.lit("x"))
    good = docs.where("length(text) > 2000 AND lang IS NOT NULL").orderBy("doc_id").first()
    odd = [(-1, None), (-2, ""), (-3, " \n"), (-4, "word " * 50_000), (-5, good.text), (-5, good.text), (None, None)]
    made = spark.createDataFrame(odd, "doc_id long, text string").withColumn("source", F.lit(None).cast("string"))
    docs.unionByName(made, allowMissingColumns=True).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "sequence_id", "length").collect()
    found = {r.doc_id for r in packed}
    assert len(found) > 50 and not found & {-1, -2, -3, -4, None}
    assert len(found & {-5, good.doc_id}) <= 1
    assert max(r.length for r in packed) <= SEQUENCE_TOKENS


def test_an_empty_table_comes_through_all_stages(spark, small_root, tmp_path):
    read_table(spark, small_root, "documents").limit(0).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
