"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept and is written as Parquet, so a
run can be picked up from any stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.ngram_join import keep_one_of_each
from paddock.llm.packing import pack_documents
from paddock.llm.quality_model import keep_well_written
from paddock.llm.quality_rules import keep_good_documents
from paddock.llm.rows import read_table, with_row_id
from paddock.llm.source_mix import mix_sources, training_order
from paddock.session import checkpoint_dir, new_run_id, path_join


def classify_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the learned quality classifier rejects."""
    return keep_well_written(docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that break a fixed or adaptive quality rule."""
    return keep_good_documents(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return keep_one_of_each(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents to reach the sources' weights, in training order."""
    return training_order(docs, mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and cut them into sequences of one length, in the order they were written.

    A scan reads large files first, so the training order has to be restored.
    """
    numbered, row_id = with_row_id(docs)
    return pack_documents(numbered.orderBy(row_id))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near copies", remove_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each result is kept below the checkpoint folder."""
    docs = read_table(spark, root, "documents")
    folder = path_join(checkpoint_dir(spark), f"corpus-{new_run_id()}")
    for number, (_, stage) in enumerate(STAGES):
        written = path_join(folder, f"stage-{number}")
        stage(spark, docs, root).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
