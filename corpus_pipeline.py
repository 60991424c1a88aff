"""Corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, table_dir) and works on all that
the stage before it kept.  The filters return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import packing, quality, simhash, toxicity
from tabforge.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the labelled ones does not find toxic."""
    model = toxicity.train_on_labels(docs, spark.read.parquet(f"{table_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{table_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences.

    The workers still hold memory from the stages before, so they remember fewer words than they could.
    """
    return packing.pack_documents(docs, known_words=100_000)


STAGES = [("toxicity", drop_toxic), ("quality", drop_low_quality), ("near_duplicates", drop_near_duplicates),
          ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        out = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
