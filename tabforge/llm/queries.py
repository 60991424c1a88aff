"""Queries over the tables of a corpus folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import (
    filter_audit,
    language,
    packing,
    pieces,
    quality,
    setsketch,
    simhash,
    source_audit,
    token_files,
    toxicity,
)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality.quality_report(_table(spark, table_dir, "documents"), _table(spark, table_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, table_dir, "documents"))


def sentencepiece_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """SentencePiece ids of every document as counts and checksums, and the text decoded from them."""
    return pieces.encode_pieces(_table(spark, table_dir, "documents"), digest=True)


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, by a network trained on the documents that are not held out."""
    docs = _table(spark, table_dir, "documents")
    model = language.train_on_documents(docs.where(~held_out()))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece of a document."""
    return packing.pack_documents(_table(spark, table_dir, "documents"))


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on labelled documents that are not held out."""
    docs = _table(spark, table_dir, "documents")
    model = toxicity.train_on_labels(docs, _table(spark, table_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_file_round_trip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document written to compressed token shards and read back from them."""
    return token_files.read_token_shards(token_files.write_token_shards(_table(spark, table_dir, "documents")), digest=True)


def source_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words set a source apart."""
    return source_audit.audit_sources(_table(spark, table_dir, "documents"))


def similar_document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that have at least 85 % of their word shingles in common."""
    return setsketch.similar_documents(_table(spark, table_dir, "documents"))


def filter_interactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each of five filters removes at every place in every order, per language."""
    return filter_audit.audit_filters(_table(spark, table_dir, "documents"), _table(spark, table_dir, "labels"))
