"""The corpus operators applied to stored tables.

Each job takes a session and the folder of the tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petaline.llm import (
    chat_format,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    sharding,
    token_counts,
)

#: Weights that the sources get in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = tuple(f"shard-{k:03d}" for k in range(256))
TOKENIZER = "word_bpe_49k.json"
WORD_PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def grades(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 toxic, 1 of low quality, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables, "documents"), tokenizer_path())


def remove_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without lines that stand in earlier places of the corpus."""
    cleaned = line_dedup.remove_repeated_lines(_table(spark, tables, "documents"))
    return cleaned.select("row.doc_id", F.col("cleaned").alias("text"), "n_removed")


def format_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Rendered conversations without snapshots of longer ones."""
    return chat_format.format_conversations(_table(spark, tables, "conversations"))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, from its text and from the web page that shows it, if any.

    A document without a page counts its source as host.
    """
    docs = _table(spark, tables, "documents")
    model = language_id.train(docs)
    pages = language_id.page_evidence(_table(spark, tables, "pages"))
    found = docs.select("doc_id", "text", "source").join(pages, "doc_id", "left")
    return language_id.identify(found.withColumn("host", F.coalesce("host", "source")), model)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near_dedup.near_duplicate_classes(_table(spark, tables, "documents"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Slot and shard of every document."""
    return sharding.assign_shards(_table(spark, tables, "documents"), SHARDS).select("row.doc_id", "slot", "shard")


def grade_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    docs = _table(spark, tables, "documents")
    return quality_model.score(docs, quality_model.train(docs, grades(_table(spark, tables, "labels")), 3))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    mixed = mixing.mix(_table(spark, tables, "documents"), SOURCE_WEIGHTS)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken, "copies")


def check_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether the current policy keeps it."""
    rows = quality_rules.ledger(_table(spark, tables, "documents"))
    base_failed = ~quality_rules.passes(quality_rules.BASE_POLICY)
    kept = quality_rules.passes(quality_rules.CURRENT_POLICY)
    measured = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    others = [c for c in rows.columns if c not in measured]
    return rows.select(*measured, base_failed.alias("base_failed"), kept.alias("kept"), *others)


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one context."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], WORD_PIECES)
    return token_counts.count_tokens(_table(spark, tables, "documents"), model)
