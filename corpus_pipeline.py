"""Pipeline that turns raw documents into training tokens: filter, deduplicate, mask, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.llm import bpe, mixing, personal_data, quality, simhash
from tallycart.llm.documents import text_or_empty
from tallycart.llm.queries import (
    round_robin_weights,
    load_vocabulary,
    read_corpus_table,
)
from tallycart.runtime import materialize_to_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and texts without PII are unchanged."""
    return _refresh_char_count(
        personal_data.mask_personal_data(docs, personal_data.train_personal_data(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears zero to three times, in full or in part."""
    return _refresh_char_count(
        mixing.mix_sources(docs, round_robin_weights(docs)).documents()
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether decoding reproduces its text. Null text yields no tokens."""
    encoded = bpe.encode_texts(
        docs.select("doc_id", "source", "text"), load_vocabulary(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_masking", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
