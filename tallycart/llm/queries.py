"""Corpus operator jobs: each reads a full table from a directory and returns per-row results.

Large outputs, such as token ids or retained text, are reported as SHA-256 digests so that two runs can be compared
cheaply. The underlying operators return the full values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.llm import (
    bpe,
    mixing,
    neighbours,
    personal_data,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from tallycart.llm.documents import text_or_empty
from tallycart.llm.pii_patterns import PATTERN_KINDS
from tallycart.operators.ordering import with_row_number
from tallycart.runtime import literal_frame
from tallycart.sources import files

URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)
RANK_FILE = "byte_bpe_50k.tiktoken"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding 20% out of training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validated PII matches per document and list all spans, including those detected by the model."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(
        docs, personal_data.train_personal_data(docs)
    ).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    index = url_filter.build_rule_index(
        literal_frame(spark, URL_RULES, "host string, path string, verdict string")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, index).drop("url")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict. ``base_failed`` flags text too short or too repetitive."""
    base_rules = F.lit([quality.TOO_SHORT.name, quality.REPEATED_PHRASES.name])
    return quality.assess_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by bytes, so adding one rebalances all of them."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum
    )
    return sharding.assign_shards(docs, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each whose id is a multiple of ``query_stride``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_stride == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_vector_index(vectors), queries, k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix the same size as the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, round_robin_weights(docs)).usage()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and of the decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(
        docs, load_vocabulary(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a digest of the remaining text."""
    deduped = repeats.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<table>.parquet``."""
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, 2, ... to the sources in code point order, nulls last."""
    ranked_sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    return ranked_sources.select(
        "source", ((F.col("place") - 1) % 3 + 1).alias("weight")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load BPE ranks from ``RANK_FILE`` in the local ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {RANK_FILE}."
        )
    return bpe.Vocabulary.load(os.path.join(directory, RANK_FILE))
