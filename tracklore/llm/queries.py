"""Queries that run the corpus operators with production settings on the tables in a folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, size

from tracklore.llm import (
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    mixing,
    near_duplicates,
    sharding,
    token_counts,
    toxicity,
)
from tracklore.llm.execution import text_or_empty
from tracklore.sources.tables import Warehouse

SHARD_WEIGHTS = (1.0,) * 24
CONTEXT_TOKENS = 1024
_RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return Warehouse(spark, folder).read(name)


def _resolve_tokenizer_path(filename: str, tokenizer_folder: str | None) -> str:
    return str(Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], filename))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Flag rows in the given holdout fold. Rows with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def document_languages(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_table(spark, folder)
    held_out = _in_fold(1, 3)
    pieces = language_id.read_pieces(
        _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_folder)
    )
    model = language_id.train_language_model(docs.filter(~held_out), pieces)
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard if one more shard were added."""
    records = read_table(spark, folder).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + _RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        records, "doc_id", SHARD_WEIGHTS, identity=["doc_id"]
    )
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", (*SHARD_WEIGHTS, 1.0))
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer_file = _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_folder)
    return token_counts.count_tokens(read_table(spark, folder), tokenizer_file).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sampling plan for a corpus-sized data mixture with smoothed source proportions."""
    return mixing.plan_mixture(read_table(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles, and whether it is kept."""
    similarity = near_duplicates.SimilarityConfig(shingle_words=4)
    return near_duplicates.find_near_duplicates(read_table(spark, folder), similarity)


def documents_without_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document after removing lines that are near duplicates of an earlier line."""
    cleaned = line_dedup.remove_similar_lines(read_table(spark, folder))
    return cleaned.select(
        "doc_id", "text", "n_lines", size("removed_lines").alias("n_removed")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain passages from benchmark items, and list the matches."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id", "contaminated", size("matches").alias("n_matches"), "matches"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. The labels of a fifth of the documents are held out from training."""
    docs = read_table(spark, folder)
    held_out = _in_fold(0, 5)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a trigram model. A seventh of the documents are held out from training."""
    docs = read_table(spark, folder)
    held_out = _in_fold(2, 7)
    model = lm_scoring.train_ngram_model(docs.filter(~held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    scored = lm_scoring.score_texts(docs, model)
    return scored.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
