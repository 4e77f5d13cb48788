"""Queries that run each corpus operator on a full dataset table and summarise the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopspan.llm import bpe, lexical_search
from hopspan.llm.embeddings import find_similar_vector_groups
from hopspan.llm.language import identify_language, train_language_model
from hopspan.llm.licenses import scan_licenses, train_license_model
from hopspan.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from hopspan.llm.packing import pack_pieces, tokenize_pieces
from hopspan.llm.quality import METRIC_COLUMNS, assess_quality, train_quality_model
from hopspan.llm.sharding import assign_shards
from hopspan.llm.substrings import remove_repeated_passages
from hopspan.llm.token_ids import vocabulary_path
from hopspan.llm.toxicity import score_toxicity, train_toxicity_model
from hopspan.plans.checkpoints import checkpoint
from hopspan.sources.datasets import read_table

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
NUM_SHARDS = 24
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _document_fold(4) == 2
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _document_fold(5) == 0
    )
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(_document_fold(5) != 0)
    )
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = tokenize_pieces(_read_documents(spark, data_dir), vocab_path, by_word=True)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token IDs and decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded_df = bpe.encode(
        _read_documents(spark, data_dir).select("doc_id", "text"), ranks
    )
    return bpe.decode(encoded_df.drop("text"), ranks).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    deduplicated_df = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = words_digest("kept_text").alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return assess_quality(docs, model).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "quality"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and size."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.length(text).cast("bigint") + 8
    checksum = F.crc32(text)
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "lang", "source", size.alias("size"), checksum.alias("text_crc32")
    )
    # Each dimension needs a separate pass, so checkpoint to avoid rescanning the text column.
    docs = checkpoint(docs).frame
    return assign_shards(docs, ["lang", "source", "size"], NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into connected components linked by cosine similarity >= 0.95."""
    return find_similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families detected in each document, with supporting evidence."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    confirmed_expr = "filter(notices, notice -> notice.confirmed)"
    return scan_licenses(docs, train_license_model(docs)).selectExpr(
        "doc_id",
        "license",
        "array_join(licenses, ',') AS licenses",
        f"array_max({confirmed_expr}.probability) AS probability",
        f"size({confirmed_expr}) AS n_confirmed",
        f"size(notices) - size({confirmed_expr}) AS n_unconfirmed",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    index = lexical_search.build_index(_read_documents(spark, data_dir))
    items = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return lexical_search.search(index, items).select(
        "item_id", "rank", "doc_id", "score"
    )


def words_digest(text_col: str) -> Column:
    """Return the SHA-256 of `text_col` with whitespace normalised. Null is treated as empty."""
    whitespace_pattern = r" [\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
    normalised = F.trim(F.regexp_replace(text_col, whitespace_pattern, " "))
    return F.sha2(F.coalesce(normalised, F.lit("")), 256)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _document_fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id`. The fold is null when `doc_id` is null."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
