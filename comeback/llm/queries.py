"""Queries that run the corpus operators with production settings, as functions of `(spark, data_dir)`.

Each query reads its full input table. Where the output would be as large as the corpus, it returns digests instead.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.llm import (
    byte_pairs,
    language_model,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
    similar_embeddings,
    token_counts,
)
from comeback.llm.words import TOKEN_ID_DTYPE, get_vocabulary_path
from comeback.sources.tables import read_table

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
BYTE_PAIR_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"

# Hold out about 1/7 of the documents. Hashing the id keeps the split stable as the corpus grows.
HELD_OUT_PREDICATE = "crc32(string(doc_id)) % 7 = 2"


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level filters."""
    return quality_rules.evaluate_quality_by_host(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest of the known-pattern matches."""

    def format_spans(spans: str) -> str:
        return f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    kinds = tuple(pattern.kind for pattern in secret_scan.SECRET_PATTERNS)
    pattern_spans = f"filter(spans, span -> span.kind IN {kinds})"
    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        f"bigint(size(spans) - size({pattern_spans})) AS n_entropy",
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated passages of 100 bytes or more, and a digest of the kept bytes."""
    return repeated_passages.find_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, based on its text, its metadata and both."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality_classifier.classify_quality(*tables)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on about 6/7 of the corpus."""
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), F.expr(HELD_OUT_PREDICATE)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    return packing.pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces using the production tokenizer and add the `ids_crc32` checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, get_vocabulary_path(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32", "ids"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded output."""
    ranks = byte_pairs.read_ranks(get_vocabulary_path(BYTE_PAIR_RANKS_FILE))
    return byte_pairs.encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks
    ).selectExpr(
        "doc_id",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches at cosine similarity >= 0.93, and its near-duplicate group."""
    return similar_embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and its word piece count under greedy tokenization."""
    pieces = token_counts.read_word_pieces(get_vocabulary_path(WORD_PIECES_FILE))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), pieces)


def get_reference_sql(name: str) -> str:
    """Return the reference implementation of a query in DuckDB SQL. Not every query has one."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
