"""The corpus operators over whole tables; each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakestrata.llm import (exact_duplicates, language, licenses, mixing, near_duplicates, packing, sharding, token_alignment,
                            token_counts, url_filter, vector_duplicates)
from lakestrata.session import table


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packing.packed_pieces(table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return language.document_languages(table(spark, tables_dir, "documents"))


def exact_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with identical text."""
    return exact_duplicates.exact_duplicate_groups(table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the licences stated in every document."""
    return licenses.license_notices(table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's tokens."""
    return token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over eight shards of nearly equal size."""
    return sharding.sharded(table(spark, tables_dir, "documents"))


def near_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 80 % of their five-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"))


def near_vector_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings of one label with a cosine of 0.98 or more."""
    return vector_duplicates.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the documents' sources to their target weights."""
    return mixing.mixed(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every web page by its URL."""
    return url_filter.url_verdicts(table(spark, tables_dir, "pages"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers over every document."""
    return token_alignment.alignment_measures(table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
