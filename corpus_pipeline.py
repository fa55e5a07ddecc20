"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import exact_duplicates, language, mixing, near_duplicates, packing
from lakestrata.llm.queries import tokenizer
from lakestrata.llm.steps import numbered_rows
from lakestrata.session import table, work_path

CERTAIN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognized; texts without letters or of no clear language go."""
    model = language.train(docs.where(~language.held_out()))
    scored = language.with_language(docs.withColumnsRenamed({c: f"_doc_{c}" for c in docs.columns}), *model, text="_doc_text")
    return scored.where((F.col("lang_pred") != "und") & (F.col("score") >= CERTAIN)).select(*(F.col(f"_doc_{c}").alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with identical text, whatever its doc_id."""
    kept = exact_duplicates.exact_duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept"))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    return (keyed.join(kept, (F.col("digest") == F.col("_kept")) & F.col("doc.doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .dropDuplicates(["digest"]).select("doc.*"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word shingles. Rows are told apart by a number of their own."""
    rows = numbered_rows(docs)
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    return rows.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw from each source until it meets its target; documents may repeat or go."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences of 2,048 tokens."""
    return packing.packed_pieces(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", weighted_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
