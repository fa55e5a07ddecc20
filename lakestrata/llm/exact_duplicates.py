"""Groups of documents with identical text, told apart by the chunks they consist of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import stored


# A chunk ends at the first sentence or line end after 1,024 characters, or at 8,192: its borders follow the content.
CHUNK = r"(?s).{1024,8191}?[.!?\n]|.{1,8192}"


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find rows with the same text; of each group the row with the largest doc_id is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are compared as they
    are, and a null text counts as empty. Returns one row for each input row: ``doc_id``,
    ``keep_id`` (the doc_id that stays), ``group_size``, ``kept`` and ``text_sha256``. Repeated rows with
    one doc_id are kept or dropped together. Rows without doc_id are kept only where the whole
    group has none.

    A document becomes its recipe, the ordered list of its chunks' identifiers. Each distinct chunk
    text is shuffled once to verify that no other chunk has its identifier; then only the short
    recipes are compared. Identifiers are 64-bit hashes; should two chunk texts ever share one, all
    recipes use SHA-256 instead.
    """
    chunks = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(CHUNK), F.lit(0))
    pieces = docs.select(F.explode(chunks).alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk")
    shared = stored(pieces.distinct().groupBy("id").agg(F.count("*").alias("texts")).where("texts > 1").select("id"), "shared-chunk-ids")

    identifier = F.xxhash64 if shared.isEmpty() else lambda chunk: F.sha2(chunk, 256)
    recipes = stored(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
                                 F.transform(chunks, lambda chunk: identifier(chunk)).alias("recipe")), "chunk-recipes")
    groups = stored(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "recipe-groups")
    return (recipes.join(groups, "recipe")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
