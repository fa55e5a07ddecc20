"""Mixing sources to target weights, with exact quotas for every output shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.llm.steps import words_in
from lakestrata.session import stored

WEIGHTS = (3, 1, 2)
# Every source has as many blocks, so that a block holds about this many documents even if one source has them all.
BLOCK_DOCUMENTS, FEWEST_BLOCKS = 10_000, 64


def source_targets(sizes: DataFrame, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words each source should give: its share by weight, but at most ``most`` times its own.

    ``sizes`` has one row per ``source`` with ``source_size``. In order of their names, null last, sources
    weigh ``weights`` in turn. What sources above their limit can't give is shared by weight among
    the others until none is above. Limits bind in the order of limit by weight. What is left for
    each unit of weight rises with every limit that binds and falls with one that doesn't, so its
    highest value over that order is where the sharing ends.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    binding = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = binding.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (weighed.withColumn("level", left / others)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def split_quotas(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal blocks to ``2 ** levels`` shards down a binary tree; each node halves what it holds.

    ``blocks`` has a row for each time a block is drawn. A node's left child gets a random half of
    its draws, so the number from each source follows the multivariate hypergeometric
    distribution, and quotas add up exactly at every level. Adds ``shard``.
    """
    blocks = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "copy"), "source", "block", "copy"))
        right = (drawn > F.ceil(F.count("*").over(node) / 2)).cast("int")
        blocks = blocks.withColumn("_right", right).withColumn("shard", F.col("shard") * 2 + F.col("_right")).drop("_right")
    return blocks


def mixed(docs: DataFrame, share: float = 1.5, most: float = 2.0, shard_levels: int = 3, seed: int = 17) -> DataFrame:
    """Draw words from every source until it meets its target, repeating documents where needed.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns one row for each
    input row: ``doc_id``, ``size`` (its words; null: 0), ``source_size``, ``target`` (its source's), ``taken``
    (words that the mix takes, repeats counted) and ``draws``, the list of its copies in the mix with
    ``copy`` (from 0), ``shard``, ``place`` (a random sort key in the shard) and ``words``. A null source is
    a source of its own. The same rows give the same mix.

    Each source is a fixed random order of blocks of documents. It is taken whole as often as its
    target allows, then from its start on up to the very word that meets the target: only the
    document there is cut. Which output shard gets which block is drawn by a splitting tree.
    """
    return _mixed(docs, share, most, shard_levels, seed, [])


def _mixed(docs: DataFrame, share: float, most: float, shard_levels: int, seed: int, keep: list[str]) -> DataFrame:
    """``mixed``, with the columns ``keep`` of ``docs`` in the result as well."""
    text_key = F.xxhash64("text")  # tells apart rows that share a doc_id or have none
    rows = docs.select("doc_id", "source", words_in(F.col("text")).alias("size"), text_key.alias("text_key"), *keep)
    rows = rows if keep else stored(rows, "word-counts")  # whole documents aren't written once more
    blocks = max(FEWEST_BLOCKS, rows.count() // BLOCK_DOCUMENTS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(blocks)).cast("int"))
    sums = stored(rows.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "block-sizes")
    targets = source_targets(sums.groupBy("source").agg(F.sum("block_size").alias("source_size")), share, most)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    plan = (sums.withColumn("block_start", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
            .withColumnRenamed("source", "_source").join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
            .withColumn("wholes", F.coalesce(F.floor(F.round("target") / F.col("source_size")), F.lit(0)))
            .withColumn("rest", F.round("target").cast("long") - F.col("wholes") * F.col("source_size")))
    draws = F.col("wholes") + (F.col("rest") > F.col("block_start")).cast("long")
    plan = stored(plan.withColumn("draws", draws), "block-plan")
    dealt = split_quotas(plan.where("draws > 0").select("source", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1)).alias("copy")),
                         shard_levels, seed)
    dealt = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("dealt"))
    plan = plan.join(dealt.withColumnsRenamed({"source": "s", "block": "b"}), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left")

    # A struct equals another also where its source is null, so the join finds the documents where the window has put them: texts are sent once.
    home = F.struct("source", "block")
    inside = Window.partitionBy("home").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "text_key"), "doc_id", "text_key", "size", F.xxhash64("doc_id", *keep))
    placed = rows.withColumn("home", home).drop("source", "block").withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    placed = placed.join(plan.withColumn("home", home).drop("s", "b", "source", "block", "block_size", "draws"), "home")
    left = F.col("rest") - F.col("block_start") - F.coalesce("start", F.lit(0))
    return placed.withColumn("part", F.greatest(F.lit(0), F.least(left, F.col("size")))).select(
        "doc_id", "size", "source_size", "target", (F.col("wholes") * F.col("size") + F.col("part")).alias("taken"),
        F.filter(F.transform(F.coalesce("dealt", F.array()), lambda d: _draw(d, seed)), lambda d: d["words"] > 0).alias("draws"), *keep)


def _draw(dealt: Column, seed: int) -> Column:
    words = F.when(dealt["copy"] < F.col("wholes"), F.col("size")).otherwise(F.col("part"))
    place = F.xxhash64(F.lit(seed + 2), F.col("doc_id"), F.col("text_key"), dealt["copy"])
    return F.struct(dealt["copy"].alias("copy"), dealt["shard"].alias("shard"), place.alias("place"), words.alias("words"))


def mixed_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, shard_levels: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each copy that ``mixed`` draws.

    Documents stay whole. The one at which a source meets its target is taken if at least half of it is within, so a source
    misses its target by half a document at most. Documents without words are not drawn. Each row is drawn on its own, whether or not
    others share its doc_id or it has none. Rows come grouped by output shard, in random order within each.
    """
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("doc"))
    draws = _mixed(rows, share, most, shard_levels, seed, ["doc"]).select("doc", "size", F.explode("draws").alias("draw"))
    return (draws.where("2 * draw.words >= size").repartition("draw.shard", F.pmod("draw.place", F.lit(1024)))
            .sortWithinPartitions("draw.shard", "draw.place").select("doc.*"))
