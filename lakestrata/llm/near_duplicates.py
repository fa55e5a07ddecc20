"""Groups of documents whose word shingles overlap strongly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.overlap_search import linked_groups
from lakestrata.llm.shingles import mix, shingle_sets
from lakestrata.llm.steps import block_tables
from lakestrata.operators.components import connected_components
from lakestrata.session import ship_package, stored

BANDS, ROWS = 64, 5
BLOCK_SHINGLES = 250_000
SUMMARY = "doc_id long, n_shingles long, set_key binary, bands array<long>"


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band, equal for two sets if the band's ``ROWS`` minima agree."""
    seeds = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    factors, shifts = (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1), seeds.astype(np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 4096):
        np.minimum(least, (values[None, start:start + 4096] * factors[:, None] + shifts[:, None]).min(axis=1), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = mix(keys ^ row) + keys
    return keys.view(np.int64)


def _summaries(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, bands = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                keys.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(band_keys(shingles) if len(shingles) else np.zeros(0, np.int64))
            ends = np.r_[0, np.cumsum([len(b) for b in bands])].astype(np.int32)
            flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                                   pa.ListArray.from_arrays(ends, pa.array(flat))],
                                  ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _links(size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in block_tables(batches):
            ids = block.column("doc_id").to_numpy()
            sets = [s for chunk in block.column("text").chunks for s in shingle_sets(chunk, size)]
            group = linked_groups(sets, percent)
            linked = group != np.arange(len(group))
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[group[linked]])], ["a", "b"])
    return run


def _in_parts(rows: DataFrame, *part: str | Column) -> DataFrame:
    """Texts under the block of the given part, or pair of parts, of their meeting."""
    return rows.select(F.xxhash64("meeting", *part).alias("block"), "doc_id", "text")


def _numbers(below: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(below) - 1))


def linked_components(texts: DataFrame, shingle_words: int, percent: int, block_shingles: int) -> DataFrame:
    """Join documents of one ``meeting`` by their links (``node``, ``component``).

    ``texts`` has ``meeting``, its number of ``parts``, the document's ``part`` and ``weight``, ``doc_id`` and ``text``. Each
    part is searched on its own, together with the meeting's first document. That joins most of a large
    group of near copies already. Links within what is joined can't change anything any more,
    so only the documents left outside have to meet every document of the other parts. They are cut into parts too, and
    each block holds one part of them and one of all documents, so no block exceeds two parts however few are joined.
    """
    def search(blocks: DataFrame) -> DataFrame:
        blocks = blocks.repartition("block").sortWithinPartitions("block", "doc_id")
        return stored(blocks.mapInArrow(_links(shingle_words, percent), "a long, b long"), "links")

    first = texts.where("parts > 1 and doc_id = meeting").withColumn("other", _numbers("parts")).where("other <> part")
    links = search(_in_parts(texts, "part").union(_in_parts(first, "other")))
    groups = connected_components(links)
    large = texts.where("parts > 1")
    joined = (large.select("meeting", "doc_id", "weight").join(groups, large.doc_id == groups.node, "left")
              .select("meeting", "doc_id", "weight", F.coalesce("component", "doc_id").alias("component")))
    main = (joined.groupBy("meeting", "component").agg(F.count("*").alias("n"))
            .groupBy("meeting").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    outside = stored(joined.join(main, "meeting").where("component <> main").select("meeting", "doc_id", "weight"), "outside")
    if outside.isEmpty():
        return groups
    cuts = outside.groupBy("meeting").agg(F.ceil(F.sum("weight") / block_shingles).cast("int").alias("cuts"))
    everyone = large.join(cuts, "meeting")
    cut = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.col("cuts"))
    left_out = everyone.join(outside.select("doc_id"), "doc_id", "left_semi").withColumn("cut", cut.cast("int"))
    more = search(_in_parts(everyone.withColumn("cut", _numbers("cuts")), "cut", "part")
                  .union(_in_parts(left_out.withColumn("other", _numbers("parts")).where("other <> part"), "cut", "other")))
    return connected_components(links.union(more))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Link documents whose sets of word shingles have ``percent`` Jaccard similarity, and label the groups.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Words are runs
    of anything but space, tab and line breaks, with A-Z taken as a-z. Returns one row for each
    input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links
    lead to. Null, empty and blank texts have no shingles and link with nothing. A text of
    fewer than ``shingle_words`` words has one shingle, its whole word sequence. A row without
    doc_id gets no component. Repeated rows are each reported, in the same group.

    Documents with equal sets are one from the start, so thousands of copies cost one. The others
    meet in blocks: two sets go to a common block if the minima of one of 64 bands of five hash
    functions agree, which fails for a pair of similarity 0.8 once in 10^11. In each block, of about
    ``block_shingles``, the T-occurrence search over full shingle sets (``overlap_search``) decides links exactly.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = stored(docs.mapInArrow(_summaries(shingle_words), SUMMARY), "shingle-summaries")
    classes = stored(summary.where("set_key is not null and doc_id is not null").groupBy("set_key")
                     .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("weight")), "equal-sets")
    firsts = classes.select(F.col("first_id").alias("doc_id"), "weight")

    postings = summary.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    # Grouped and joined back, as a page template can put a large share of all documents under one band.
    hubs = stored(postings.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b"), "shared-bands")
    near = postings.join(hubs, "band").select(F.col("doc_id").alias("a"), "b").where("a <> b")
    meeting = connected_components(near).withColumnsRenamed({"node": "doc_id", "component": "meeting"})
    meeting = meeting.join(firsts, "doc_id")
    parts = meeting.groupBy("meeting").agg(F.ceil(F.sum("weight") / block_shingles).cast("int").alias("parts"))
    members = (meeting.join(parts, "meeting").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
               .select("meeting", "parts", "part", "weight", "doc_id"))
    texts = stored(members.join(docs.where("doc_id is not null"), "doc_id"), "meeting-texts")
    links = linked_components(texts, shingle_words, percent, block_shingles)

    labels = classes.join(links, classes.first_id == links.node, "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component"))
    return (summary.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))
