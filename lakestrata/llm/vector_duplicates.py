"""Near-duplicate embeddings, found through the reference points that lie nearest to each vector."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.steps import block_tables, split_blocks
from lakestrata.operators.components import connected_components
from lakestrata.session import ship_package, stored

NEAREST, SHARED = 8, 3
VECTORS_PER_POINT = 64
BLOCK_VECTORS = 4096
QUERIES = 256
SMALLER = 16


def directions_for(vectors: int) -> int:
    """How many directions each of the two sets needs, so that reference points grow with the table."""
    return max(12, math.ceil(math.sqrt(vectors / VECTORS_PER_POINT)))


def nearest_pivots(vectors: np.ndarray, directions: int) -> np.ndarray:
    """Numbers of the ``NEAREST`` reference points of each vector, nearest first.

    A reference point is the sum of two fixed random directions, one from each of two sets, so
    there are ``directions`` squared of them. The nearest ones are sums of directions that are
    among the nearest of their own sets, so a vector is never compared with all the sums.
    """
    sets = np.random.default_rng(vectors.shape[1]).standard_normal((2, directions, vectors.shape[1]))
    sets /= np.linalg.norm(sets, axis=2, keepdims=True)
    found = np.zeros((len(vectors), NEAREST), np.int32)
    for start in range(0, len(vectors), 1024):
        rows = vectors[start:start + 1024]
        near = [rows @ points.T for points in sets]
        best = [np.argsort(-n, axis=1, kind="stable")[:, :NEAREST] for n in near]
        first, second = (np.take_along_axis(n, at, axis=1) for n, at in zip(near, best))
        sums = (first[:, :, None] + second[:, None, :]).reshape(len(rows), -1)
        names = (best[0][:, :, None] * directions + best[1][:, None, :]).reshape(len(rows), -1)
        found[start:start + 1024] = np.take_along_axis(names, np.argsort(-sums, axis=1, kind="stable")[:, :NEAREST], axis=1)
    return found


def _describe(directions: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1)
            lengths = np.diff(rows.offsets.to_numpy())
            flat = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.r_[0, np.cumsum(lengths)[:-1]] if len(lengths) else lengths
            described = np.zeros((len(rows), NEAREST), np.int32)
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                vectors = flat[starts[at][:, None] + np.arange(size)]
                described[at] = nearest_pivots(vectors / np.abs(vectors).max(axis=1, keepdims=True), directions)
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * NEAREST, pa.array(described.ravel()))
            yield pa.record_batch([batch.column(0), lists], ["vec_id", "nearest"])
    return run


def _matrix(block: pa.Table, name: str) -> np.ndarray:
    rows = block.column(name).combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def linked_pairs(unit: np.ndarray, nearest: np.ndarray, pivot: int, part: np.ndarray, across: bool, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of one inverted list with ``SHARED`` reference points in common and at least this cosine.

    A pair is in the list of each reference point it shares. It is reported only in the list
    of the smallest, so that no pair counts twice. In a block that joins two parts of a list
    (``across``) only pairs between the parts count; each part has a block of its own.
    """
    points, place = np.ascontiguousarray(nearest.T), np.arange(len(unit))
    weight = np.where(points < pivot, SMALLER, 1).astype(np.uint8)
    for start in range(0, len(unit), QUERIES):
        rows, later = slice(start, start + QUERIES), slice(start, None)
        shared = np.zeros((len(place[rows]), len(place[later])), np.uint8)
        for own, counts in zip(points[:, rows], weight[:, rows]):
            met = own[:, None] == points[0, later]
            for other in points[1:, later]:
                met |= own[:, None] == other
            shared += met * counts[:, None]
        fit = (place[rows][:, None] < place[later]) & (shared >= SHARED) & (shared < SMALLER)
        if across:
            fit &= part[rows][:, None] != part[later]
        if fit.any():
            a, b = np.nonzero(fit & (unit[rows] @ unit[later].T >= cosine))
            yield a + start, b + start


def _link_counts(cosine: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in block_tables(batches):
            ids, weight = block.column("vec_id").to_numpy(), block.column("copies").to_numpy()
            links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
            vectors = _matrix(block, "vector")
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            for a, b in linked_pairs(unit, _matrix(block, "nearest"), block.column("pivot")[0].as_py(),
                                     block.column("part").to_numpy(), block.column("across")[0].as_py(), cosine):
                np.add.at(links, a, weight[b])
                np.add.at(links, b, weight[a])
                while (group[a] != group[b]).any():
                    low = np.minimum(group[a], group[b])
                    np.minimum.at(group, group[a], low)
                    np.minimum.at(group, group[b], low)
                    group = group[group]
            while (group != group[group]).any():
                group = group[group]
            linked = links > 0
            yield pa.record_batch([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[group[linked]])],
                                  ["vec_id", "links", "near"])
    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``cosine``, and label the groups.

    ``vectors`` needs ``vec_id`` (integer), ``embedding`` (array) and ``label``; other columns are
    ignored. Returns one row for each input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest vec_id that links lead to) and ``kept`` (whether that
    is the vector itself). Vectors without id or label link with nothing, nor do null, empty and
    zero vectors or those with null, NaN or infinite components. Vectors of different length are
    never compared.

    Each vector is described by its eight nearest reference points and entered in the
    inverted lists of the first six of these in numeric order: two vectors that share three
    must meet there. There is about one reference point for 64 vectors, so the lists don't grow with
    the table. Every list is searched in blocks of bounded size. Pairs are only counted and
    grouped, never written out. Equal vectors are one entry with a weight. Each pair found is verified in
    double precision. Of random pairs at cosine 0.98 exactly the search finds about 0.99 with 100,000
    vectors and 0.92 with 100 million; closer pairs are missed less often.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.expr("transform(embedding, x -> double(x) + 0.0D)").alias("vector"))
    usable = F.expr("vec_id is not null and label is not null and size(vector) > 0 and "
                    "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    rows = rows.withColumn("vector", F.when(F.coalesce(usable, F.lit(False)), F.col("vector")))
    classes = stored(rows.where("vector is not null").groupBy("label", "vector")
                     .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "equal-vectors")
    nearest = classes.select("vec_id", "vector").mapInArrow(_describe(directions_for(classes.count())), "vec_id long, nearest array<int>")
    described = stored(classes.join(nearest, "vec_id").withColumn("dimensions", F.size("vector")), "described-vectors")
    listed = described.select("vec_id", "label", "dimensions", F.lit(1).alias("one"),
                              F.explode(F.slice(F.array_sort("nearest"), 1, NEAREST - SHARED + 1)).alias("pivot"))
    group = ["label", "dimensions", "pivot"]
    blocks = (split_blocks(listed, group, "one", "vec_id", BLOCK_VECTORS)
              .select("block", "pivot", "vec_id", "part", "across").join(described.select("vec_id", "vector", "nearest", "copies"), "vec_id")
              .repartition("block").sortWithinPartitions("block", "vec_id"))
    found = stored(blocks.mapInArrow(_link_counts(cosine), "vec_id long, links long, near long"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    labelled = (classes.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                        F.coalesce("component", "vec_id").alias("component")))
    return (rows.join(labelled, ["label", "vector"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
