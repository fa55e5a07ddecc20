"""Spreading documents over shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.steps import numbered
from lakestrata.session import stored

CELL_BITS = 16
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 128


def ring(shards: int) -> list[tuple[int, int]]:
    """Places of all virtual nodes, clockwise, each with its shard."""
    def place(name: str) -> int:
        return int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "big")

    return sorted((place(f"{shard}/{node}"), shard) for shard in range(shards) for node in range(VIRTUAL_NODES))


def place_cells(loads: dict[int, int], shards: int, slack: float = 0.0001) -> dict[int, int]:
    """Give each cell of the ring to the next virtual node clockwise whose shard has room for it.

    A shard's room is its equal share of the whole load plus ``slack``. Heavy cells go first, so
    that light ones even out what they leave. A cell that fits nowhere goes to the emptiest shard.
    """
    nodes = ring(shards)
    places = [place for place, _ in nodes]
    room = dict.fromkeys(range(shards), sum(loads.values()) / shards * (1 + slack))
    home = {}
    for cell, load in sorted(loads.items(), key=lambda item: (-item[1], item[0])):
        at = bisect_left(places, cell << (64 - CELL_BITS))
        fits = (nodes[(at + k) % len(nodes)][1] for k in range(len(nodes)))
        shard = next((s for s in fits if room[s] >= load), None)
        home[cell] = shard = max(room, key=lambda s: (room[s], -s)) if shard is None else shard
        room[shard] -= load
    return home


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal size, equal texts together.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row for each input row:
    ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has none), ``text_crc32`` (null counts
    as empty), ``law`` (always ``bytes``: shards have nearly equal sums of size), ``shard`` from 0,
    ``slot`` (place in the shard, without gaps from 0) and ``grown_shard`` (always null: under this law a
    document's shard depends on the load as well).

    A text's hash is its place on the ring. The ring's 65,536 cells are placed as wholes, from
    their summed sizes, so the driver holds a table of fixed size. Equal texts share a cell. A cell
    too heavy for a whole shard is broken up over all cells: its texts move as wholes, and only the rows of a
    text whose copies alone outweigh a shard are separated, by ``doc_id``.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.xxhash64(text)
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), digest.alias("digest"),
                              F.shiftrightunsigned(digest, 64 - CELL_BITS).cast("int").alias("cell")), "sizes")
    loads = {row["cell"]: row["load"] for row in rows.groupBy("cell").agg(F.sum("size").alias("load")).collect()}
    share = sum(loads.values()) / shards
    heavy = [cell for cell, load in loads.items() if load > share]
    if heavy:
        texts = rows.where(F.col("cell").isin(heavy)).groupBy("digest").agg(F.sum("size").alias("load"))
        alone = [row["digest"] for row in texts.where(F.col("load") > share).collect()]  # fewer than there are shards
        mover = F.when(F.col("digest").isin(alone), F.xxhash64("doc_id", "cell")).otherwise(F.xxhash64("digest"))
        rows = rows.withColumn("cell", F.when(F.col("cell").isin(heavy), F.pmod(mover, F.lit(CELLS)).cast("int")).otherwise(F.col("cell")))
        loads = {row["cell"]: row["load"] for row in rows.groupBy("cell").agg(F.sum("size").alias("load")).collect()}
    home = place_cells(loads, shards)
    table = pa.table({"cell": pa.array(home.keys(), pa.int32()), "shard": pa.array(home.values(), pa.int32())})
    placed = rows.join(F.broadcast(docs.sparkSession.createDataFrame(table)), "cell")  # at most CELLS rows
    return (numbered(placed, "shard", ["doc_id"], "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
