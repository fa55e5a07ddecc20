"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.steps import numbered
from lakestrata.session import ship_package, stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
CACHED_WORDS = 1_200_000


class WordEncoder:
    """Token ids of texts, for tokenizers that never let a token span white space.

    Each distinct word is encoded by the tokenizer once and then remembered, as bytes. If the
    tokenizer lower-cases, so does the memory, unless that would spell a special token.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        settings = json.loads(definition)
        normalizer = settings.get("normalizer") or {}
        self.lowers = any(step["type"] == "Lowercase" for step in normalizer.get("normalizers", [normalizer]) if step)
        self.special = [token["content"].encode().lower() for token in settings.get("added_tokens", [])]
        self.known: dict[bytes, bytes] = {}

    def words(self, text: bytes) -> list[bytes]:
        """The words of a text, split at white space, in the form in which they are remembered."""
        lower = text.lower() if self.lowers else text
        return (text if any(token in lower for token in self.special) else lower).split()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        for start in range(0, len(texts), 500):
            split = [self.words(text) for text in texts[start:start + 500]]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            new = list(set().union(*split).difference(self.known))
            for at in range(0, len(new), 10_000):
                words = new[at:at + 10_000]
                encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
                self.known.update((w, array("I", e.ids).tobytes()) for w, e in zip(words, encoded))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


_encoders: dict[str, WordEncoder] = {}


def encoder_for(definition: str) -> WordEncoder:
    """The worker process's encoder for this tokenizer, with all words it has met."""
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def _pieces(definition, end_id: int, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in filter(len, batches):
            rows = []
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids += end
                for k in range(0, len(ids), 4 * capacity):
                    part = ids[k:k + 4 * capacity]
                    rows.append((doc_id, k // (4 * capacity), k // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths that leaves the least room in one sequence.

    The longest available piece is always part of it. A bit set holds the sums that the
    others can reach beside it; the search ends as soon as one fills the sequence.
    """
    lengths = sorted(counts, reverse=True)
    chosen, room = {lengths[0]: 1}, capacity - lengths[0]
    reached, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        if length > room:
            continue
        for _ in range(min(counts[length] - chosen.get(length, 0), room // length)):
            more = (reached | reached << length) & within
            if more == reached or reached >> room:
                break
            steps.append((length, reached))
            reached = more
        if reached >> room:
            break
    total = reached.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first number, first sequence, offset): where pieces of a length go, by their number.

    Each combination is used for as many sequences as the counts allow, so the plan's size
    depends on ``capacity`` and not on the number of pieces.
    """
    counts, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fullest_combination(counts, capacity)
        repeats = min(counts[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            for _ in range(n):
                plan.append((length, used[length], sequence, offset))
                used[length] += repeats
                offset += length
            counts[length] -= n * repeats
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def _places(plan: np.ndarray):
    keys = plan[:, 0] << 44 | plan[:, 1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, length << 44 | number, side="right") - 1
            yield pa.record_batch([*batch.columns[:5], pa.array(plan[at, 2] + number - plan[at, 1]), pa.array(plan[at, 3])],
                                  [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def packed_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` tokens as possible.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Each text, followed by
    ``end_id``, is one piece; only a longer one is cut, into full pieces and a rest. A null text
    counts as empty, so it is the single token ``end_id``. Returns per piece ``doc_id``, ``piece`` (from
    0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset``. Repeated rows are packed
    each, and a null doc_id stays null.

    ``tokenizer_file`` is a ``tokenizers`` JSON whose tokens never span white space. It is read on the
    driver and sent to the tasks.

    Packing is minimum bin slack over the histogram of lengths, which has at most ``capacity``
    entries however many documents there are. Pieces of equal length are then numbered in
    parallel, and the number gives each its place.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_pieces(definition, end_id, capacity), PIECES), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    return (numbered(pieces, "length", ["doc_id", "piece"], "number")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "number")
            .mapInArrow(_places(plan), PIECES + ", sequence_id long, offset long"))
