"""Counting byte-level BPE tokens with merges applied to all words at once."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import ship_package

# The split pattern of the byte-level tokenizer.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A blank before more white space: there a text can't be cut at its blanks.
LOOSE = regex.compile(r" \s")
CACHED_WORDS = 600_000
CACHED_CHARS = 32_000_000
LONG_WORD = 2048
NONE = np.iinfo(np.int32).max


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are shown as
    the characters from code 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class MergeCounter:
    """Token counts for a byte-level BPE vocabulary in ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocab = model["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self.symbols = np.array([vocab[c] for _, c in sorted(byte_symbols().items())], np.int32)
        special = [t["content"] for t in model.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}
        self.known_chars = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NONE)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each pre-token.

        All words lie in one ragged array. In each round every word applies its own lowest-ranked
        pair wherever it occurs; words without a mergeable pair are counted and leave the array.
        Words of more than ``LONG_WORD`` bytes are merged one by one.
        """
        counts = np.zeros(len(words), np.int64)
        for at in [k for k, word in enumerate(words) if len(word) > LONG_WORD]:
            counts[at] = self.merge_long(words[at])
        words = [word if len(word) <= LONG_WORD else b"" for word in words]
        symbols = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            rank = np.full(len(symbols), NONE, np.int32)
            inner = owner[1:] == owner[:-1]
            rank[:-1][inner] = self._rank(symbols[:-1][inner], symbols[1:][inner])
            least = np.minimum.reduceat(rank, starts)
            done = least == NONE
            counts[owner[starts[done]]] = lengths[done]
            hit = (rank == np.repeat(least, lengths)) & (rank != NONE)
            at = np.flatnonzero(hit)
            if len(at):
                run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
                place = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
                at = at[place % 2 == 0]  # in a run such as "aaaa" every second pair merges
                symbols[at] = self.merged[rank[at]]
            keep = ~np.repeat(done, lengths)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def merge_long(self, word: bytes) -> int:
        """Number of tokens of one pre-token, by the same merges in the same order.

        Its symbols are a linked list in arrays, and the places of each pair wait under its rank. A
        round applies the lowest rank at all its places and ranks only the pairs beside them again, so
        the work grows with the word's length, not with its length times the number of rounds.
        """
        end = len(word)
        symbols = np.r_[self.symbols[np.frombuffer(word, np.uint8)], np.int32(0)]
        before, after = np.arange(-1, end), np.arange(1, end + 2)
        rank = np.full(end + 1, NONE, np.int32)
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        ranks: list[int] = []

        def wait(places: np.ndarray) -> None:
            rank[places] = np.where(after[places] < end, self._rank(symbols[places], symbols[np.minimum(after[places], end)]), NONE)
            places = places[rank[places] != NONE]
            places = places[np.argsort(rank[places], kind="stable")]
            cuts = np.flatnonzero(np.diff(rank[places])) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(places)]):
                if start < stop:
                    least = int(rank[places[start]])
                    if least not in waiting:
                        heappush(ranks, least)
                    waiting[least].append(places[start:stop])

        left = end
        wait(np.arange(end))
        while ranks:
            least = heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(least)))
            at = at[rank[at] == least]
            if not len(at):
                continue
            run = np.flatnonzero(np.r_[True, after[at[:-1]] != at[1:]])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            gone = after[at]
            symbols[at], rank[gone] = self.merged[least], NONE
            after[at] = after[gone]
            before[after[at]] = at
            left -= len(at)
            beside = before[at]
            wait(np.union1d(beside[beside >= 0], at))
        return left

    def _learn(self, parts: set[str]) -> None:
        """Count the tokens of text parts not met before."""
        new = [p for p in parts if p not in self.known]
        split = [PATTERN.findall(p) for p in new]
        words = list({w for s in split for w in s})
        sizes = dict(zip(words, self.merge([w.encode() for w in words]).tolist()))
        self.known.update((p, sum(map(sizes.__getitem__, s))) for p, s in zip(new, split))
        self.known_chars += sum(map(len, new))

    def _parts(self, text: str) -> tuple[int, list[str]]:
        """Special tokens in a text, and parts whose tokens don't depend on what is around them."""
        pieces = self.special.split(text) if self.special and self.special.search(text) else [text]
        parts = []
        for piece in pieces:
            if LOOSE.search(piece):
                parts += PATTERN.findall(piece)
            elif piece:
                first, *rest = piece.split(" ")
                parts += [first] * bool(first)
                parts += [" " + r for r in rest]
        return len(pieces) - 1, parts

    def count(self, texts: list[str]) -> Iterator[int]:
        """Number of tokens of each text."""
        for start in range(0, len(texts), 500):
            split = [self._parts(t) for t in texts[start:start + 500]]
            if len(self.known) > CACHED_WORDS or self.known_chars > CACHED_CHARS:
                self.known.clear()
                self.known_chars = 0
            self._learn(set().union(*(parts for _, parts in split)))
            for special, parts in split:
                yield special + sum(map(self.known.__getitem__, parts))


_counters: dict[str, MergeCounter] = {}


def counter_for(definition: str) -> MergeCounter:
    """The worker process's counter for this vocabulary, with all words it has met."""
    if definition not in _counters:
        _counters[definition] = MergeCounter(definition)
    return _counters[definition]


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text and mark texts of more than ``limit``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row for each
    input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. A null text counts as empty,
    with no bytes and tokens. Special tokens are not added, but those written in a text count as one.

    ``tokenizer_file`` is the ``tokenizers`` JSON of a byte-level BPE without normalizer. It is read on
    the driver and sent to the tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(definition.value)
        for batch in batches:
            counts = list(counter.count([t or "" for t in batch.column(2).to_pylist()]))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), size, "text")
            .mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit))
