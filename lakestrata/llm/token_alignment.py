"""Aligning the tokens of two tokenizers over the same text, and counting which tokens meet."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.token_counts import byte_symbols
from lakestrata.session import ship_package, stored

# A single blank between two other characters: there both tokenizers begin a token.
BREAK = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED_BYTES = 200_000_000
# Pairs of token ids sent to every executor; 17 bytes each.
SENT_PAIRS = 2_000_000

ALIGNED = ("text_sha256 string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a array<int>, b array<int>, n array<int>")
MEASURED = ("text_sha256 string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long, "
            "a array<int>, b array<int>, n array<int>")


class Aligner:
    """Token groups and links of texts under a byte-level BPE (A) and a sentence-piece model (B).

    A text is cut at single blanks, where both tokenizers begin a token, so that each distinct part
    needs to be tokenized and aligned only once.
    """

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        value = {symbol: byte for byte, symbol in byte_symbols().items()}
        tokens = self.first.get_vocab()
        self.first_bytes = [b""] * (max(tokens.values()) + 1)
        for token, k in tokens.items():
            self.first_bytes[k] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
        pieces = [self.second.id_to_piece(k) for k in range(self.second.vocab_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the second tokenizer has pieces that go on behind a blank")
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (self.first_bytes, self.second_bytes)]
        self.known: dict[str, tuple[int, int, int, bytes, str] | None] = {}
        self.held = 0

    def _learn(self, parts: list[str]) -> None:
        """Tokenize and align text parts not met before; parts whose bytes a tokenizer changes are known as None."""
        spaced = [" " + p for p in parts]
        ids = [e.ids for e in self.first.encode_batch_fast(spaced, add_special_tokens=False)], self.second.encode(parts, num_threads=1)
        good = []
        for k, text in enumerate(spaced):
            text = text.encode()
            if all(b"".join(map(tokens.__getitem__, side[k])) == text for tokens, side in zip((self.first_bytes, self.second_bytes), ids)):
                good.append(k)
            else:
                self.known[parts[k]] = None
        if not good:
            return
        flat = [np.array([i for k in good for i in side[k]], np.int64) for side in ids]
        ends = [np.cumsum(size[tokens]) for size, tokens in zip(self.sizes, flat)]
        cuts = np.intersect1d(*ends, assume_unique=True)
        links = np.union1d(*ends)
        pairs = flat[0][np.searchsorted(ends[0], links)] << 32 | flat[1][np.searchsorted(ends[1], links)]
        group = [np.searchsorted(cuts, e) for e in ends]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        last = [e == cuts[g] for e, g in zip(ends, group)]
        marks = np.concatenate([np.where(last[0], "|", ","), np.where(last[1], ";", ",")])[order].tolist()
        written = [f"{i}{mark}" for i, mark in zip(np.concatenate(flat)[order].tolist(), marks)]
        borders = np.cumsum([len(spaced[k].encode()) for k in good])
        at = [np.r_[0, np.searchsorted(e, borders, side="right")].tolist() for e in (*ends, cuts, links)]
        for place, k in enumerate(good):
            (a, to_a), (b, to_b), (g, to_g), (link, to_link) = (side[place:place + 2] for side in at)
            entry = to_a - a, to_b - b, to_g - g, pairs[link:to_link].tobytes(), "".join(written[a + b:to_a + to_b])
            self.known[parts[k]] = entry
            self.held += 300 + 2 * len(parts[k]) + len(entry[3]) + len(entry[4])

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, bytes, str]]:
        """Tokens of A and B, groups, links (A id shifted by 32 bits plus B id) and the groups' ids of each text."""
        split = [BREAK.split(t) if t else [] for t in texts]
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        new = list(set().union(*split).difference(self.known))
        for start in range(0, len(new), 10_000):
            self._learn(new[start:start + 10_000])
        for parts in split:
            entries = list(map(self.known.__getitem__, parts))
            if not entries or None in entries:
                yield 0, 0, 0, b"", ""
            else:
                a, b, g, links, groups = zip(*entries)
                yield sum(a), sum(b), sum(g), b"".join(links), "".join(groups)[:-1]


_aligners: dict[tuple[str, bytes], Aligner] = {}


def aligner_for(definition: str, model: bytes) -> Aligner:
    """The worker process's aligner for these tokenizers, with all text parts it has met."""
    if (definition, model) not in _aligners:
        _aligners[definition, model] = Aligner(definition, model)
    return _aligners[definition, model]


def _lists(ends: np.ndarray, *values: np.ndarray) -> list[pa.ListArray]:
    offsets = pa.array(np.r_[0, ends], pa.int32())
    return [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in values]


def aligned_texts(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Tokenize each distinct text with both tokenizers and align the tokens.

    Returns per distinct text ``text_sha256``, ``copies`` (rows that have it), the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links, a digest of the groups, and its distinct links: token ids ``a`` and ``b`` and
    how often they meet (``n``).
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        tokenizers = spark.sparkContext.broadcast((first.read(), second.read()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(*tokenizers.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                rows, links = [], []
                for a, b, groups, pairs, written in aligner.align(batch.column(1).to_pylist()):
                    rows.append((a, b, groups, len(pairs) // 8, hashlib.sha256(written.encode()).hexdigest() if a else ""))
                    links.append(np.unique(np.frombuffer(pairs, np.int64), return_counts=True))
                distinct = np.concatenate([pairs for pairs, _ in links])
                lists = _lists(np.cumsum([len(pairs) for pairs, _ in links]), distinct >> 32, distinct & 0xFFFFFFFF, np.concatenate([n for _, n in links]))
                counts = [pa.array(c, pa.string() if k == 4 else pa.int64()) for k, c in enumerate(zip(*rows))]
                yield pa.record_batch([batch.column(0), batch.column(2), *counts, *lists],
                                      ["text_sha256", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "n"])

    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("copies"))
    return texts.select(F.sha2("text", 256).alias("text_sha256"), "text", "copies").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of token ids meets, and whether no other pair of the same A id meets in more."""
    links = aligned.select("copies", F.explode(F.arrays_zip("a", "b")).alias("pair"))
    counts = stored(links.groupBy("pair.a", "pair.b").agg(F.sum("copies").alias("documents")), "token-pairs")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _measure(frequent):
    """Sum up the links of each text whose pair is among the frequent ones, and hand the others on."""
    names = ["text_sha256", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, best = frequent.value
        for batch in batches:
            lists = [batch.column(batch.schema.get_field_index(c)) for c in "abn"]
            ends = np.cumsum(np.diff(lists[0].offsets.to_numpy()))
            a, b, n = (c.flatten().to_numpy().astype(np.int64) for c in lists)
            pair = a << 32 | b
            at = np.searchsorted(keys[:-1], pair)
            hit = keys[at] == pair
            sums = [np.diff(np.r_[0, np.cumsum(np.where(hit, n * by[at], 0))][np.r_[0, ends]]) for by in (best, documents)]
            rest = _lists(np.r_[0, np.cumsum(~hit)][ends], a[~hit], b[~hit], n[~hit])
            yield pa.record_batch([*(batch.column(batch.schema.get_field_index(c)) for c in names), *map(pa.array, sums), *rest],
                                  [*names, "n_best", "count_sum", "a", "b", "n"])
    return run


def alignment_measures(docs: DataFrame, byte_level_file: str, piece_file: str, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """How two tokenizers' tokens align in each whole text, and how usual its token pairs are in all documents.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Tokens A come from the byte-level
    BPE in ``byte_level_file`` (``tokenizers`` JSON) on a blank and the text, tokens B from the sentence-piece model in
    ``piece_file``, which puts the blank there itself. Special tokens written in a text are plain text. Returns one row for
    each input row: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` (stretches between places where both
    end a token), ``n_links`` (token pairs that overlap), ``n_best`` (links whose pair occurs in as many documents as any
    pair of its A id), ``count_sum`` (over the links, documents that have the pair) and ``groups_sha256``, the digest
    of all groups as ``a1,a2|b1;a3|b2``. A text that is null or empty, or which a tokenizer alters, has no tokens: all numbers
    are 0 and the digest is empty. Repeated rows count as documents of their own.

    Each distinct text is shuffled and aligned once, however many copies it has. Pairs found in many documents are sent to
    all executors, at most ``sent_pairs`` of them; the links of rarer ones are joined with their counts.
    """
    spark = docs.sparkSession
    aligned = stored(aligned_texts(docs, byte_level_file, piece_file), "aligned-texts")
    counts = stored(pair_counts(aligned), "token-pair-counts")
    magnitude = F.length(F.bin("documents"))
    least, total = 65, 0
    for bits, pairs in sorted(counts.groupBy(magnitude).count().collect(), reverse=True):
        total += pairs
        if total > sent_pairs:
            break
        least = bits
    sent = counts.where(magnitude >= least).select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "documents", "best").toArrow()
    keys, documents, best = (sent.column(k).to_numpy().astype(np.int64) for k in range(3))
    order = np.argsort(keys)
    frequent = spark.sparkContext.broadcast((np.r_[keys[order], -1], np.r_[documents[order], 0], np.r_[best[order], 0]))
    measured = stored(aligned.mapInArrow(_measure(frequent), MEASURED), "aligned-measures")
    if total > sent_pairs:
        links = measured.select("text_sha256", F.explode(F.arrays_zip("a", "b", "n")).alias("link")).select("text_sha256", "link.*")
        rare = (links.join(counts.where(magnitude < least), ["a", "b"]).groupBy("text_sha256")
                .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("rare_best"), F.sum(F.col("n") * F.col("documents")).alias("rare_sum")))
        measured = (measured.join(rare, "text_sha256", "left")
                    .withColumn("n_best", F.col("n_best") + F.coalesce("rare_best", F.lit(0)))
                    .withColumn("count_sum", F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
            .join(measured, "text_sha256")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
