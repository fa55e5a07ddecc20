"""Finding stretches of text that repeat one phrase over and over, and collapsing them to one copy."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import ship_package

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = "array<struct<start: long, length: long, period: long>>"
# Every difference modulo 13 occurs between two of these residues.
MODULUS, COVER = 13, (0, 1, 3, 9)
# Words that one search covers at least, if there are as many, and word pairs that it looks up at once.
SEARCHED_WORDS, LOOKED_UP = 500_000, 2_000_000


class CommonExtensions:
    """Answers how many words two positions of a text have in common from there on.

    ``codes`` numbers the words. Each text in it must end with a code that occurs nowhere else. Only the
    suffixes at a difference cover's positions are sorted. Any two positions reach two of them after the
    same few words, and from there on the smallest common prefix between their neighbours in sorted order answers.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = np.concatenate([codes, np.zeros(2 * MODULUS, codes.dtype)]).astype(np.int64)
        positions = np.arange(len(codes))
        self.sampled = positions[np.isin(positions % MODULUS, COVER)]
        self.slot = np.zeros(len(codes) + 1, np.int64)
        self.slot[self.sampled] = np.arange(len(self.sampled))
        shifts = [[next(d for d in range(MODULUS) if (a + d) % MODULUS in COVER and (b + d) % MODULUS in COVER)
                   for b in range(MODULUS)] for a in range(MODULUS)]
        self.shift = np.array(shifts)
        levels = self._sort()
        self.least = [self._neighbours(levels)]
        while 2 ** len(self.least) <= len(self.sampled):
            last, half = self.least[-1], 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _refine(self, rank: np.ndarray, following: np.ndarray, tied: np.ndarray) -> np.ndarray:
        """Order tied suffixes by what follows; returns those still tied. A rank is the first place of its group."""
        order = np.lexsort((following, rank[tied]))
        tied, following = tied[order], following[order]
        groups = rank[tied]
        place = np.arange(len(tied))
        new_group = np.r_[True, groups[1:] != groups[:-1]]
        new_part = new_group | np.r_[True, following[1:] != following[:-1]]
        first = np.maximum.accumulate(np.where(new_group, place, 0))
        part = np.maximum.accumulate(np.where(new_part, place, 0))
        rank[tied] = groups + part - first
        alone = new_part & np.r_[new_part[1:], True]
        return tied[~alone]

    def _sort(self) -> list[np.ndarray]:
        """Sort the sampled suffixes; returns their ranks by the first 13, 26, 52, ... words."""
        rank, tied = np.zeros(len(self.sampled), np.int64), np.arange(len(self.sampled))
        for k in range(MODULUS):
            if len(tied):
                tied = self._refine(rank, self.codes[self.sampled[tied] + k], tied)
        levels, reach = [rank.copy()], MODULUS
        while len(tied):
            tied = self._refine(rank, levels[-1][self.slot[self.sampled[tied] + reach]], tied)
            levels.append(rank.copy())
            reach *= 2
        self.rank = rank
        return levels

    def _neighbours(self, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each sorted suffix has in common with the one before it."""
        order = np.empty(len(self.sampled), np.int64)
        order[self.rank] = self.sampled
        left, right = order[:-1], order[1:]
        common = np.zeros(len(left), np.int64)
        for k in reversed(range(len(levels))):
            same = levels[k][self.slot[left + common]] == levels[k][self.slot[right + common]]
            common[same] += MODULUS * 2 ** k
        going = np.arange(len(left))
        while len(going):
            going = going[self.codes[left[going] + common[going]] == self.codes[right[going] + common[going]]]
            common[going] += 1
        return np.r_[0, common]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Common words from each ``left`` and its ``right`` on, which must be different positions."""
        shift = self.shift[left % MODULUS, right % MODULUS]
        common, going = np.zeros(len(left), np.int64), np.arange(len(left))
        for k in range(MODULUS):
            going = going[(shift[going] > k) & (common[going] == k)]
            going = going[self.codes[left[going] + k] == self.codes[right[going] + k]]
            common[going] = k + 1
        met = np.flatnonzero(common == shift)
        a, b = (self.rank[self.slot[side[met] + shift[met]]] for side in (left, right))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp((high - low + 1).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            common[met[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - 2 ** k + 1])
        return common


def find_runs(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, copies: int, words: int) -> np.ndarray:
    """Rows (start, end, period) of all maximal runs, sorted by start and period.

    The texts lie one behind another in ``codes``, each with a code of its own behind it. A run repeats its
    smallest period at least ``copies`` (3 or more) times and has ``words`` words. For each period q, only every
    q-th position of a text is compared with the one q words on. A run contains such a position within its first q words.
    """
    extension = CommonExtensions(codes)
    found, hits, held = [], [], 0

    def look_up() -> None:
        at, first, q = (np.concatenate(column) for column in zip(*hits))
        ahead = extension(at, at + q)
        long = ahead >= (copies - 2) * q
        at, first, q, ahead = at[long], first[long], q[long], ahead[long]
        before = np.maximum(at - q, first)
        opens = (at == first) | (extension(before, before + q) < at - before)  # no earlier position is in the same run
        at, first, q, ahead = at[opens], first[opens], q[opens], ahead[opens]
        low, high = np.maximum(at - q + 1, first), at.copy()
        while np.any(low < high):
            middle = (low + high) // 2
            reaches = extension(middle, middle + q) >= at - middle
            low, high = np.where(reaches, low, np.minimum(middle + 1, high)), np.where(reaches, middle, high)
        found.append(np.stack([high, at + ahead + q, q], 1))
        hits.clear()

    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    for q in range(1, int(lengths[0]) // copies + 1 if len(lengths) else 0):
        several = np.searchsorted(-lengths, -copies * q, side="right")
        steps = (lengths[:several] - 1) // q
        first = np.repeat(starts[:several], steps)
        at = first + q * (np.arange(len(first)) - np.repeat(np.cumsum(steps) - steps, steps))
        same = codes[at] == codes[at + q]
        at, first = at[same], first[same]
        if len(at):
            hits.append((at, first, np.full(len(at), q)))
            held += len(at)
        if held > LOOKED_UP:
            look_up()
            held = 0
    if hits:
        look_up()
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    size = runs[:, 1] - runs[:, 0]
    runs = runs[(size >= copies * runs[:, 2]) & (size >= words)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    if len(runs):  # a run also has every multiple of its period
        runs = runs[np.r_[True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[str]], copies: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of all texts, counted from their own starts, the number of runs of each text, and which words stay."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    known = pa.array([w for t in texts for w in t], pa.large_string()).dictionary_encode()
    codes = np.insert(known.indices.to_numpy().astype(np.int64), ends, len(known.dictionary) + np.arange(len(texts)))
    starts = ends - lengths + np.arange(len(texts))
    runs = find_runs(codes, starts, lengths, copies, words)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    stays = np.delete(np.cumsum(change)[:-1] == 0, starts + lengths)
    rows = np.stack([runs[:, 0] - starts[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    return rows, np.bincount(owner, minlength=len(texts)), stays


def repeated_runs(docs: DataFrame, copies: int = 4, words: int = 6) -> DataFrame:
    """Find every run of a repeated phrase in each whole text, and the text with one copy of each phrase left.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Words are runs of anything but
    space, tab and line breaks. A run is a stretch of words whose smallest period (words that far apart are
    identical) fits into it ``copies`` times or more, which has at least ``words`` words, and which no word
    beside it continues. Returns one row for each input row: ``doc_id``, ``runs`` (word number of the ``start``,
    ``length`` and ``period`` in words, by start and then period) and ``collapsed``, the words that lie in no run
    behind its first period, joined by one space. A null or empty text has no runs and collapses to an empty
    text. Repeated rows are searched each.

    Texts are searched where they lie, without a shuffle, and memory grows with the longest text.
    """
    if copies < 3:
        raise ValueError("a run must hold at least three copies of its phrase")
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                texts, total, end = [], 0, start
                while end < batch.num_rows and total < SEARCHED_WORDS:
                    texts.append(WORDS.findall(batch.column(1)[end].as_py() or ""))
                    total += len(texts[-1])
                    end += 1
                runs, counts, stays = _search(texts, copies, words)
                ends = np.cumsum([len(t) for t in texts])
                collapsed = [" ".join(compress(t, stays[e - len(t):e]) if n else t) for t, e, n in zip(texts, ends, counts)]
                fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), fields)
                yield pa.record_batch([batch.column(0).slice(start, end - start), lists, pa.array(collapsed, pa.string())],
                                      ["doc_id", "runs", "collapsed"])
                start = end

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Condense the result of ``repeated_runs`` to one comparable row per document.

    Returns ``doc_id``, ``n_runs``, the ``start``, ``length`` and ``period`` of the run with the most copies of its
    phrase (then the smallest start and period), ``exponent_milli`` (its copies in thousandths, rounded down), and SHA-256
    digests of all runs and of the collapsed text. Without a run, the four values of the run are null.
    """
    def better(best, run):
        left, right = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (left > right), run).otherwise(best)  # runs come by start, then period

    best = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), better)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.*", F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
