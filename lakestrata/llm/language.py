"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import ship_package

ORDERS = 3
BITS = 16
BUCKETS = 1 << BITS
SLICE_CHARS = 1 << 20
MAX_LANGUAGES = 1000
_letters: list[np.ndarray] = []


def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or a blank for anything that is not a letter."""
    if not _letters:
        _letters.append(np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32))
    return _letters[0]


def ngram_buckets(texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of 1 to ``ORDERS`` characters, for runs of whole texts of bounded size.

    Yields the run's first and last+1 text, where each text begins, whether it has letters, and a
    row of buckets for each order. N-grams of blanks only, or reaching over a text's end, are in
    the extra bucket ``BUCKETS``.
    """
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) < SLICE_CHARS):
            size += len(texts[end]) + 1
            end += 1
        joined = "\0".join(texts[start:end]) + "\0"
        codes = letter_codes()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
        begins = np.r_[0, np.cumsum([len(t) + 1 for t in texts[start:end]])[:-1]]
        codes[np.r_[begins[1:], len(codes)] - 1] = 0
        lettered = np.maximum.reduceat(codes, begins) > 32
        rows = np.full((ORDERS, len(codes)), BUCKETS, np.int32)
        gram = np.zeros(len(codes), np.uint32)
        inside, blank = np.ones(len(codes), bool), np.ones(len(codes), bool)
        for k in range(ORDERS):
            last = np.zeros(len(codes), np.uint32)
            last[:len(codes) - k] = codes[k:]
            gram = (gram + last) * np.uint32(2654435761)
            gram ^= gram >> np.uint32(15)
            inside &= last != 0
            blank &= last == 32
            rows[k] = np.where(inside & ~blank, (gram * np.uint32(2246822519)) >> np.uint32(32 - BITS), BUCKETS)
        yield start, end, begins, lettered, rows
        start = end


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}

    def out() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            used = np.flatnonzero(counts[:BUCKETS])
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(counts[used])],
                                  ["lang", "bucket", "n"])
        held.clear()

    for batch in batches:
        langs, texts = np.array(batch.column(1).to_pylist(), object), batch.column(0).to_pylist()
        for start, end, begins, _, rows in ngram_buckets(texts):
            lengths = np.diff(np.r_[begins, rows.shape[1]])
            for lang in set(langs[start:end]):
                own = np.repeat(langs[start:end] == lang, lengths)
                held[lang] = held.get(lang, 0) + np.bincount(rows[:, own].ravel(), minlength=BUCKETS + 1)
        if len(held) > 64:
            yield from out()
    yield from out()


def train(labelled: DataFrame, smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Learn from all rows of ``labelled`` (``text``, ``lang``; null in either is skipped).

    Returns the languages and a matrix of log probabilities, one row per n-gram bucket and one
    column per language. The matrix's size depends on the number of languages alone; more than
    ``MAX_LANGUAGES`` are refused. All languages are taken as equally likely beforehand.
    """
    ship_package(labelled.sparkSession)
    counts = (labelled.select("text", "lang").where("text is not null and lang is not null")
              .mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    sums = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).limit(MAX_LANGUAGES + 1).collect()
    if len(sums) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages; the column 'lang' seems to hold something else")
    sums.sort(key=lambda row: row["lang"])
    weights = np.full((BUCKETS + 1, len(sums)), smoothing)
    for k, row in enumerate(sums):
        buckets, n = np.array(row["counts"], np.int64).reshape(-1, 2).T
        weights[buckets, k] += n
    weights = np.log(weights / weights[:BUCKETS].sum(axis=0))
    weights[BUCKETS] = 0
    return [row["lang"] for row in sums], weights.astype(np.float32)


def classify(texts: list[str], languages: list[str], weights: np.ndarray) -> pd.DataFrame:
    """Most probable language of each text and its probability; ``und`` and 0 where there are no letters."""
    names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
    if not languages:
        return pd.DataFrame({"lang_pred": names, "score": scores})
    for start, end, begins, lettered, rows in ngram_buckets(texts):
        logs = np.zeros((end - start, len(languages)))
        for k in range(len(languages)):
            column = weights[:, k]
            for row in rows:
                logs[:, k] += np.add.reduceat(column[row], begins, dtype=np.float64)
        best = logs.argmax(axis=1)
        share = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names[start:end] = np.where(lettered, np.array(languages, object)[best], "und")
        scores[start:end] = np.where(lettered, share, 0)
    return pd.DataFrame({"lang_pred": names, "score": scores})


def with_language(docs: DataFrame, languages: list[str], weights: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, read from the whole text.

    Null texts and texts without letters are ``und`` with score 0, as is everything if no language was
    learned. Columns of these names are replaced; all others stay.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast((languages, weights))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return classify([t or "" for t in texts], *model.value)

    return (docs.withColumn("_language", predict(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is in the fifth that training never sees, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn languages from four fifths of the labelled documents, and predict that of all.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. Returns one row for each input row: ``doc_id``,
    ``held_out``, ``lang_pred`` and ``score``. Predictions depend on the text alone.
    """
    model = train(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), *model).drop("text")
