"""Runs of repeated phrases against a plain search, on small made-up texts."""

import random

from lakestrata.llm.repeated_runs import WORDS, repeated_runs, run_digests

SCHEMA = "doc_id long, text string, runs string, collapsed string, start string"


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "b\ta a " * 9, "x y " * 30_000, "x y " * 30_000]
    for letters in ("a", "ab", "abc", "abcdefghijkl"):
        for _ in range(40):
            words = []
            while len(words) < rng.choice([3, 40, 150]):
                words += rng.choices(letters, k=rng.randint(1, 9)) * rng.randint(1, 7)
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)] + [(None, "q " * 8, "x", "x", "x")], SCHEMA)
    found = {r.doc_id: r for r in repeated_runs(docs).collect()}
    assert len(found) == len(texts) + 1 and [tuple(r) for r in found[None].runs] == [(0, 8, 1)]
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        wanted = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(r) for r in found[i].runs] == wanted
        dropped = {k for start, length, period in wanted for k in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_digests_name_the_run_with_most_copies(spark):
    texts = {1: "a b a b a b a b c c c c c c c", 2: "a a a a a a b b b b b b", 3: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_digests(repeated_runs(docs)).collect()}
    assert found == {1: (2, 8, 7, 1, 7000), 2: (2, 0, 6, 1, 6000), 3: (0, None, None, None, None)}


def test_no_documents(spark):
    assert run_digests(repeated_runs(spark.createDataFrame([], SCHEMA))).count() == 0
