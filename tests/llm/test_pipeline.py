"""The whole corpus pipeline on made-up documents with null, shared and repeated ids."""

import random
from collections import Counter

import corpus_pipeline


def test_no_document_is_lost_or_multiplied(spark, tmp_path):
    rng = random.Random(9)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)] for lang, letters in (("x", "abcdefg"), ("y", "nopqrst"))}
    rows = []
    for k in range(240):
        lang = rng.choice("xy")
        doc_id = None if k % 10 == 0 else 7 if k % 10 == 1 else 1000 + k  # null and shared ids
        rows.append((doc_id, " ".join(rng.choices(words[lang], k=rng.randint(60, 90))), lang, rng.choice(["a", "b", None]), "x", "y"))
    texts = {r[1] for r in rows}
    near = [(5000 + k, r[1] + " abc", *r[2:]) for k, r in enumerate(rows[:20])]
    odd = [(1, None, "x", "a", "x", "y"), (2, "", None, "a", "x", "y"), (3, "12 !?", "y", None, "x", "y")]
    rows += rows[20:60] * 3 + near + odd
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row string, digest string").write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    left = [r.text.removesuffix(" abc") for r in docs.collect()]
    assert sorted(left) == sorted(texts) and docs.columns == ["doc_id", "text", "lang", "source", "row", "digest"]

    mix = Counter((r.doc_id, r.text) for r in corpus_pipeline.weighted_mix(spark, docs, str(tmp_path)).collect())
    assert max(mix.values()) <= 2 and {t.removesuffix(" abc") for _, t in mix} <= texts
    taken, there = (sum(len(t.split()) * n for (_, t), n in c.items()) for c in (mix, Counter((r.doc_id, r.text) for r in docs.collect())))
    assert abs(taken - 1.5 * there) <= 3 * 46  # half a document for each of three sources

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {r.doc_id for r in packed} <= {r[0] for r in rows}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
