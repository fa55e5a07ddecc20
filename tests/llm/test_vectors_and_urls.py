"""Embedding search against brute force, and URL rules, on small made-up rows."""

import numpy as np

from lakestrata.llm import url_filter, vector_duplicates


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 64))
    vectors = np.concatenate([base, *(base[:20] + rng.standard_normal((20, 64)) * s for s in (0.05, 0.1, 0.15, 0.2)), base[:5]])
    labels = [int(i % 3 == 0) for i in range(20)] * 7
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 64, 0), (902, [float("nan")] * 64, 0), (903, rows[0][1], None), (904, [1.0, 2.0], 0), (905, [], 0)]
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.array(labels[:len(rows)])[:, None] == np.array(labels[:len(rows)]))
    wanted = linked.sum(axis=1) - 1
    links = {r.vec_id: r.n_links for r in found}
    assert len(found) == len(rows) + len(odd) and all(links[i] <= wanted[i] for i in range(len(rows)))
    assert sum(links.values()) >= 0.9 * wanted.sum() > 50
    assert all(r.n_links == 0 and r.kept for r in found if r.vec_id >= 900)


def test_components_hold_when_lists_are_split(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, 32))
    vectors = np.concatenate([np.repeat(centres, [200, 60, 30, 5, 2, 1], axis=0), rng.standard_normal((60, 32))])
    vectors += rng.standard_normal(vectors.shape) * 0.02
    order = rng.permutation(len(vectors))
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(
        [(i, vectors[k].tolist(), 1, "x") for i, k in enumerate(order)], "vec_id long, embedding array<double>, label int, pivot string")).collect()
    unit = vectors[order] / np.linalg.norm(vectors[order], axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (row.sum() - 1, row.argmax()) for i, row in enumerate(linked)}
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_comparisons_stay_level_as_the_table_grows():
    rng = np.random.default_rng(6)
    compared = []
    for size in (10_000, 100_000):
        vectors = rng.standard_normal((size, 32))
        close = vectors[:500] / np.linalg.norm(vectors[:500], axis=1, keepdims=True)
        aside = rng.standard_normal(close.shape)
        aside -= (aside * close).sum(axis=1, keepdims=True) * close
        copies = 0.98 * close + np.sqrt(1 - 0.98 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
        directions = vector_duplicates.directions_for(size)
        nearest, near_copies = (vector_duplicates.nearest_pivots(v, directions) for v in (vectors, copies))
        shared = (nearest[:500, :, None] == near_copies[:, None, :]).sum(axis=(1, 2))
        assert (shared >= vector_duplicates.SHARED).mean() > 0.97
        lists = np.unique(np.sort(nearest, axis=1)[:, :vector_duplicates.NEAREST - vector_duplicates.SHARED + 1], return_counts=True)[1]
        compared.append((lists.astype(float) ** 2).sum() / size)
    assert compared[1] < 1.5 * compared[0], compared


def test_longest_rule_decides(spark):
    urls = ["HTTP://A.Example.ORG/es/1?x", "http://example.org/en/12", "http://example.org/fr/", "https://notexample.org/es/1",
            "http://a.com/de/1#/fr/", "http://a.com", "a.com/fr/1", None, "http://b.net/x://y/z?q"]
    found = url_filter.url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in found] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("example.org", "/fr/", "org/"),
        ("notexample.org", "/es/1", "org/"), ("a.com", "/de/1", "com/de/"), ("a.com", "", None), ("", "", None), ("", "", None),
        ("b.net", "/x://y/z", None)]
    assert [r.verdict for r in found][:5] == ["block", "block", "allow", "allow", "block"]
    assert {r.verdict for r in found} == {"allow", "block"}


def test_templates_learn_from_their_own_host(spark):
    # Made-up labels: one host is blocked below /x, another isn't labelled at all.
    rows = [("a", f"/x/t{k}/p", 1) for k in range(40)] + [("a", f"/y/t{k}", 0) for k in range(40)] + [("a", "/x/new/p", None), ("b", "/x/t1/p", None), ("b", "/1/2/3/4/5/6", None), ("b", "", None)]
    urls = url_filter.path_templates(spark.createDataFrame(rows, "host string, path string, bad int"))
    found = {(r.host, r.template): (r.blocked_share, r.n_labels) for r in url_filter.template_purity(urls, 0.2, 10.0).collect()}
    assert found["a", "/x/*/p"][0] > 0.8 and found["a", "/y/*"][0] < 0.2 and found["a", "/y/*"][1] == 80
    assert {share for (host, _), (share, _) in found.items() if host == "b"} == {0.2}
    assert ("b", "/*/*/*/*/5/6") in found


def test_no_pages_give_no_verdicts(spark):
    assert url_filter.url_verdicts(spark.createDataFrame([], "page_id long, url string, host string")).count() == 0
