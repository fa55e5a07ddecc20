"""Corpus operators against plain Python on small made-up documents, odd ones included."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakestrata.llm import exact_duplicates, language, licenses, mixing, near_duplicates, packing, sharding, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, component string, length string, part string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    for base in texts[:12]:  # near copies with a few words changed
        for _ in range(4):
            copy = base.split()
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[:9] + [None, None, "", " \n\t ", "one", "One", "a b c d", "don't  stop\n\n \tnow   x", "<|endoftext|> A<|ENDOFTEXT|>",
                          "aaaaaaaaaaaaaaaaaaaaaaa", "123 456!? …", "x" * 3000, " ".join(rng.choices(words, k=9000)), "\u00a0a\x1cb \u0301"]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", "", None]), 1, "x", "x", "x", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_brute_force(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        w = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = dict(zip(sets, sets))
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    wanted = {i: (len(sets[i]), label[i]) for i in sets}
    assert len(set(label.values())) < len(label) - 20
    for size in (250_000, 400):  # groups searched whole, and part by part
        found = near_duplicates.near_duplicate_groups(docs, block_shingles=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == wanted
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    wanted = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    found = exact_duplicates.exact_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == wanted
    assert exact_duplicates.exact_duplicate_groups(empty).count() == 0


def test_packing_places_every_token_once(docs, rows, empty):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    wanted = {}
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 2048):
            part = np.array(ids[k:k + 2048], "<u4")
            wanted[doc_id, k // 2048] = (k, len(part), zlib.crc32(part.tobytes()))
    found = packing.packed_pieces(docs, tokenizer_file("word_bpe_49k.json")).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == wanted
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048
    assert len(sequences) <= math.ceil(sum(r.length for r in found) / 2048) + 1
    assert packing.packed_pieces(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_token_counts_match_the_tokenizer(docs, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert found == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}


def test_long_words_are_counted_like_short_ones():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts.MergeCounter(file.read())
    tokenizer, rng = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), random.Random(2)
    words = ["a" * 5001, "ab" * 2000, "".join(rng.choices("ACGT", k=50_000)), "".join(rng.choices("aeilnrstß", k=20_000)), "-=" * 1500]
    assert list(counter.count(words)) == [len(tokenizer.encode(w, add_special_tokens=False).ids) for w in words]
    short = ["".join(rng.choices("aeilnrst"[:rng.randint(1, 8)], k=rng.randint(1, 300))).encode() for _ in range(200)]
    assert [counter.merge_long(w) for w in short] == counter.merge(short).tolist()


def test_shards_hold_nearly_equal_sizes(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abc äß", k=rng.randint(0, 400))) for _ in range(3000)] + ["hot text " * 20] * 3000 + [None] * 3
    found = sharding.sharded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4).collect()
    loads, homes = defaultdict(int), defaultdict(set)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        loads[r.shard] += r.size
        homes[texts[r.doc_id] or ""].add(r.shard)
    mean = sum(loads.values()) / 4
    assert len(loads) == 4 and all(abs(load - mean) < 0.01 * mean for load in loads.values())
    # Only the text whose copies outweigh a shard is spread.
    assert [text for text, shards in homes.items() if len(shards) > 1] == ["hot text " * 20]


def test_light_texts_stay_whole_beside_a_heavy_one(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_BITS", 2)
    monkeypatch.setattr(sharding, "CELLS", 4)
    texts = ["heavy" * 50] * 400 + [f"light {k % 40}" for k in range(400)]
    found = sharding.sharded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=3).collect()
    homes = defaultdict(set)
    for r in found:
        homes[texts[r.doc_id]].add(r.shard)
    assert len(found) == 800 and [text for text, shards in homes.items() if len(shards) > 1] == ["heavy" * 50]


def test_shards_are_even_and_keep_equal_texts_together(docs, rows, empty):
    found = sharding.sharded(docs, shards=3).collect()
    texts, slots, homes = {r[0]: r[1] or "" for r in rows}, defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for text, h in homes.items() if len(text) < 20_000)
    assert sharding.sharded(empty).count() == 0


def test_mix_meets_targets(docs, rows, empty):
    sizes = {i: len(WORDS.findall(t or "")) for i, t, *_ in rows}
    found = mixing.mixed(docs).collect()
    taken, target = defaultdict(int), {}
    sources = {r[0]: r[3] for r in rows}
    for r in found:
        assert r["size"] == sizes[r.doc_id] and r.taken <= 2 * r["size"] and r.taken == sum(d.words for d in r.draws)
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert len(found) == len(rows) and all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns
    texts, drawn = {r[1] for r in rows}, defaultdict(int)
    for r in copies.collect():  # whole documents only
        assert r.text in texts
        drawn[r.source] += len(WORDS.findall(r.text))
    largest = {s: max(sizes[i] for i in sizes if sources[i] == s) for s in target}
    assert all(abs(drawn[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert mixing.mixed(empty).count() == 0


def test_language_is_learned_from_labelled_rows(spark, empty):
    # Made-up languages: each has letters of its own.
    rng = random.Random(3)
    rows = [(i, "".join(rng.choices({"x": "abcd ", "y": "cdef "}[lang], k=80)), lang) for i in range(200) for lang in [rng.choice("xy")]]
    rows += [(500, None, "x"), (501, "", None), (502, "12 !?", "y")]
    found = {r.doc_id: r for r in language.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    tested = [i for i, _, _ in rows[:200] if found[i].held_out]
    assert len(tested) > 20 and all(found[i].lang_pred == rows[i][2] for i in tested)
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (500, 501, 502))
    assert language.document_languages(empty).count() == 0


def test_licenses_need_their_sentences_in_order(spark):
    rights, notice = licenses.NOTICES["MIT"][2]
    texts = ["No mark before\nReleased under the MIT License.\nMore", f"{rights}\n\n{notice}", f"{notice} {rights}",
             f"Intro. {rights.replace(' copy, ', ' copy,' + chr(10))} {notice}", "the MIT License is short", None, ""]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [["MIT"], ["MIT"], [], ["MIT"], [], [], []]


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def in_layouts(notice):
    """A notice below a made-up copyright line: as plain text, without a blank line, and as comments."""
    text = f"Copyright (C) 2021 Some Body\n\n{notice}\n"
    return [text, text.replace("\n\n", "\n", 1), "".join(f"# {line}".rstrip() + "\n" for line in text.splitlines()),
            "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in text.splitlines()) + " */\nint x;", text.replace("\n", "\r\n")]


def test_official_notices_are_found_in_every_layout(spark):
    wanted = [(text, [name]) for name, notice in (("Apache-2.0", APACHE), ("GPL-3.0", GPL), ("MIT", MIT)) for text in in_layouts(notice)]
    rows = [(i, text) for i, (text, _) in enumerate(wanted)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [names for _, names in wanted]


def test_common_notices_and_identifiers_are_found(spark):
    long_line = "Copyright (c) 2020 " + "many holders " * 40
    texts = {
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1"],
        " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.": ["GPL-2.0"],
        f"{long_line}\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:": ["BSD"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-only\n#include <a.h>": ["GPL-2.0"],
        "Copyright 2020 A Name. All rights reserved.": ["all-rights-reserved"],
        "MIT\n\nISC": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit("clash"))
    assert [r.licenses for r in licenses.license_notices(rows).orderBy("doc_id").collect()] == list(texts.values())
    assert licenses.license_notices(rows.where("false")).count() == 0
