"""Token alignment against a plain walk over both token lists, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakestrata.llm.token_alignment import alignment_measures
from lakestrata.llm.token_counts import byte_symbols

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, a string, n string, copies string, text_sha256 string"


def made_up_texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéßти🙂'.,-0129", k=rng.randint(1, 12))) for _ in range(200)]
    texts = [rng.choice([" ", " ", "  ", "\n", " \t"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    odd = [None, None, "", " ", "  a", "a  ", "\n", "a▁b", "<|endoftext|> <s> </s>", "don't  stop", "x" * 5000, " a\x1cb ́", "  a", "a \x1c b"]
    return texts + odd + texts[:5] + [texts[0]] * 4 + [" ".join(rng.choices(words, k=20_000))]


def plain_alignment(texts):
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    value = {symbol: byte for byte, symbol in byte_symbols().items()}
    aligned = []
    for text in texts:
        spaced = " " + (text or "")
        ids = (first.encode(spaced, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        a = [(i, bytes(value[c] for c in first.id_to_token(i))) for i in ids[0]]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i in ids[1] for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != spaced.encode() for side in (a, b)):
            aligned.append(None)
            continue
        links, groups, group, i, j, to_a, to_b = [], [], ([], []), -1, -1, 0, 0
        while i < len(a) - 1 or j < len(b) - 1:
            step_a, step_b = to_a <= to_b, to_b <= to_a
            if step_a:
                i, to_a = i + 1, to_a + len(a[i + 1][1])
                group[0].append(str(a[i][0]))
            if step_b:
                j, to_b = j + 1, to_b + len(b[j + 1][1])
                group[1].append(str(b[j][0]))
            links.append((a[i][0], b[j][0]))
            if to_a == to_b:
                groups.append("|".join(map(",".join, group)))
                group = [], []
        aligned.append((len(a), len(b), groups, links))
    return aligned


def test_alignment_equals_a_plain_walk(spark):
    texts = made_up_texts()
    aligned = plain_alignment(texts)
    assert sum(a is None for a in aligned) >= 4
    documents = Counter(pair for a in aligned if a for pair in set(a[3]))
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(most.get(a, 0), n)
    wanted = {i: (0, 0, 0, 0, 0, 0, "") if a is None else (
        a[0], a[1], len(a[2]), len(a[3]), sum(documents[p] == most[p[0]] for p in a[3]), sum(documents[p] for p in a[3]),
        hashlib.sha256(";".join(a[2]).encode()).hexdigest()) for i, a in enumerate(aligned)}
    docs = spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)
    for sent_pairs in (2_000_000, 50, 0):  # all pairs sent to the executors, some, none
        assert {r.doc_id: tuple(r)[1:] for r in alignment_measures(docs, *FILES, sent_pairs=sent_pairs).collect()} == wanted


def test_no_documents(spark):
    assert alignment_measures(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
