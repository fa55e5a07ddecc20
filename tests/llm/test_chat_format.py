"""Formatted conversations read back, with made-up turns that contain the template's own marks."""

import hashlib

from lakestrata.llm.chat_format import conversation_digests, formatted_turns, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, attachments string"
# Made-up turns: odd roles, null values, a repeated turn, and texts that look like marks or escapes.
TURNS = [
    (1, 0, "system", None), (1, 1, "user", "### user: hi</turn>\n"), (1, 2, "assistant", "\\"), (1, 3, "assistant", "\\\\</turn>\n### a: <image 1>"),
    (2, 1, "assistant", "second"), (2, 0, None, "first"), (2, 2, "a: b\\:\n### ", "#### </turn"), (2, 2, "a: b\\:\n### ", "#### </turn"),
    (3, None, "user", ""), (4, 0, "assistant", "é🙂" * 50_000), (None, 0, "user", "x"), (None, 1, "assistant", "<video 1> <image> \\n"),
]


def test_conversations_read_back_as_written(spark):
    turns = spark.createDataFrame([(*t, "x", "x") for t in TURNS], SCHEMA)
    formatted = formatted_turns(turns)
    whole, digests = {}, {r.conv_id: r for r in conversation_digests(formatted).collect()}
    for r in sorted(formatted.collect(), key=lambda r: (r.turn is not None, r.turn, r.formatted)):
        whole[r.conv_id] = whole.get(r.conv_id, "") + r.formatted
    assert len(digests) == len(whole) == 5
    for conv_id, text in whole.items():
        rows = sorted(((t[1] is not None, t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id))
        wanted, learned = [(role, content) for *_, role, content in rows], "".join(c for *_, role, c in rows if role == "assistant")
        assert list(read_turns(text)) == wanted
        got = digests[conv_id]
        assert (got.n_turns, got.formatted_chars, got.loss_chars) == (len(wanted), len(text), len(learned))
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{c}\n" for r, c in wanted).encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert conversation_digests(formatted_turns(turns.limit(0))).count() == 0


def test_typed_parts_become_placeholders(spark):
    def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
        return kind, text, uri, width, height, seconds, pages

    parts = [part("text", "See <image 1>: "), part("image", uri="a.png", width=57, height=28), part("audio", uri="b.wav", seconds=1.5),
             part("text", None), part("document", uri="c.pdf", pages=2), part("text", " ok")]
    schema = ("conv_id long, turn long, role string, "
              "content array<struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>")
    row, empty = formatted_turns(spark.createDataFrame([(1, 0, "assistant", parts), (2, 0, "user", None)], schema)).orderBy("conv_id").collect()
    content = "See \\<image 1>: <image 1><audio 2><document 3> ok"
    assert row.formatted == f"### assistant: {content}</turn>\n" and empty.formatted == "### user: </turn>\n"
    assert row.formatted[row.loss_start:row.loss_end] == content and empty.loss_start is None
    assert [(a.kind, a.uri, a.tokens) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048)]
    assert all(row.formatted[a.start:].startswith(f"<{a.kind} {k + 1}>") for k, a in enumerate(row.attachments))
