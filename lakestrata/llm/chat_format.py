"""Writing conversations as training text: typed content parts, marked turns and a loss mask."""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.session import ship_package

LEARNED_ROLE = "assistant"
# What a text shares with the template's own marks gets a backslash in front, and so does a backslash.
MARK = re.compile(r"\\|###|</turn>|<(?=(?:image|audio|document) \d+>)")
WRITTEN_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.S)
PARTS = "array<struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"
ATTACHMENTS = "array<struct<kind: string, uri: string, start: long, tokens: long>>"
FORMATTED = f"conv_id long, turn long, formatted string, loss_start long, loss_end long, attachments {ATTACHMENTS}"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    return MARK.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and content of each turn in a formatted conversation, as they were before escaping."""
    for turn in WRITTEN_TURN.finditer(formatted):
        yield unescape(turn[1]), unescape(turn[2])


class ContentWriter:
    """Visits the parts of one turn in order and writes them as text with placeholders.

    Each attachment is noted with its place in the text and the number of tokens that will stand there
    once a model's encoder has expanded it: one for each patch of an image and each frame of a sound, and a
    fixed number for each page of a document.
    """

    def __init__(self, start: int = 0, patch: int = 28, frames_per_second: float = 25.0, tokens_per_page: int = 1024):
        self.patch, self.frames_per_second, self.tokens_per_page = patch, frames_per_second, tokens_per_page
        self.written: list[str] = []
        self.length = start
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        visitor = getattr(self, f"visit_{part['kind']}", None)
        if visitor is None:
            raise ValueError(f"unknown kind of content: {part['kind']}")
        visitor(part)

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def _attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "start": self.length, "tokens": tokens})
        self._write(f"<{part['kind']} {len(self.attachments)}>")

    def visit_text(self, part: dict) -> None:
        self._write(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / self.patch) * math.ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part["seconds"] or 0) * self.frames_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.tokens_per_page)


def text_part(text: Column) -> Column:
    """Content that consists of one text."""
    empty = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *(F.lit(None).cast(t).alias(c) for c, t in empty.items())))


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Write every turn of a conversation as training text, ``### role: content</turn>`` and a line end.

    ``turns`` needs ``conv_id``, ``turn`` (integers), ``role``, and either ``content``, an array of typed parts (see
    ``PARTS``; text, image, audio or document), or ``text``; other columns are ignored. Returns one row for each input row:
    ``conv_id``, ``turn``, ``formatted``, the characters of it from ``loss_start`` to ``loss_end`` from which a model learns (the
    content of assistant turns, else null), and the ``attachments`` with the place of each placeholder (``<image 1>``) in
    ``formatted`` and its expanded number of tokens. A conversation's text is that of its turns one behind another.
    Null text, content and roles count as empty. Repeated rows are written each.

    Marks of the template inside texts and roles are escaped, so that ``read_turns`` gives back what was written. Turns
    are written where they lie, so a conversation of any length is spread over the cluster.
    """
    ship_package(turns.sparkSession)
    content = F.col("content").cast(PARTS) if "content" in turns.columns else text_part(F.col("text"))
    attachments = pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("start", pa.int64()), ("tokens", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends, attached = [], [], [], []
            for role, parts in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                header = f"### {escape(role or '').replace(':', chr(92) + ':')}: "
                writer = ContentWriter(len(header))
                for part in parts or []:
                    writer.visit(part)
                texts.append("".join([header, *writer.written, "</turn>\n"]))
                starts.append(len(header) if role == LEARNED_ROLE else None)
                ends.append(writer.length if role == LEARNED_ROLE else None)
                attached.append(writer.attachments)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(starts, pa.int64()),
                                   pa.array(ends, pa.int64()), pa.array(attached, attachments)],
                                  ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])

    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", content.alias("content"))
            .mapInArrow(run, FORMATTED))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and condense each conversation to one comparable row.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line end, content, line end of each turn), ``loss_chars`` and
    ``loss_sha256`` (the text a model learns from, unescaped) and ``formatted_chars``. Turns come in the order of ``turn``,
    those with the same number in that of their text.

    A digest needs its turns in order, so one task reads a conversation. It streams the sorted turns
    and holds one batch of them, however long the conversation is.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current, seen = [], None, False
        for batch in batches:
            for conv_id, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if not seen or conv_id != current:
                    if seen:
                        done.append((current, n, turns.hexdigest(), chars, learned.hexdigest(), length))
                    current, seen, n, chars, length, turns, learned = conv_id, True, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, content in read_turns(text):
                    turns.update(f"{role}\n{content}\n".encode())
                    n += 1
                length += len(text)
                if start is not None:
                    content = unescape(text[start:end])
                    learned.update(content.encode())
                    chars += len(content)
            if len(done) > 10_000:
                yield _digest_rows(done)
                done = []
        if seen:
            yield _digest_rows([*done, (current, n, turns.hexdigest(), chars, learned.hexdigest(), length)])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, DIGESTS))


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    text, number = pa.string(), pa.int64()
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (number, number, text, number, text, number))],
                           ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
