"""Chat formatting: typed content parts become one marked text per turn, with a loss mask.

A conversation's text is its turns' texts in order. Control strings inside contents are escaped with a
backslash after their first character, so marks can be told from contents and undone exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that this template or other common ones read as marks.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<|image|>", "<|audio|>", "<|document|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Tokens that a placeholder stands for, for each unit: image tile, second of audio, page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

_CONTROL = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

#: The type of the ``parts`` column: text parts have text, others a reference and a size in units.
PARTS = "array<struct<type:string,text:string,ref:string,units:int>>"


def escape(text: str) -> str:
    """``text`` with a backslash (one more, if some are there) inside every control string."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return _ESCAPED.sub("", text)


class Flattener:
    """Visits content parts in order; collects text with placeholders, attachments and their tokens."""

    def __init__(self) -> None:
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        """Adds one part; a type without a method of its own is an error."""
        getattr(self, f"visit_{part['type'] or 'text'}")(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(escape(part["text"] or ""))

    def _attach(self, part: dict) -> None:
        tokens = TOKENS_PER_UNIT[part["type"]] * max(part["units"] or 1, 1)
        self.text.append(f"<|{part['type']}|>")
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens})

    visit_image = visit_audio = visit_document = _attach


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn as marked text: conv_id, turn, formatted, loss_start, loss_chars, attachments, attached_tokens.

    ``turns`` has conv_id, turn, role and parts (see ``PARTS``). The loss mask covers the contents of
    assistant turns: ``loss_chars`` characters of ``formatted`` from ``loss_start``. Null roles, parts and
    texts count as empty. One row per turn, so a conversation of any length stays spread over tasks;
    repeated rows stay; other columns are ignored.
    """

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, lengths, attached = [], [], [], []
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
                content = Flattener()
                for part in parts or []:
                    if part:
                        content.visit(part)
                head, body = f"<|turn|>{escape(role or '')}<|text|>", "".join(content.text)
                texts.append(f"{head}{body}<|end|>")
                starts.append(len(head))
                lengths.append(len(body) if role == "assistant" else 0)
                attached.append(content.attachments)
            kind = pa.list_(pa.struct({"type": pa.string(), "ref": pa.string(), "tokens": pa.int32()}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(texts, pa.string()), pa.array(starts, pa.int32()), pa.array(lengths, pa.int32()), pa.array(attached, kind)],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_chars", "attachments"],
            )

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("parts").cast(PARTS))
    return rows.mapInArrow(
        render,
        "conv_id long, turn long, formatted string, loss_start int, loss_chars int, attachments array<struct<type:string,ref:string,tokens:int>>",
    ).withColumn("attached_tokens", F.aggregate("attachments", F.lit(0), lambda n, a: n + a["tokens"]))


def text_part(text: Column) -> Column:
    """A plain text as the only part of a content."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("units")))


class _Reader:
    """Reads one conversation's formatted turns and adds up what its row says."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.n, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, masked: int) -> None:
        for role, text in _TURN.findall(formatted):
            self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self.n += 1
        learned = unescape(formatted[start : start + masked])
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.n, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_turns`` says of each conversation, for checking it against the input.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (all text under the loss mask), formatted_chars. Turns are read in order of turn; those
    with the same number in order of their text. A conversation streams through one task, which holds a
    turn at a time.
    """
    schema = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Reader | None = None
        for batch in batches:
            rows = []
            for conv_id, text, start, masked in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    rows += [now.row()] if now else []
                    now = _Reader(conv_id)
                now.add(text, start, masked)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema=schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_chars").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def check_round_trip(turns: DataFrame) -> DataFrame:
    """Formats plain turns (conv_id, turn, role, text) and returns what ``read_back`` finds in the output."""
    return read_back(format_turns(turns.withColumn("parts", text_part(F.col("text")))))
