"""Conversation repair: the cheapest edits that make a conversation alternate between user and assistant.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Roles count by their first letter. Every edit has a letter and a price:

- K, keep a turn: 0
- R, give it the role that fits (user or assistant): 3
- D, delete it: 4
- I, insert an empty turn of the role that fits: 3

Blank turns and turns said before must go; one that breaks off costs 3 more unless it goes. Of equally cheap
edits, those whose letters come first in ASCII order win.

One shuffle brings each conversation together, in order of turn. Rows then stream through a task twice: from the
last turn to the first, which finds the best edit of each turn for every state the turns before it may leave, and
from the first to the last, which follows those edits. Between the two, Spark's sort holds the back pointers (four
letters a turn) and spills them, so a task holds one batch, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonframe.llm.texts import SPACE, WORD

#: States between turns: nothing said yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that each state's fitting role leads to, and the states that a kept turn's letter joins.
FITTING = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
#: What is left to pay after the last turn, by state.
AT_END = (0, 6, 3, 0)

EDITS = "conv_id long, turn long, was string, fault string, edit string, role string, text string, cost int"


@cache
def best_edits(letter: str, fault: str, ahead: tuple[int, ...]) -> tuple[str, tuple[int, ...]]:
    """The best next edit in each state before a turn, and what each state still costs from there.

    ``ahead`` holds the costs after the turn. Costs are counted from the cheapest state, so that few
    different ones occur and most calls are answered from memory.
    """
    best = []
    for state in range(4):
        options = [(COSTS["D"] + ahead[state], "D")]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED if fault == "truncated" else 0
            options.append((COSTS["R"] + more + ahead[FITTING[state]], "R"))
            if (state, letter) in KEPT:
                options.append((COSTS["K"] + more + ahead[KEPT[state, letter]], "K"))
        best.append(min(options))
    for _ in range(3):  # insertions in a row: two at most are of use
        best = [min(best[state], (COSTS["I"] + best[FITTING[state]][0], "I")) for state in range(4)]
    least = min(cost for cost, _ in best)
    return "".join(edit for _, edit in best), tuple(cost - least for cost, _ in best)


def _ordered(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition, last turn first, with each turn's fault."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("was"), text.alias("text"))
    # Dealing by conversation first also serves the window, so that texts are shuffled once.
    same = Window.partitionBy("conv_id", "was", "text").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(~F.col("text").rlike(WORD), "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{SPACE}*\z"), "truncated")
        .otherwise("")
    )
    seen = rows.repartition("conv_id").withColumn("nth", F.row_number().over(same))
    last_first = [F.desc_nulls_last("turn"), F.desc("was"), F.desc("text"), F.desc("nth")]
    return seen.withColumn("fault", fault).sortWithinPartitions("conv_id", *last_first).drop("nth")


def _look_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to rows that come last turn first the best edits by state, and their number from the end."""
    now, number, ahead = object(), 0, AT_END
    for batch in batches:
        edits, numbers = [], []
        for conv_id, was, fault in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "was", "fault"))):
            if conv_id != now:
                now, number, ahead = conv_id, 0, AT_END
            choice, ahead = best_edits(was[:1] if was[:1] in ("s", "u", "a") else "", fault, ahead)
            number += 1
            edits.append(choice)
            numbers.append(number)
        yield batch.append_column("edits", pa.array(edits, pa.string())).append_column("number", pa.array(numbers, pa.int64()))


def _follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose turns come in order with their ``edits``."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("was", pa.string()), ("fault", pa.string()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int32())])
    state = START
    for batch in batches:
        rows: list[tuple] = []

        def insert(conv_id: int | None) -> None:
            nonlocal state
            state = FITTING[state]
            rows.append((conv_id, None, None, None, "I", ROLES[state], "", COSTS["I"]))

        for conv_id, turn, was, text, fault, edits, number in zip(*(column.to_pylist() for column in batch.columns)):
            while edits[state] == "I":
                insert(conv_id)
            edit = edits[state]
            cost = COSTS[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit == "D":
                rows.append((conv_id, turn, was, fault, edit, None, None, cost))
            else:
                state = KEPT[state, was[:1]] if edit == "K" else FITTING[state]
                rows.append((conv_id, turn, was, fault, edit, was if edit == "K" else ROLES[state], text, cost))
            if number == 1:
                while AT_END[state]:
                    insert(conv_id)
                state = START
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)] if rows else [pa.array([], field.type) for field in schema], schema=schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Returns a row per edit: conv_id, turn
    and was (number and role before; null if inserted), fault (blank, duplicate, truncated or empty; the first
    that applies), edit (its letter), role and text (after; null if deleted) and cost. Rows of a conversation
    stand next to each other in one partition.

    Turns are read by number, nulls first, those with the same number by role and text; repeated rows are
    duplicates. Null roles and texts count as empty, and rows without conv_id as one conversation. An empty
    table gives none.
    """
    decided = _ordered(turns).mapInArrow(_look_back, "conv_id long, turn long, was string, text string, fault string, edits string, number long")
    return decided.sortWithinPartitions("conv_id", F.desc("number")).mapInArrow(_follow, EDITS)


class _Report:
    """Adds up one conversation's edits."""

    def __init__(self, conv_id: int | None) -> None:
        self.counts = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        self.audit: list[str] = []
        self.first = self.last = self.before = None
        self.distinct = 0
        self.digest, self.any = hashlib.sha256(), False

    def add(self, turn: int | None, was: str | None, fault: str | None, edit: str, role: str | None, text: str | None, cost: int) -> None:
        self.counts["cost"] += cost
        self.audit.append(edit)
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            if self.before is not None and self.before + was[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.before = was[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.any else ''}{role}:{text}".encode())
            self.any = True

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.counts | {"gaps": gaps, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def report_repairs(edits: DataFrame) -> DataFrame:
    """A row per conversation of ``repair_turns``, which must come as that returns it, not reordered.

    conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and truncated turns;
    illegal (neighbouring turns whose roles can't follow each other); cost; audit (the edits' letters); and
    repaired_sha256 (of the repaired turns as role:text lines).
    """
    schema = pa.schema([*((name, pa.int64()) for name in _Report(None).counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Report | None = None
        for batch in batches:
            rows = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now.counts["conv_id"] != conv_id:
                    rows += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(*edit)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema=schema)

    return edits.mapInArrow(add_up, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``report_repairs`` for every conv_id of ``conversations``; those without turns cost nothing."""
    found = report_repairs(repair_turns(turns))
    every = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    joined = every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    return joined.select(F.col("_id").alias("conv_id"), *[F.coalesce(name, empty.get(name, F.lit(0).cast("long"))).alias(name) for name in found.columns if name != "conv_id"])
