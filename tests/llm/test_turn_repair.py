"""Conversation repair against a search through all edits, on made-up turns with faults."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from carbonframe.llm import turn_repair


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def search(turns):
    """The cheapest edits, least in ASCII order, by trying edits in order of cost and letters."""
    found = faults(turns)
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, said = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(said)
        if (at, roles, audit) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles, audit))
        for role in ("user", "assistant"):
            if len(roles) < 2 * len(turns) + 2:
                heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role[0], (*said, f"{role}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, said))
            if found[at] not in ("blank", "duplicate"):
                more = 3 * (found[at] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + (role[:1] or "?"), (*said, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + more, audit + "R", at + 1, roles + new[0], (*said, f"{new}:{text}")))


def expected(rows):
    """What the report says of one conversation, from (turn, role, text) rows."""
    turns = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    found, numbers = faults(turns), {t for t, _, _ in turns if t is not None}
    cost, audit, said = search(turns)
    letters = [r[:1] for _, r, _ in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(found.count(name) for name in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])),
        cost, audit, hashlib.sha256(said.encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def conversations():
    """Short made-up conversations: all kinds of roles, faults, equal and missing turn numbers."""
    rng = random.Random(5)
    made = {}
    for conv_id in range(60):
        roles = rng.choice([("user", "assistant"), ("system", "user", "assistant", "assistant"), ("tool", "user", "system", None, "")])
        made[conv_id] = [
            (rng.choice([None, i, i, i + 2]), rng.choice(roles), rng.choice(["Yes.", "No!", f"cut {i}", f"Well {i}.\n", " ", "", None]))
            for i in range(rng.randint(1, 5))
        ]
    return made


def test_repairs_equal_a_full_search(spark, conversations):
    rows = [(c, t, r, x, "other") for c, turns in conversations.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    asked = spark.createDataFrame([(c,) for c in [*conversations, 99, None]], "conv_id long")
    got = {row[0]: tuple(row)[1:] for row in turn_repair.repair_report(turns, asked).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: expected(turns) for c, turns in conversations.items()} | {99: nothing, None: nothing}


def test_long_conversation_crosses_batches(spark):
    """One conversation of many batches: every third turn lacks its answer."""
    rows = [(1, 2 * i + k, role, f"Turn {i} {k}.") for i in range(15_000) for k, role in enumerate(("user", "assistant")) if k == 0 or i % 3]
    edits = turn_repair.repair_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7))
    report = turn_repair.report_repairs(edits).collect()[0]
    assert report["cost"] == 3 * 5000 and report["audit"] == "KIKKKK" * 5000 and report["gaps"] == 5000
    assert report["illegal"] == 5000


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(empty, empty).collect() == []
