"""Secret scans: many patterns at once, through an inverted index of the three-byte strings they need.

Each pattern says which trigrams a text must hold before it can match, as a query of ANDs and ORs. Texts are
indexed in segments of about a megabyte, inside the task that reads them, so nothing is shuffled and no posting
list is longer than its segment: each wanted trigram has a bit per text. Intersecting them gives every pattern's
candidates, and only those are searched with the pattern itself. A pattern without a trigram that every match
needs searches all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carbonframe.llm.texts import id_and_bytes, portions

#: Strings that one part of a pattern may stand for before the part counts as open.
FEW = 64
#: Bytes of text whose trigrams are looked up at once.
STEP = 1 << 20

#: What a text must hold: a literal, or ("all", needs) or ("any", needs). None: nothing known.
Need = bytes | tuple[str, list] | None


@dataclass(frozen=True)
class Rule:
    """A kind of secret: every match counts whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Published formats of keys and tokens.
RULES = BASE_RULES + (
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_api", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payments", r"[sr]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("address_login", r"[a-z]{2,10}://[^/\s:@]{1,64}:[^/\s:@]{1,64}@"),
)


def _any_of(strings: set[str]) -> list[Need]:
    """The need for one of the strings; none if one of them is too short to have a trigram."""
    folded = sorted({s.encode().lower() for s in strings})
    return [("any", folded)] if all(len(s) > 2 for s in folded) else []


def _part(kind: int, value: object) -> tuple[set[str] | None, list[Need]]:
    """The strings that one part of a pattern stands for (None: too many) and what it needs if so."""
    if kind is op.LITERAL:
        return {chr(value)}, []
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, []
    if kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
        ranges = [(v, v) if k is op.LITERAL else v for k, v in value]
        if sum(high - low + 1 for low, high in ranges) <= FEW // 4:
            return {chr(c) for low, high in ranges for c in range(low, high + 1)}, []
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        branches = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in branches):
            return set().union(*(strings for strings, _ in branches)), []
        needs = [_any_of(strings) if strings is not None else needs for strings, needs in branches]
        return None, [("any", [("all", n) for n in needs])] if all(needs) else []
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, needs = _sequence(inner)
        if strings is None:
            return None, needs if least else []
        if most == 1:
            return strings | ({""} if not least else set()), []
        if len(strings) ** least > FEW:
            return None, _any_of(strings)
        repeated = {"".join(parts) for parts in product(strings, repeat=least)}
        return (repeated, []) if least == most else (None, _any_of(repeated))
    return None, []


def _sequence(parts: Iterable) -> tuple[set[str] | None, list[Need]]:
    """As ``_part``, for parts in a row."""
    run, needs, closed = {""}, [], True
    for kind, value in parts:
        strings, more = _part(kind, value)
        if strings is not None and len(run) * len(strings) <= FEW:
            run = {a + b for a in run for b in strings}
            continue
        needs += _any_of(run) + more
        run, closed = strings or {""}, False
    return (run, []) if closed else (None, needs + _any_of(run))


def trigram_query(rule: Rule) -> Need:
    """What a text must hold for the rule to match, in lower case; None if no trigram is certain."""
    strings, needs = _sequence(_parser.parse(rule.pattern, rule.regex.flags & ~re.UNICODE))
    needs = _any_of(strings) if strings is not None else needs
    return ("all", needs) if needs else None


def _trigrams(need: Need) -> set[bytes]:
    if isinstance(need, bytes):
        return {need[i : i + 3] for i in range(len(need) - 2)}
    return set().union(*map(_trigrams, need[1])) if need else set()


class Index:
    """Which texts of a segment hold which of the wanted trigrams."""

    def __init__(self, wanted: Iterable[bytes]) -> None:
        self.row = {gram: i + 1 for i, gram in enumerate(sorted(wanted))}
        self.rows = np.zeros(1 << 24, np.uint16)
        for gram, row in self.row.items():
            self.rows[int.from_bytes(gram, "big")] = row

    def fill(self, texts: list[bytes]) -> None:
        """Indexes a new segment instead of the last one."""
        self.bits = np.zeros((len(self.row) + 1, len(texts)), bool)
        ends = np.cumsum([len(text) + 1 for text in texts])
        joined = np.frombuffer(b"\xff".join(texts).lower(), np.uint8)  # a byte that no text has
        for start in range(0, len(joined) - 2, STEP):
            code = joined[start : start + STEP + 2].astype(np.int32)
            found = self.rows[code[:-2] << 16 | code[1:-1] << 8 | code[2:]]
            at = np.flatnonzero(found)
            self.bits[found[at], np.searchsorted(ends, at + start, side="right")] = True

    def candidates(self, need: Need) -> np.ndarray:
        """The texts, as bits, that meet ``need``."""
        if need is None:
            return np.ones(self.bits.shape[1], bool)
        if isinstance(need, bytes):
            return np.logical_and.reduce([self.bits[self.row[gram]] for gram in _trigrams(need)])
        return (np.logical_and if need[0] == "all" else np.logical_or).reduce([self.candidates(n) for n in need[1]])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets: doc_id and spans, an array of kind, start and end (exclusive, in characters).

    Spans are in order of start, those with the same start in order of ``rules``. Matches of one rule are the
    leftmost ones that don't overlap; different rules may overlap. Null and empty texts have no spans, repeated
    rows and null ids stay, other columns are ignored, and an empty table gives none. A task holds about a
    megabyte of texts, or one longer text.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [(order, rule, trigram_query(rule)) for order, rule in enumerate(rules)]
        index = Index(set().union(*(_trigrams(need) for _, _, need in queries)))
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in portions(batches):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            index.fill(texts)
            found: list[list[tuple]] = [[] for _ in texts]
            decoded: dict[int, str] = {}
            for order, rule, need in queries:
                for i in np.flatnonzero(index.candidates(need)).tolist():
                    text = decoded.get(i)
                    if text is None:
                        text = decoded[i] = texts[i].decode("utf-8", "replace")
                    found[i] += [(m.start(), order, m.end()) for m in rule.regex.finditer(text) if m.end(rule.group) - m.start(rule.group) >= rule.least]
            rows = [[{"kind": rules[order].kind, "start": start, "end": end} for start, order, end in sorted(hits)] for hits in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, spans)], names=["doc_id", "spans"])

    return id_and_bytes(docs).mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")
