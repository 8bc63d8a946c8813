"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie. Where it has no way on, a node's failure link leads to the node that is reached
after giving off the pieces matched so far; how many those are is computed in advance, so pieces are
counted without being built.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carbonframe.llm.texts import id_and_bytes, portions

#: Words whose counts a Python worker remembers.
REMEMBERED = 500_000


def read_vocabulary(rank_file: str) -> list[bytes]:
    """The pieces of a rank file: a base64 piece and its number on each line, in that order."""
    with open(rank_file, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class Automaton:
    """Counts the pieces of greedy longest match over ``vocabulary``; a byte without a piece counts as one."""

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.next: list[dict[int, int]] = [{}]
        ends = set()
        for piece in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            ends.add(node)
        self.fail, self.popped = [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if node in ends:
                        self.popped[node] = 1
                        continue
                    at, popped = self.fail[parent], self.popped[parent]
                    while byte not in self.next[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    self.fail[node], self.popped[node] = self.next[at][byte], popped
            level = below

    def count(self, text: bytes) -> int:
        """The number of pieces of ``text``."""
        step, fail, popped = self.next, self.fail, self.popped
        node = n = 0
        for byte in text:
            while byte not in step[node]:
                n += popped[node]
                node = fail[node]
            node = step[node][byte]
        while node:
            n += popped[node]
            node = fail[node]
        return n


class Counts(dict):
    """Remembers the counts of words, each with a space before it."""

    def __init__(self, automaton: Automaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        n = self[word] = self.automaton.count(b" " + word)
        return n


def count_tokens(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text.

    Words are runs of anything but ASCII white space; each is matched greedily with one space before it,
    which marks pieces that begin a word. Null and empty texts have no tokens. Repeated rows each get a
    row; other columns are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counts(Automaton(vocabulary))
        for batch in portions(batches):
            words, tokens = [], []
            for text in batch.column(1).to_pylist():
                found = (text or b"").split()
                words.append(len(found))
                tokens.append(sum(map(counts.__getitem__, found)))
                if len(counts) > REMEMBERED:
                    counts.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return id_and_bytes(docs).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
