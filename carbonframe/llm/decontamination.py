"""Benchmark passages in training text, found by spaced seeds and verified with substitutions.

A seed hashes some words of a short stretch and ignores the others, so words that were swapped at ignored
places change nothing. Where a document and a benchmark item share a seed, the words around it are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.llm.repeats import Prefix, mix
from carbonframe.llm.texts import id_and_bytes, portions

#: Places that each seed looks at. Two swapped words in any ten or more leave at least one seed whole, as
#: does one in eight or nine; the last mask is for eight words whose first or last was swapped.
MASKS = ((0, 1, 2, 3, 7), (0, 2, 4, 5, 7), (0, 3, 4, 6, 7), (1, 2, 3, 4, 5, 6))
SPAN = 8
#: Words of an overlap (a shorter item counts whole) and the share of them that must be equal.
OVERLAP, EQUAL = 13, 0.8
#: Benchmark words that are compared in one pass over the documents; more take further passes.
PASS_WORDS = 2_000_000
_MARKS = b"".join(bytes([b]) for b in range(33, 127) if not chr(b).isalnum())
_FACTORS = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)


def word_codes(text: bytes | None) -> np.ndarray:
    """A hash per word; case of A-Z and ASCII punctuation don't count."""
    words = (text or b"").translate(None, _MARKS).lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For each mask, the seed at every place."""
    n = len(codes) - SPAN + 1
    for number, mask in enumerate(MASKS):
        total = np.full(max(n, 0), number, np.uint64)
        for place in mask if n > 0 else ():
            total += codes[place : place + n] * _FACTORS[place]
        yield mix(total)


class Items(NamedTuple):
    """Benchmark items end to end: ids, words, begin of each item, sorted seeds with their places, a table
    of the seeds' first 22 bits, and for each length under ``SPAN`` the sorted hashes of such items with
    their numbers."""

    ids: list[int]
    codes: np.ndarray
    begins: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    table: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list[tuple[int, bytes | None]]) -> Items:
        parts = [word_codes(text) for _, text in rows]
        begins = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)
        found = [(s, np.arange(len(s)) + b) for x, b in zip(parts, begins) for s in seeds(x)]
        keys, places = (np.concatenate(x) if found else np.zeros(0, np.uint64) for x in (list(zip(*found)) or [[], []]))
        order = np.argsort(keys, kind="stable")
        table = np.zeros(1 << 22, bool)
        table[(keys >> np.uint64(42)).astype(np.int64)] = True
        codes, sizes, short = np.concatenate([*parts, np.zeros(0, np.uint64)]), np.diff(begins), {}
        prefix = Prefix(codes)
        for size in range(1, SPAN):
            if len(numbers := np.flatnonzero(sizes == size)):
                hashes = prefix.of(begins[numbers], begins[numbers] + size)
                by_hash = np.argsort(hashes, kind="stable")
                short[size] = hashes[by_hash], numbers[by_hash]
        return cls([i for i, _ in rows], codes, begins, keys[order], places[order].astype(np.int64), table, short)


def short_overlaps(codes: np.ndarray, items: Items) -> Iterator[tuple[int, tuple[int, int, int]]]:
    """The items under ``SPAN`` words that stand in the words as they are, like ``overlaps``."""
    prefix = Prefix(codes) if items.short else None
    for size, (hashes, numbers) in items.short.items():
        at = np.arange(max(len(codes) - size + 1, 0))
        distinct, first = np.unique(prefix.of(at, at + size), return_index=True)
        low, high = (np.searchsorted(hashes, distinct, side) for side in ("left", "right"))
        for i in np.flatnonzero(high > low).tolist():
            for item in numbers[low[i] : high[i]].tolist():
                yield item, (size, size, int(first[i]))


def overlaps(codes: np.ndarray, items: Items) -> dict[int, tuple[int, int, int]]:
    """For each item (by number) that the words overlap: equal words, words compared and first word."""
    diagonals: set[tuple[int, int]] = set()
    for found in seeds(codes):
        at = np.flatnonzero(items.table[(found >> np.uint64(42)).astype(np.int64)])
        low, high = (np.searchsorted(items.seeds, found[at], side) for side in ("left", "right"))
        for place, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            for there in items.places[a:b].tolist():
                item = int(np.searchsorted(items.begins, there, "right")) - 1
                diagonals.add((item, place - there + int(items.begins[item])))
    best: dict[int, tuple[int, int, int]] = dict(short_overlaps(codes, items))
    for item, shift in diagonals:
        text = items.codes[items.begins[item] : items.begins[item + 1]]
        width = min(OVERLAP, len(text))
        begin, end = max(0, -shift), min(len(text), len(codes) - shift)
        if end - begin < width:
            continue
        same = np.concatenate([[0], np.cumsum(text[begin:end] == codes[begin + shift : end + shift])])
        equal = same[width:] - same[:-width]
        if equal.max() >= EQUAL * width:
            best[item] = max(best.get(item, (0, 0, 0)), (int(equal.max()), width, begin + shift + int(equal.argmax())))
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents overlap: doc_id, item_id, equal_words, compared_words, first_word.

    An overlap is ``OVERLAP`` words in a row (a shorter item: all its words) of which a share of ``EQUAL``
    or more are the same words at the same places. Items under ``SPAN`` words must be there word for word.
    Null and empty texts match nothing. Repeated rows give repeated results; other columns are ignored.

    The benchmark is sent to the tasks in portions of at most ``PASS_WORDS`` words, one pass over the
    documents for each, so its size never decides whether a task has room for it.
    """
    source, table = id_and_bytes(docs), benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text"))
    words = table.agg(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    passes = int(words // PASS_WORDS) + 1

    def scan(items: Items) -> DataFrame:
        def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema({k: pa.int64() for k in ("doc_id", "item_id", "equal_words", "compared_words", "first_word")})
            for batch in portions(batches):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                    rows += [(doc_id, items.ids[k], *found) for k, found in sorted(overlaps(word_codes(text), items).items())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], schema=schema)

        return source.mapInArrow(scanned, "doc_id long, item_id long, equal_words long, compared_words long, first_word long")

    found = None
    for number in range(passes):
        part = table.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        leaks = scan(Items.of([tuple(r) for r in part.collect()]))
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame, shortest: int = SPAN) -> DataFrame:
    """The rows of ``docs`` whose doc_id has no overlap of ``shortest`` or more words with the benchmark.

    Texts have a few words in common with an item by chance, so an item of one common word would otherwise
    remove most of them.
    """
    leaking = find_leaks(docs, benchmark).where(F.col("compared_words") >= shortest).select(F.col("doc_id").alias("_leaking_id")).distinct()
    return docs.join(leaking, docs["doc_id"].eqNullSafe(leaking["_leaking_id"]), "left_anti")
