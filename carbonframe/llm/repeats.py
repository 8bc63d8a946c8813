"""Sampled runs of windows: how repeated passages find each other without shuffling every window.

A window is ``width`` consecutive symbols (words or bytes) of one text. Its anchor is the piece of
``piece`` symbols inside it with the smallest hash, the leftmost of equals, so equal windows have equal
anchors at equal places. Neighbouring windows mostly share an anchor; a run is all windows of a text
that share one. One row per run, not per window, then looks for partners.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.llm.texts import apart, portions, stored

#: Stands for a missing doc_id: after all others.
NO_ID = (1 << 63) - 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOW = np.uint64((1 << 31) - 1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse to the powers 0 to ``n``, modulo 2**64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(2 * n + 1, base)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of polynomial hashes, whose low bits are weak."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


class Prefix:
    """Polynomial hashes of every stretch of ``codes`` from one pass of prefix sums."""

    def __init__(self, codes: np.ndarray) -> None:
        up, self.down = powers(len(codes))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of codes[start:end], wherever the stretch lies."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


class Runs(NamedTuple):
    """Runs of windows: the text's number, first window, count of windows, hashes of anchor and run."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    path: np.ndarray


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of each ``width`` values in a row, the leftmost of equals."""
    marked = (values & ~_LOW) | np.arange(len(values), dtype=np.uint64)
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.uint64((1 << 64) - 1))
    blocks[: len(values)] = marked
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(right[:n], left[width - 1 : width - 1 + n]) & _LOW).astype(np.int64)


def find_runs(codes: np.ndarray, lengths: np.ndarray, width: int, piece: int) -> tuple[Runs, Prefix]:
    """The runs of texts that lie end to end in ``codes``, in order; starts count from each text's begin."""
    prefix = Prefix(codes)
    none = np.zeros(0, np.int64)
    if len(codes) < width:
        return Runs(none, none, none, none, none), prefix
    ends = np.cumsum(lengths)
    at = np.arange(len(codes) - piece + 1)
    anchors = sliding_argmin(prefix.of(at, at + piece), width - piece + 1)
    text = np.repeat(np.arange(len(lengths)), lengths)[: len(anchors)]
    first = np.arange(len(anchors))
    whole = np.flatnonzero(first + width <= ends[text])
    anchors, text = anchors[whole], text[whole]
    if not len(whole):
        return Runs(none, none, none, none, none), prefix
    begins = np.concatenate([[0], np.flatnonzero((anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])) + 1])
    count = np.diff(np.append(begins, len(whole)))
    start, anchor, text = whole[begins], anchors[begins], text[begins]
    path = prefix.of(start, start + count + width - 1) ^ mix((anchor - start).astype(np.uint64) + _BASE)
    key = prefix.of(anchor, anchor + piece) >> np.uint64(16)
    return Runs(text, start - (ends - lengths)[text], count, key.view(np.int64), path.view(np.int64)), prefix


def spans(starts: np.ndarray, counts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """The stretches of symbols that the windows cover, joined where they touch or overlap."""
    merged: list[tuple[int, int]] = []
    for i in np.argsort(starts, kind="stable").tolist():
        begin, end = int(starts[i]), int(starts[i] + counts[i]) + width - 1
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def numbered(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id (null: the largest long, so such rows count as last), text as bytes and version.

    The version tells apart rows that share a doc_id but not their text. Columns to ``carry`` along go
    into the struct carried.
    """
    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(known.alias("doc_id"), F.shiftright(F.xxhash64(text), 33).cast("int").alias("version"), text.alias("text"), *([F.struct(*carry).alias("carried")] if carry else []))


def run_table(docs: DataFrame, encode: Callable[[bytes], np.ndarray], width: int, piece: int) -> DataFrame:
    """The runs of every text: doc_id, version, start, count, anchor, path, and whether the text has an
    equal run before (again)."""

    def run_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 1 << 19):
            codes = [encode(x) for x in batch.column("text").to_pylist()]
            runs, _ = find_runs(np.concatenate(codes), np.array([len(x) for x in codes]), width, piece)
            owner = pa.array(runs.text)
            ints = [pa.array(x.astype(np.int32)) for x in (runs.start, runs.count)]
            again = np.ones(len(runs.text), bool)
            again[np.unique(runs.path ^ mix(runs.text.astype(np.uint64)).view(np.int64), return_index=True)[1]] = False
            columns = [batch.column("doc_id").take(owner), batch.column("version").take(owner), *ints, *map(pa.array, (runs.anchor, runs.path, again))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "start", "count", "anchor", "path", "again"])

    return docs.mapInArrow(run_rows, "doc_id long, version int, start int, count int, anchor long, path long, again boolean")


def match_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that stand whole earlier, and runs that an earlier document may have in part.

    Both hold doc_id, version, start and count, the second also anchor and ``rivals``, the number of
    different runs around it, and both tell whether the text has an equal run before (again). The first also
    has runs that only the same text has before; ``earlier`` tells whether an earlier document has them.
    Around most anchors all runs are equal: there the first document owns them, and nothing else is
    compared. Of equal runs around other anchors only those of the first document are in the second table,
    so a group of copies counts once there.
    """
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("owner"), F.min("path").alias("low"), F.max("path").alias("high"))
    alike = F.col("low") == F.col("high")
    met = runs.join(apart(anchors.where("n > 1").drop("n"), "anchor"), "anchor").where(~alike | F.col("again") | (F.col("doc_id") > F.col("owner")))
    place = ["doc_id", "version", "start", "count", "again"]
    earlier = (F.col("doc_id") > F.col("owner")).alias("earlier")
    met = stored(met.select(*place, earlier, *[F.when(~alike, F.col(c)).alias(c) for c in ("anchor", "path")]), "runs")
    differing = met.where("anchor is not null")
    paths = differing.groupBy("anchor", "path").agg(F.min("doc_id").alias("first"))
    rivals = paths.groupBy("anchor").agg(F.count("*").alias("rivals"))
    judged = differing.join(apart(paths, "anchor", "path"), ["anchor", "path"])
    whole = met.where("anchor is null").unionByName(judged.where("doc_id > first").withColumn("earlier", F.lit(True)).select(met.columns))
    return whole.select(*place, "earlier"), judged.where("doc_id = first").join(rivals, "anchor").select(*place, "anchor", "rivals")


def pack_texts(texts: DataFrame) -> DataFrame:
    """``texts`` with each text compressed by itself, which makes joins move about a third less."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(map(squeeze, batch.column(at).to_pylist()), pa.binary()))

    return texts.mapInArrow(pack, texts.schema)


def unpack(text: bytes) -> bytes:
    """One text of ``pack_texts``."""
    return zstandard.decompress(text)


def by_document(windows: DataFrame, *columns: str) -> DataFrame:
    """One row per document and version with the list of its windows; a document bounds its list."""
    return windows.groupBy("doc_id", "version").agg(F.collect_list(F.struct(*columns)).alias("windows"))


def covering(windows: list[dict] | None, width: int) -> list[tuple[int, int]]:
    """``spans`` of a document's windows as ``by_document`` lists them."""
    if not windows:
        return []
    starts, counts = (np.array([w[k] for w in windows]) for k in ("start", "count"))
    return spans(starts, counts, width)
