"""Repeated passages across documents by a compacted De Bruijn graph of words.

Every window of ``width`` words is an edge of the graph. Edges that follow one another without a branch
travel as one path: the runs of windows around one anchor. Where all documents continue alike, the path
stays one row; only around branches are edges looked at one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.llm.repeats import NO_ID, Prefix, by_document, covering, match_runs, numbered, pack_texts, run_table, unpack
from carbonframe.llm.texts import WORD, apart

#: Words that make an anchor; fewer are shared by chance more often, more give more rows.
PIECE = 5
_WORDS = re.compile(WORD.encode())


def word_codes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def cut_words(text: bytes, gone: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of the given ranges; white space around kept words stays."""
    at = [m.start() for m in _WORDS.finditer(text)] + [len(text)]
    kept, last = [], 0
    for begin, end in gone:
        kept.append(text[last : at[begin]])
        last = at[end]
    return b"".join([*kept, text[last:]])


def _edges(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The single edges of paths that branch, with the hash of their words."""

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, version, text, windows = (c[row].as_py() for c in batch.columns[:4])
                first = np.array([w["start"] for w in windows])
                count = np.array([w["count"] for w in windows])
                anchor = np.repeat(np.array([w["anchor"] for w in windows], np.int64), count)
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                edge = Prefix(word_codes(unpack(text))).of(start, start + width).view(np.int64)
                n = len(start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, doc_id)), pa.array(np.full(n, version, np.int32)), pa.array(start.astype(np.int32)), pa.array(anchor), pa.array(edge)],
                    names=["doc_id", "version", "start", "anchor", "edge"],
                )

    return edges


def _removal(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the words that their windows cover."""

    def removal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, windows in zip(*(c.to_pylist() for c in batch.columns[:3])):
                text, gone = unpack(text), covering(windows, width)
                removed = sum(end - begin for begin, end in gone)
                ranges = [{"first": a, "end": b} for a, b in gone]
                rows.append((None if doc_id == NO_ID else doc_id, len(text.split()), removed, ranges, cut_words(text, gone) if gone else text))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()})), pa.binary()]
            arrays = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, types)]
            names = ["doc_id", "n_words", "n_removed", "removed", "text", *batch.schema.names[3:]]
            yield pa.RecordBatch.from_arrays([*arrays, *batch.columns[3:]], names=names)

    return removal


def drop_repeated_passages(docs: DataFrame, width: int = 13, carry: Sequence[str] = ()) -> DataFrame:
    """Every document without the words that an earlier document also has in a passage.

    A word goes if it lies in ``width`` consecutive words that also start in a document with a smaller
    doc_id. Windows are judged on the input, not on what is left. Returns doc_id, n_words, n_removed,
    removed (ranges of word numbers) and text, the words kept with their white space; with ``carry``, also
    those columns of ``docs`` as the struct carried.

    A null text counts as empty. A null doc_id counts as last. Rows that share a doc_id are not compared
    with one another. Other columns are ignored.
    """
    texts = numbered(docs, carry)
    carried = [c for c in texts.columns if c == "carried"]
    kind = "".join(f", carried {texts.schema[c].dataType.simpleString()}" for c in carried)
    whole, partly = match_runs(run_table(texts, word_codes, width, PIECE))
    packed = pack_texts(texts)
    branching = by_document(partly.where("rivals > 1"), "start", "count", "anchor")
    edges = (
        packed.join(branching, ["doc_id", "version"])
        .select("doc_id", "version", "text", "windows", *carried)
        .mapInArrow(_edges(width), "doc_id long, version int, start int, anchor long, edge long")
    )
    owners = edges.groupBy("anchor", "edge").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = edges.join(apart(owners, "anchor", "edge"), ["anchor", "edge"]).where("doc_id > first").select("doc_id", "version", "start", F.lit(1).alias("count"))
    repeated = by_document(whole.where("earlier").select("doc_id", "version", "start", "count").unionByName(single), "start", "count")
    return (
        packed.join(repeated, ["doc_id", "version"], "left")
        .select("doc_id", "text", "windows", *carried)
        .mapInArrow(_removal(width), "doc_id long, n_words long, n_removed long, removed array<struct<first:long,end:long>>, text binary" + kind)
        .withColumn("text", F.col("text").cast("string"))
    )
