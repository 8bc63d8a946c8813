"""Repeated byte strings within and across documents by a hash-compared suffix sort.

Only suffixes near anchors that occur more than once are sorted. Two suffixes are compared by a binary
search for their common extension on prefix hashes, so a comparison takes the logarithm of its length;
equal neighbours are then compared byte by byte, which rules out hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.llm.repeats import NO_ID, Prefix, by_document, covering, match_runs, mix, numbered, pack_texts, run_table, unpack
from carbonframe.llm.texts import apart

#: Bytes that make an anchor.
PIECE = 32
#: Different surroundings of one anchor that are sorted together; further ones form further blocks.
BLOCK = 2048
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_codes(text: bytes) -> np.ndarray:
    """A 64-bit code per byte."""
    return _CODES[np.frombuffer(text, np.uint8)]


def common_extension(prefix: Prefix, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """How many symbols, up to ``depth``, the suffixes at ``a`` and ``b`` have in common."""
    n = np.zeros(len(a), np.int64)
    step = 1 << (depth.bit_length() - 1)
    while step:
        longer = n + step
        fits = np.flatnonzero(longer <= depth)
        x, y = a[fits] + n[fits], b[fits] + n[fits]
        same = fits[prefix.of(x, x + step) == prefix.of(y, y + step)]
        n[same] = longer[same]
        step >>= 1
    return n


def sort_suffixes(data: np.ndarray, prefix: Prefix, at: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """An order of the suffixes ``at`` by group, then by their first ``depth`` symbols; equal ones keep theirs.

    A mergesort from the bottom up, for all groups at once: each suffix finds its place in the
    neighbouring run by binary search.
    """
    order = np.argsort(group, kind="stable")
    begins = np.concatenate([[0], np.flatnonzero(np.diff(group[order])) + 1])
    sizes = np.diff(np.append(begins, len(order)))
    base, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    width = 1
    while (live := np.flatnonzero(size > width)).size:
        rank, most, own = live - base[live], size[live], order[live]
        run = rank // width
        low = np.minimum((run ^ 1) * width, most)
        high, begin = np.minimum(low + width, most), low.copy()
        right = run % 2 == 1
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = at[order[base[live][open_] + middle]], at[own[open_]]
            n = common_extension(prefix, a, b, depth)
            equal = n >= depth
            n[equal] = 0
            before = np.where(equal, right[open_], data[a + n] < data[b + n])
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        merged = order.copy()
        merged[base[live] + run // 2 * 2 * width + rank % width + low - begin] = own
        order, width = merged, 2 * width
    return order


def _contexts(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The bytes around anchors whose surroundings differ."""

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "version", "start", "anchor", "block", "blocks", "text"]
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, version, text, windows = (c[row].as_py() for c in batch.columns)
                text, n = unpack(text), len(windows)
                columns = [pa.array([w[k] for w in windows], t) for k, t in (("start", pa.int32()), ("anchor", pa.int64()), ("block", pa.int32()), ("blocks", pa.int32()))]
                parts = pa.array([text[w["start"] : w["start"] + w["count"] + width - 1] for w in windows], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([doc_id] * n, pa.int64()), pa.array([version] * n, pa.int32()), *columns, parts], names=names)

    return contexts


def _repeated_windows(rows: pa.Table, width: int) -> pa.RecordBatch:
    """Windows of the contexts that an earlier one equals; of blocks with others, also those left."""
    texts = rows["text"].to_pylist()
    data = np.frombuffer(b"".join(texts), np.uint8)
    prefix = Prefix(_CODES[data])
    length = np.array([len(x) for x in texts])
    count = length - width + 1
    owner = np.repeat(np.arange(len(texts)), count)
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(length) - length, count) + inner
    column = {k: rows[k].to_numpy()[owner] for k in ("doc_id", "version", "start", "anchor", "block", "blocks")}
    start = column["start"] + inner
    head = prefix.of(at, at + 8) ^ mix(column["anchor"].view(np.uint64) + column["block"].astype(np.uint64))
    order = sort_suffixes(data, prefix, at, head, width)

    a, b = order[:-1], order[1:]
    same = head[a] == head[b]
    near = np.flatnonzero(same)
    near = near[common_extension(prefix, at[a[near]], at[b[near]], width) >= width]
    same[:] = False
    for some in np.array_split(near, len(near) // 100_000 + 1):
        both = (data[at[i[some]][:, None] + np.arange(width)] for i in (a, b))
        same[some] = np.equal(*both).all(axis=1)
    kind = np.empty(len(order), np.int64)
    kind[order] = np.concatenate([[0], np.cumsum(~same)])

    rank = np.lexsort([start, column["version"], column["doc_id"], kind])
    k, d, v = kind[rank], column["doc_id"][rank], column["version"][rank]
    new = np.ones(len(rank), bool)
    new[1:] = k[1:] != k[:-1]
    first = d[np.flatnonzero(new)][np.cumsum(new) - 1]
    own = new.copy()
    own[1:] |= (d[1:] != d[:-1]) | (v[1:] != v[:-1])
    kept = np.empty(len(rank), bool)
    kept[rank] = (d == first) & own

    pick = np.flatnonzero(~kept | (column["blocks"] > 1))
    key = prefix.of(at[pick], at[pick] + width).view(np.int64)
    arrays = [column["doc_id"][pick], column["version"][pick], start[pick].astype(np.int32), column["anchor"][pick], key, ~kept[pick]]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["doc_id", "version", "start", "anchor", "key", "repeated"])


def _sort(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``_repeated_windows`` of a partition sorted by anchor and block, some groups at a time."""

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            if held.num_rows >= BLOCK:
                anchor, block = held["anchor"].to_numpy(), held["block"].to_numpy()
                turns = np.flatnonzero((anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1])) + 1
                begin = 0
                for turn in turns.tolist():  # the last group may go on in the next batch
                    if turn - begin >= BLOCK or turn == turns[-1]:
                        yield _repeated_windows(held.slice(begin, turn - begin), width)
                        begin = turn
                held = held.slice(begin)
        if held is not None and held.num_rows:
            yield _repeated_windows(held, width)

    return sort


def _removal(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the bytes that their windows cover."""

    def removal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = pa.list_(pa.struct({"first": pa.int64(), "end": pa.int64()}))
        types = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "removed": ranges, "kept": pa.binary()}
        for batch in batches:
            rows = []
            for doc_id, text, windows in zip(*(c.to_pylist() for c in batch.columns)):
                text, gone = unpack(text), covering(windows, width)
                edges = [0, *(x for span in gone for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append({"doc_id": None if doc_id == NO_ID else doc_id, "n_bytes": len(text), "n_removed": len(text) - len(kept), "removed": [{"first": a, "end": b} for a, b in gone], "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(types))

    return removal


def drop_repeated_strings(docs: DataFrame, width: int = 100) -> DataFrame:
    """Every document without the bytes that stand in an earlier copy of a ``width``-byte string.

    A byte goes if it lies in ``width`` bytes of UTF-8 that also start earlier: in a document with a
    smaller doc_id, or before in the same text. Strings are judged on the input, not on what is left;
    they may overlap, and never cross documents. Returns doc_id, n_bytes, n_removed, removed (ranges of
    bytes) and kept (binary, as a cut may fall inside a character).

    A null text counts as empty. A null doc_id counts as last. Rows that share a doc_id are not compared
    with one another. Other columns are ignored.
    """
    texts = numbered(docs)
    whole, partly = match_runs(run_table(texts, byte_codes, width, PIECE))
    packed = pack_texts(texts)
    blocks = F.ceil(F.col("rivals") / BLOCK).cast("int")
    differing = partly.where("not again and rivals > 1").select("*", blocks.alias("blocks"), F.pmod(F.hash("doc_id"), blocks).alias("block"))
    listed = by_document(differing, "start", "count", "anchor", "block", "blocks")
    found = (
        packed.join(listed, ["doc_id", "version"])
        .select("doc_id", "version", "text", "windows")
        .mapInArrow(_contexts(width), "doc_id long, version int, start int, anchor long, block int, blocks int, text binary")
        .repartition("anchor", "block")
        .sortWithinPartitions("anchor", "block")
        .mapInArrow(_sort(width), "doc_id long, version int, start int, anchor long, key long, repeated boolean")
    )
    left = found.where("not repeated")  # of anchors with several blocks
    owners = left.groupBy("anchor", "key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    columns = ["doc_id", "version", "start"]
    single = found.where("repeated").select(*columns).unionByName(left.join(apart(owners, "anchor", "key"), ["anchor", "key"]).where("doc_id > first").select(*columns))
    runs = whole.drop("earlier").unionByName(partly.where("again").drop("anchor", "rivals")).select(*columns, "count")
    repeated = by_document(runs.unionByName(single.withColumn("count", F.lit(1))), "start", "count")
    return (
        packed.join(repeated, ["doc_id", "version"], "left")
        .select("doc_id", "text", "windows")
        .mapInArrow(_removal(width), "doc_id long, n_bytes long, n_removed long, removed array<struct<first:long,end:long>>, kept binary")
    )
