"""Near-duplicate documents by SimHash: majority-bit fingerprints joined through a binary trie."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonframe.llm.components import connect, spanning_links
from carbonframe.llm.texts import apart, id_and_bytes, portions

#: Node pairs that one step of the trie walk expands at once.
FRONTIER = 1 << 18


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """A bit is 1 if it is set in over half the XXH64 values (seed 42) of the word shingles.

    A-Z count as a-z. A text with fewer than ``width`` words is one shingle; one without words is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)])) if len(words) >= width else [b" ".join(words)]
    n = max(len(words) - width + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def near_pairs(values: np.ndarray, starts: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``values`` whose bits differ in at most ``most`` places.

    ``values`` (unsigned, distinct within a group) are ascending within each group that begins at
    ``starts``; pairs stay inside a group. A trie node is the range of values that share its path. The
    walk goes down node pairs together, from a group's root paired with itself, adds a difference
    whenever the two turn apart, and leaves out pairs with more than ``most``. The latest pairs are
    expanded first and in portions, which bounds memory.
    """
    n = len(values)
    ends = np.append(starts[1:], n)
    keep = ends - starts > 1
    zeros = np.zeros(keep.sum(), np.int64)
    todo = [(63, starts[keep], ends[keep], starts[keep], ends[keep], zeros)]
    ones: dict[int, np.ndarray] = {}
    while todo:
        bit, a0, a1, b0, b1, far = todo.pop()
        if not len(a0):
            continue
        if len(a0) > FRONTIER:
            half = len(a0) // 2
            rest = (a0, a1, b0, b1, far)
            todo += [(bit, *[x[half:] for x in rest]), (bit, *[x[:half] for x in rest])]
            continue
        if bit < 0:
            yield a0, b0
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        count = ones[bit]
        a, b = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])  # where the ones begin
        own = a0 == b0
        one = ~own
        pairs = [
            (a0, a, b0, b, far),
            (a, a1, b, b1, far),
            (a0, a, b, b1, far + 1),
            (a[one], a1[one], b0[one], b[one], far[one] + 1),
        ]
        new = [np.concatenate(x) for x in zip(*pairs)]
        x0, x1, y0, y1, d = new
        good = (x1 > x0) & (y1 > y0) & (d <= most) & ~((x0 == y0) & (x1 - x0 == 1))
        todo.append((bit - 1, *[x[good] for x in new]))


def _routes(value: Column) -> Column:
    """Nine keys of about 36 bits, of which values with two or fewer differing bits share one.

    Of three parts of the value at least one is equal in both; of three parts of the rest, again one.
    """
    parts = [(0, 22), (22, 21), (43, 21)]
    piece = lambda at, n: F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << n) - 1))
    keys = []
    for i, part in enumerate(parts):
        rest = [p for p in parts if p != part]
        (x, nx), (y, ny) = rest
        sub = [(x, 14), (y, 14)]
        last = F.shiftleft(piece(x + 14, nx - 14), ny - 14).bitwiseOR(piece(y + 14, ny - 14))
        for j, inner in enumerate([piece(*sub[0]), piece(*sub[1]), last]):
            keys.append(F.shiftleft(F.shiftleft(piece(*part), 22).bitwiseOR(inner), 4).bitwiseOR(F.lit(3 * i + j).cast("long")))
    return F.array(*keys)


def _link(most: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the fingerprints of a partition that is sorted by route and fingerprint."""

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.uint64)
        empty = np.zeros(0, np.uint64)
        found: list[tuple[np.ndarray, np.ndarray]] = [(empty, empty)]
        size = 0

        def walk(rows: np.ndarray) -> None:
            nonlocal size
            route, value = rows
            if not len(route):
                return
            starts = np.concatenate([[0], np.flatnonzero(route[1:] != route[:-1]) + 1])
            for a, b in near_pairs(value, starts, most):
                found.append((value[a], value[b]))
                size += len(a)
                if size > 1 << 20:
                    found[:] = [spanning_links(*map(np.concatenate, zip(*found)))]
                    size = len(found[0][0])

        for batch in batches:
            new = np.stack([batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1)])
            held = np.concatenate([held, new], axis=1)
            cut = np.searchsorted(held[0].view(np.int64), held[0, -1].view(np.int64)) if held.shape[1] else 0
            if cut and held.shape[1] > 1 << 17:  # the last route may go on in the next batch
                walk(held[:, :cut])
                held = held[:, cut:]
        walk(held)
        a, b = spanning_links(*map(np.concatenate, zip(*found)))
        yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], names=["a", "b"])

    return links


def near_duplicates(docs: DataFrame, width: int = 3, most: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Fingerprints link when ``most`` (at most 2) or fewer bits differ; component_id is the smallest doc_id that links
    reach, the document itself included. Null and empty texts have fingerprint zero and link like any
    other. A null doc_id gets the component of its fingerprint; repeated rows each get a row. Other
    columns are ignored.

    Equal texts meet as one fingerprint before any join, and fingerprints are compared only within
    routes that near ones must share, so no group of copies is expanded into pairs. Each task reduces
    its links to a spanning set.
    """
    if not 0 <= most <= 2:
        raise ValueError("most must be 0, 1 or 2")

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = np.array([fingerprint(x, width) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "value"])

    marked = id_and_bytes(docs).mapInArrow(prints, "doc_id long, value long").checkpoint()
    classes = marked.groupBy("value").agg(F.min("doc_id").alias("first"))
    routed = classes.select(F.explode(_routes(F.col("value"))).alias("route"), "value")
    links = routed.repartition("route").sortWithinPartitions("route", F.col("value") < 0, "value").mapInArrow(_link(most), "a long, b long")
    roots = connect(links)
    linked = roots.join(classes, roots["node"] == classes["value"]).select("node", "root", "first")
    reached = linked.groupBy("root").agg(F.min("first").alias("reached"))
    known = linked.join(reached, "root").select(F.col("node").alias("value"), "reached")
    component = classes.join(known, "value", "left").select("value", F.coalesce("reached", "first").alias("component_id"))
    return marked.join(apart(component, "value"), "value").select("doc_id", F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, most: int = 2) -> DataFrame:
    """The rows of ``docs`` but for near-duplicates of a document with a smaller doc_id.

    Rows that share a doc_id count as one document. Rows without one stay only if no row of their
    component has a doc_id.
    """
    kept = near_duplicates(docs, width, most).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = kept.select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
