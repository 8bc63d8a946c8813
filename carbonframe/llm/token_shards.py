"""Token ids in training order: fixed-length sequences, shuffled by a keyed permutation, in binary shards.

Every sequence gets one slot of the training order from a Feistel network over its number; values past the
last slot walk on through the network until they fall inside. A shard holds a fixed number of slots of
equal size, so slot ``s`` is found at ``(s % per_shard) * stride`` of shard ``s // per_shard`` and training
can resume anywhere with sequential reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonframe.llm.repeats import mix
from carbonframe.llm.texts import id_and_bytes, portions
from carbonframe.session import work_dir

#: How the tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that are encoded together.
PORTION = 1 << 21
#: Shards of one range of the training order, which one task writes.
TASK_SHARDS = 64


class TokenCodec:
    """Ids of whole texts as packed 16-bit integers."""

    def __init__(self, vocabulary: list[bytes]) -> None:
        ranks = {piece: i for i, piece in enumerate(vocabulary)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.array([len(piece) for piece in vocabulary], np.int64)

    def _pack(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u2").tobytes()

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids of every word with a space before it: all are encoded as one text, whose ids are then
        cut where the words end."""
        text = pc.binary_join(pa.LargeListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type))[0].as_py()
        ids = np.array(self.encoding.encode_ordinary(f" {text}"), "<u2")
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        cuts = np.concatenate([[0], np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right")]) * 2
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(ids)])

    def encode(self, texts: pa.LargeStringArray) -> Iterator[bytes]:
        """The ids of each text. A single space always begins a new piece, so every distinct word is encoded
        once; texts where a space stands beside other white space are encoded whole."""
        split = pc.split_pattern(texts, " ")
        begins = split.offsets.to_numpy()
        words = split.flatten().dictionary_encode()
        distinct, at = words.dictionary, words.indices
        size, trimmed = pc.binary_length(distinct), pc.binary_length(pc.utf8_trim_whitespace(distinct))
        uneven = pc.or_(pc.equal(size, 0), pc.not_equal(size, trimmed))
        odd = np.concatenate([[0], np.cumsum(uneven.take(at).to_numpy(zero_copy_only=False))])[begins]
        _, ends, data = self._words(pc.if_else(uneven, "-", distinct)).take(at).buffers()
        ends = np.frombuffer(ends, np.int64)
        for i, (begin, end) in enumerate(zip(ends[begins[:-1] + 1].tolist(), ends[begins[1:]].tolist())):
            text = texts[i].as_py()
            yield self._pack(text) if odd[i + 1] > odd[i] else self._pack(text.partition(" ")[0]) + data[begin:end].to_pybytes()


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``numbers``: a permutation of 0 to ``n`` - 1 that ``key`` selects.

    Four Feistel rounds over the smallest even number of bits that hold ``n``; what falls outside goes
    through again.
    """
    half = np.uint64(max((max(n - 1, 1).bit_length() + 1) // 2, 1))
    low = (np.uint64(1) << half) - np.uint64(1)
    slots = numbers.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & low
        for turn in range(4):
            secret = np.uint64((key * 4 + turn) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + secret) & low)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= n]
    return slots.astype(np.int64)


def training_shards(spark: SparkSession, docs: DataFrame, vocabulary: list[bytes], length: int = 512, per_shard: int = 1024, key: int = 1) -> DataFrame:
    """Shards of the training order: shard, first_slot, n_sequences, stride (bytes), doc_ids and payload.

    Every text is encoded whole, closed with the id after the vocabulary's last, and cut into sequences of
    ``length`` 16-bit ids; the last one of a text is filled up with the closing id. The payload has the
    shard's sequences in slot order. Empty and null texts are one sequence of closing ids. Repeated rows
    each get their slots; other columns are ignored; no rows give no shards.

    The sequences are written once under the cluster's shared folder together with the number of the task
    that made them and their place in it, so a lost executor can't change a sequence's slot.
    """
    if len(vocabulary) >= 1 << 16:
        raise ValueError("the vocabulary has more ids than 16 bits can tell apart")
    stride = 2 * length

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, task, place = TokenCodec(vocabulary), TaskContext.get().partitionId(), 0
        close = np.array([len(vocabulary)], "<u2").tobytes()
        for batch in portions(batches, PORTION):
            owners, parts = [], []
            texts = batch.column(1).cast(pa.large_binary()).cast(pa.large_string()).fill_null("")
            for doc_id, ids in zip(batch.column(0).to_pylist(), codec.encode(texts)):
                ids += close
                parts += [ids[i : i + stride] for i in range(0, len(ids), stride)]
                parts[-1] += close * ((stride - len(parts[-1])) // 2)
                owners += [doc_id] * (len(parts) - len(owners))
            n = len(parts)
            yield pa.RecordBatch.from_arrays([pa.array([task] * n, pa.int32()), pa.array(range(place, place + n), pa.int64()), pa.array(owners, pa.int64()), pa.array(parts, pa.binary())], names=["task", "place", "doc_id", "ids"])
            place += n

    folder = work_dir(spark, "sequences")
    id_and_bytes(docs).mapInArrow(cut, "task int, place long, doc_id long, ids binary").write.option("compression", "zstd").parquet(folder)
    sequences = spark.read.parquet(folder)
    counts = {r["task"]: r["n"] for r in sequences.groupBy("task").agg(F.count("*").alias("n")).collect()}  # a row for each task
    begins, total = {}, 0
    for task in sorted(counts):
        begins[task], total = total, total + counts[task]

    @F.arrow_udf("long")
    def slot(tasks: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array(permute(np.array([begins[t] for t in tasks.to_pylist()], np.int64) + places.to_numpy(), total, key))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"shard": pa.int64(), "first_slot": pa.int64(), "n_sequences": pa.int32(), "stride": pa.int32(), "doc_ids": pa.list_(pa.int64()), "payload": pa.binary()}
        owners: list[int | None] = []
        parts: list[bytes] = []
        for batch in batches:
            for slot, doc_id, ids in zip(*(batch.column(k).to_pylist() for k in ("slot", "doc_id", "ids"))):
                owners.append(doc_id)
                parts.append(ids)
                if slot + 1 == total or (slot + 1) % per_shard == 0:
                    row = {"shard": slot // per_shard, "first_slot": slot + 1 - len(parts), "n_sequences": len(parts), "stride": stride, "doc_ids": owners, "payload": b"".join(parts)}
                    yield pa.RecordBatch.from_pylist([row], schema=pa.schema(kinds))
                    owners, parts = [], []

    shards = -(-total // per_shard)
    tasks = max(-(-shards // TASK_SHARDS), min(shards, spark.sparkContext.defaultParallelism), 1)
    placed = sequences.select(slot("task", "place").alias("slot"), "doc_id", "ids")
    begin = F.floor(F.floor(F.col("slot") / per_shard) * tasks / max(shards, 1))  # slots are dense, so ranges need no sampling
    return placed.repartitionById(tasks, begin.cast("int")).sortWithinPartitions("slot").mapInArrow(
        pack, "shard long, first_slot long, n_sequences int, stride int, doc_ids array<long>, payload binary"
    )
