"""Toxicity scores from subword bags: character n-gram embeddings averaged into a linear softmax.

A misspelled or inflected word shares most n-grams, and so most of its vector, with the words that the
model has seen. The classifier reads passages, and a text scores as its most toxic passage does, so one
insult counts the same in a note and in a book.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonframe.llm.texts import id_and_bytes, portions

#: Lengths of n-grams in bytes, the space before and after a word included.
SIZES = (3, 4, 5, 6)
#: Bits of an n-gram's bucket, and numbers in its vector.
BITS, DIMENSIONS = 18, 8
#: Words of a passage; passages begin every half of that.
PASSAGE = 48
#: Most clean and most toxic documents to learn from.
SAMPLE = (1500, 800)
#: N-grams in fewer passages than this say nothing; those with a larger share of all than the second
#: number weigh less in the average.
LEAST, COMMON = 20, 1e-4
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Model(NamedTuple):
    """Embeddings (buckets x dimensions), softmax weights (dimensions x 2) and biases."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _grams(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the bucket of the n-gram at every byte and whether it lies within one word."""
    spaces = np.concatenate([[0], np.cumsum(data == 32, dtype=np.int32)])
    packed = data.astype(np.uint64)
    for size in range(2, SIZES[-1] + 1):
        if len(data) < size:
            return
        packed = (packed[:-1] << np.uint64(8)) | data[size - 1 :]
        if size in SIZES:
            inside = spaces[size - 1 : -1] == spaces[1 : len(data) - size + 2]
            yield ((packed * _SPREAD) >> np.uint64(64 - BITS)).astype(np.int32), inside


def _passages(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the passages of a text whose words have one space before and after."""
    spaces = np.flatnonzero(data == 32)
    begin = np.arange(0, max(len(spaces) - 1 - PASSAGE // 2, 1), PASSAGE // 2)
    return spaces[begin], spaces[np.minimum(begin + PASSAGE, len(spaces) - 1)]


def _spaced(text: bytes | None) -> np.ndarray:
    words = (text or b"").lower().split()
    return np.frombuffer(b" ".join([b"", *words, b""]) if words else b"", np.uint8)


def score(text: bytes | None, gains: np.ndarray, bias: float) -> float:
    """The highest probability of any passage; ``gains`` has each bucket's part in the softmax."""
    data = _spaced(text)
    if not len(data):
        return float(1 / (1 + np.exp(-bias)))
    total, count = np.zeros(len(data) + 1), np.zeros(len(data) + 1)
    for buckets, inside in _grams(data):
        total[1 : len(buckets) + 1] += gains[buckets] * inside
        count[1 : len(buckets) + 1] += inside
    np.cumsum(total, out=total)
    np.cumsum(count, out=count)
    begin, end = _passages(data)
    mean = (total[end] - total[begin]) / np.maximum(count[end] - count[begin], 1)
    return float(1 / (1 + np.exp(-np.clip(mean.max() + bias, -50, 50))))


class _Passages(NamedTuple):
    """Passages to learn from. Each consists of two halves in a row, which it shares with its neighbours.

    ``grams`` has the n-grams of all halves in order, ``sizes`` their number in each half, and ``first`` the
    first half of each passage.
    """

    grams: np.ndarray
    sizes: np.ndarray
    first: np.ndarray

    def bags(self) -> Iterator[np.ndarray]:
        """The n-grams of each passage."""
        ends = np.cumsum(self.sizes)
        starts = ends - self.sizes
        return (self.grams[starts[i] : ends[i + 1]] for i in self.first)

    def of_halves(self, halves: np.ndarray) -> np.ndarray:
        """For each passage, the sum of its two halves' values."""
        return halves[self.first] + halves[self.first + 1]

    def to_halves(self, values: np.ndarray) -> np.ndarray:
        """For each half, the sum over the passages it is part of."""
        return np.bincount(self.first, values, len(self.sizes)) + np.bincount(self.first + 1, values, len(self.sizes))


def _fit(passages: _Passages, labels: np.ndarray, steps: int, rate: float) -> Model:
    """Embeddings and softmax trained together on the mean vectors of the passages.

    Steps follow Adam, but hardly grow for rarely used n-grams, which keeps it from learning single
    texts by heart. Embeddings start at zero, so n-grams that were never seen add nothing.
    """
    sizes = passages.of_halves(passages.sizes)
    uses, known = np.zeros((2, 1 << BITS), np.int64)
    for bag in passages.bags():
        found, n = np.unique(bag, return_counts=True)
        uses[found] += n
        known[found] += 1
    names = np.flatnonzero(known >= min(LEAST, len(labels) // 50 + 1))
    common = COMMON / (COMMON + uses[names] / max(sizes.sum(), 1))
    number = np.full(1 << BITS, -1, np.int32)
    number[names] = np.arange(len(names))
    parts, ends = [], np.append(0, np.cumsum(passages.sizes))  # some halves at a time, which keeps the driver's arrays short
    for begin in range(0, len(passages.sizes), 2000):
        held = passages.sizes[begin : begin + 2000]
        place = number[passages.grams[ends[begin] : ends[begin + len(held)]]]
        owner = np.repeat(np.arange(len(held)), held)[place >= 0]
        parts.append((slice(begin, begin + len(held)), np.bincount(owner, minlength=len(held)), place[place >= 0]))
    share = 1 / np.maximum(sizes, 1)
    weight = np.where(labels == 1, 0.3 / labels.sum(), 0.7 / (1 - labels).sum())
    values = [np.zeros((len(names), DIMENSIONS)), np.random.default_rng(0).normal(0, 0.7, (DIMENSIONS, 2)), np.zeros(2)]
    first, second = ([np.zeros_like(x) for x in values] for _ in range(2))
    for step in range(1, steps + 1):
        vectors, weights, bias = values
        turn = np.array([-1.0, 1.0])  # of two classes one's gain is the other's loss
        gain = common * (vectors @ (weights @ turn))
        halves = [np.bincount(np.repeat(np.arange(len(n)), n), gain[place], len(n)) for _, n, place in parts]
        logit = passages.of_halves(np.concatenate(halves)) * share + bias @ turn
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - labels) * weight
        blame = passages.to_halves(error * share)
        pull = sum(np.bincount(place, np.repeat(blame[where], n), len(names)) for where, n, place in parts) * common
        slopes = [np.outer(pull, weights @ turn), np.outer(vectors.T @ pull, turn), error.sum() * turn]
        for i, slope in enumerate(slopes):
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.01 * (slope**2 - second[i])
            size = np.sqrt(second[i] / (1 - 0.99**step))
            values[i] = values[i] - rate * first[i] / (1 - 0.9**step) / (size + size.max(initial=0) + 1e-12)
    embeddings = np.zeros((1 << BITS, DIMENSIONS))
    embeddings[names] = common[:, None] * values[0]
    return Model(embeddings, *values[1:])


def _gains(model: Model) -> tuple[np.ndarray, float]:
    """What each bucket and the biases add to class 1 against class 0."""
    return (model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])).astype(np.float32), float(model.bias[1] - model.bias[0])


def pick_examples(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of the documents that ``train`` would pick of ``docs`` (doc_id, text) with ``labels``
    (doc_id, toxic).

    Only ids and hashes meet the labels. The picked ids, at most as many as ``sample`` says, are then broadcast
    to the texts, so that no text is shuffled.
    """
    marks = docs.select("doc_id", F.xxhash64(F.col("text").cast("string")).alias("_mark")).join(labels.select("doc_id", "toxic"), "doc_id")
    toxic, clean = (marks.where(F.col("toxic") == k).orderBy("_mark").limit(sample[k]) for k in (1, 0))
    picked = toxic.unionByName(clean).select("doc_id", "toxic").distinct()
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def train(labelled: DataFrame, sample: tuple[int, int] = SAMPLE, steps: int = 25, rate: float = 3.0) -> Model:
    """A model from documents with ``text`` and ``toxic`` (0 or 1).

    Learns from every passage of at most ``sample`` clean and toxic documents, picked by a hash of the text.
    A label tells of the whole document, so a second fit takes of toxic documents only the passages that the
    first one finds most toxic. Rows without a label or words are
    left out; without both classes every text scores 0.5.
    """

    def halves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = []
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                data = _spaced(text)
                if not len(data):
                    continue
                grams = list(_grams(data))
                begin, end = _passages(data)
                spaces = np.flatnonzero(data == 32)
                cuts = [*begin, spaces[min(len(begin) * PASSAGE // 2, len(spaces) - 1)], end[-1]]
                found = [np.concatenate([b[i:j][ok[i:j]] for b, ok in grams]) for i, j in zip(cuts, cuts[1:])]
                rows.append({"toxic": toxic, "sizes": [len(x) for x in found], "grams": np.concatenate(found).astype("<i4").tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema({"toxic": pa.int32(), "sizes": pa.list_(pa.int32()), "grams": pa.binary()}))

    rows = labelled.select(F.col("text").cast("string").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    toxic, sizes, grams = [], [], bytearray()
    for k in (0, 1):
        picked = rows.where(F.col("toxic") == k).orderBy(F.xxhash64("text")).limit(sample[k])
        for row in picked.mapInArrow(halves, "toxic int, sizes array<int>, grams binary").toLocalIterator():
            toxic.append(row["toxic"])
            sizes.append(row["sizes"])
            grams += row["grams"]
    if len(set(toxic)) < 2:
        return Model(np.zeros((1 << BITS, DIMENSIONS)), np.zeros((DIMENSIONS, 2)), np.zeros(2))
    # A text of n passages has n + 1 halves, and its last half begins no passage.
    count = np.array([len(x) for x in sizes])
    text = np.repeat(np.arange(len(count)), count - 1)
    every = _Passages(np.frombuffer(grams, "<i4"), np.concatenate(sizes), np.arange(len(text)) + text)
    labels = np.array(toxic)[text]
    gains, bias = _gains(_fit(every, labels, steps, rate))
    logits = np.array([gains[bag].mean() if len(bag) else 0 for bag in every.bags()]) + bias
    best = np.full(len(count), -np.inf)
    np.maximum.at(best, text, logits)
    keep = (labels == 0) | (logits >= best[text])
    return _fit(every._replace(first=every.first[keep]), labels[keep], steps, rate)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every whole text.

    Null and empty texts score by the bias alone. Repeated rows each get a row; other columns are ignored.
    """
    gains, bias = _gains(model)

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found = [score(text, gains, bias) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return id_and_bytes(docs).mapInArrow(scores, "doc_id long, score double")
