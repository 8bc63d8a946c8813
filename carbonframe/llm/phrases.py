"""Phrase mining: word sequences that occur together far more often than their parts would suggest.

Texts are read three times, each time in pieces of some megabytes:

1. Every phrase is hashed into a bucket, and the buckets' counts are added up. A phrase can't be more frequent
   than its bucket, so what falls into rare buckets is out: that loses no frequent phrase.
2. The phrases in the other buckets are listed. They are the candidates, a small part of all phrases.
3. Double-array tries of the candidates are broadcast, each of a bounded size, several passes if they are many.
   All places of a text walk down a trie at once, symbol by symbol, and those that end on a phrase are counted.

Word and phrase counts are exact. What is broadcast at a time is bounded by ``KEYS`` and ``TRIE_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carbonframe.llm.repeats import mix
from carbonframe.llm.texts import stored
from carbonframe.session import work_dir

#: Stands for the end of a piece of text; no UTF-8 text has it.
BREAK = b"\xff"
_BREAKS = bytes(255 if c in b".,;:!?\n\v\f\r" else c for c in range(256))
#: A word, for Spark's functions.
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"

#: Bytes of text that are worked on at once, and of text for each part of the table of buckets.
PIECE, PART = 1 << 22, 1 << 23
#: Buckets that are broadcast at once (8 bytes each).
KEYS = 1 << 22
#: Bits that tell quickly which hashes can't be in any of these buckets.
SIEVE = 1 << 26
#: Phrases in a trie, about, and bytes of tries that are broadcast at once.
TRIE_PHRASES, TRIE_BYTES = 400_000, 1 << 26

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words in a row: their numbers in ``listed``, and where each starts in ``text``, which has one space behind each."""

    number: np.ndarray
    listed: list[bytes]
    text: bytes
    start: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> Words:
        """The words of ``text``, which spaces and tabs part."""
        text = text.replace(b"\t", b" ").strip(b" ")
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        text += b" " if text else b""
        start = np.append(0, np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1).astype(np.int32)
        # Arrow numbers the words with the spaces behind them, so that they need not be cut out one by one.
        words = pa.Array.from_buffers(pa.binary(), len(start) - 1, [None, pa.py_buffer(start), pa.py_buffer(text)]).dictionary_encode()
        return cls(words.indices.to_numpy(), [word[:-1] for word in words.dictionary.to_pylist()], text, start)

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        """For each word numbered in ``at``, the phrase of ``length`` words from there."""
        begin = self.start[at].astype(np.int64)
        size = self.start[at + length] - 1 - begin
        ends = np.append(0, np.cumsum(size))
        letters = np.frombuffer(self.text, np.uint8)[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters)])


def word_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The texts' words in lower case, by language and in pieces, with ``BREAK`` where no phrase may pass."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def split(lang: str) -> Iterator[tuple[str, Words]]:
        joined = BREAK.join(held.pop(lang)).lower().translate(_BREAKS)
        start = 0
        while start < len(joined):
            end = joined.find(BREAK, start + PIECE)
            end = len(joined) if end < 0 else end
            yield lang, Words.of(joined[start:end].replace(BREAK, b" \xff "))
            start = end

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= PIECE:
                sizes[lang] = 0
                yield from split(lang)
    for lang in list(held):
        yield from split(lang)


def phrase_keys(lang: str, words: Words, longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``, where phrases start and their hashes.

    The language is hashed with another seed than words, or "und" in German would equal "de" in texts marked "und".
    """
    hashes = np.array([0 if word == BREAK else xxhash.xxh3_64_intdigest(word) | 1 for word in words.listed], np.uint64)
    codes = np.append(hashes[words.number], np.zeros(longest, np.uint64))
    start = np.flatnonzero(codes)
    key = mix(codes[start] + np.uint64(xxhash.xxh3_64_intdigest(lang.encode(), seed=1)))
    found = [(start, key)]
    for length in range(1, longest):
        following = codes[start + length]
        whole = following != 0
        start, key = start[whole], mix(key[whole] * _STEP + following[whole])
        found.append((start, key))
    return found


def _buckets(keys: np.ndarray, parts: int) -> np.ndarray:
    """The bucket of each hash: the part in the high half, the place in it in the low half."""
    return (keys >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def frequent_buckets(texts: DataFrame, parts: int, least: int, longest: int) -> DataFrame:
    """The buckets with at least ``least`` phrases: part, places (an array of 4-byte numbers) and n."""
    kind = np.min_scalar_type(least)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in word_lists(batches):
            keys = np.concatenate([key for _, key in phrase_keys(lang, words, longest)])
            buckets, n = np.unique(_buckets(keys, parts), return_counts=True)
            ends = np.searchsorted(buckets, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            places, n = buckets.astype(np.uint32), np.minimum(n, least).astype(kind)
            filled = np.flatnonzero(np.diff(ends)).tolist()
            columns = [[x[ends[part] : ends[part + 1]].tobytes() for part in filled] for x in (places, n)]
            yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "places", "counts"])

    def add_up(part: pa.Table) -> pa.Table:
        places, counts = (np.frombuffer(b"".join(part.column(name).to_pylist()), t) for name, t in (("places", np.uint32), ("counts", kind)))
        distinct, which = np.unique(places, return_inverse=True)
        frequent = distinct[np.bincount(which, counts) >= least]
        return pa.table({"part": part.column("part")[:1], "places": [frequent.tobytes()], "n": [len(frequent)]})

    return texts.mapInArrow(count, "part int, places binary, counts binary").groupBy("part").applyInArrow(add_up, "part int, places binary, n long")


def list_candidates(texts: DataFrame, buckets: DataFrame, parts: int, longest: int) -> DataFrame:
    """The different phrases in ``buckets``: lang and phrase."""
    spark = texts.sparkSession
    folder = work_dir(spark, "candidates")

    def list_those_of(places: list[np.ndarray]) -> None:
        sought = np.sort(np.concatenate(places))
        marks = np.zeros(SIEVE, bool)
        marks[sought & np.uint64(SIEVE - 1)] = True
        known = spark.sparkContext.broadcast((sought, np.packbits(marks, bitorder="little")))

        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sought, sieve = known.value
            # Most phrases were listed before: each slot of ``latest`` has the last one with that remainder.
            listed, latest = np.zeros(0, np.uint64), np.zeros(KEYS // 2, np.uint64)
            for lang, words in word_lists(batches):
                for length, (start, keys) in enumerate(phrase_keys(lang, words, longest), 1):
                    bit = keys & np.uint64(SIEVE - 1)
                    possible = sieve[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
                    fresh = np.flatnonzero(possible & (latest[keys % np.uint64(len(latest))] != keys))
                    new, at = np.unique(keys[fresh], return_index=True)
                    missing = _among(_buckets(new, parts), sought) & ~_among(new, listed)
                    new, at = new[missing], fresh[at[missing]]
                    latest[new % np.uint64(len(latest))] = new
                    listed = np.sort(np.concatenate([listed[: KEYS // 4], new]))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), words.phrases(start[at], length)], names=["lang", "phrase"])

        texts.mapInArrow(find, "lang string, phrase binary").write.mode("append").parquet(folder)
        known.unpersist()

    held, n = [], 0
    for row in buckets.where("n > 0").toLocalIterator():
        held.append(np.frombuffer(row["places"], np.uint32).astype(np.uint64) + (np.uint64(row["part"]) << np.uint64(32)))
        n += row["n"]
        if n >= KEYS:
            list_those_of(held)
            held, n = [], 0
    list_those_of(held or [np.zeros(1, np.uint64)])
    return spark.read.schema("lang string, phrase binary").parquet(folder).distinct()


class Trie:
    """A double-array trie over phrases, whose symbols are the bytes of their words' numbers.

    The child of state s by symbol c is ``base[s] + c`` if ``check`` there says s. ``phrase`` tells which
    phrase ends in a state, or -1.
    """

    def __init__(self, words: list[bytes], base: np.ndarray, check: np.ndarray, phrase: np.ndarray) -> None:
        self.words, self.base, self.check, self.phrase = words, base, check, phrase
        self.shifts = range(8 * (_width(len(words)) - 1), -1, -8)

    @cached_property
    def ids(self) -> dict[bytes, int]:
        return {word: i for i, word in enumerate(self.words)}

    @cached_property
    def n(self) -> int:
        return int(self.phrase.max(initial=-1)) + 1

    def count(self, words: Words, longest: int) -> np.ndarray:
        """How often each phrase occurs in ``words``."""
        known = np.fromiter(map(self.ids.get, words.listed, repeat(-1)), np.int32, len(words.listed))
        ids = np.append(known[words.number], np.full(longest, -1, np.int32))
        at = np.flatnonzero(ids >= 0)
        state, total = np.zeros(len(at), np.int32), np.zeros(self.n, np.int64)
        for length in range(longest):
            symbol = ids[at + length]
            known = symbol >= 0
            at, state, symbol = at[known], state[known], symbol[known]
            for shift in self.shifts:
                child = self.base[state] + (symbol >> shift & 255)
                met = self.check[child] == state
                at, state, symbol = at[met], child[met], symbol[met]
            ended = self.phrase[state]
            total += np.bincount(ended[ended >= 0], minlength=self.n)
        return total


def _width(n: int) -> int:
    """Bytes that the numbers below ``n`` take."""
    return max(1, (max(n - 1, 0).bit_length() + 7) // 8)


def _place(degree: np.ndarray, first: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """A base for every node, so that no two children share a slot; nodes with many children choose first."""
    base, window = np.zeros(len(degree), np.int32), 1024
    taken = np.zeros(2 * len(degree) + 2 * window, bool)
    many = np.flatnonzero(degree > 1)
    low, last = 256, 0
    for node in many[np.argsort(-degree[many], kind="stable")].tolist():
        children = symbol[first[node] : first[node] + degree[node]]
        if degree[node] != last:
            low, last = 256, degree[node]
        while True:
            if low + 2 * window > len(taken):
                taken = np.append(taken, np.zeros(len(taken), bool))
            free = np.flatnonzero(~taken[low : low + window]) + (low - children[0])
            fits = np.flatnonzero(~taken[free[:, None] + children].any(axis=1))
            if len(fits):
                break
            low += window
        base[node] = free[fits[0]]
        taken[base[node] + children] = True
    single = np.flatnonzero(degree == 1)
    free = np.append(np.flatnonzero(~taken[256:]) + 256, np.arange(len(taken), len(taken) + len(single)))
    base[single] = free[: len(single)] - symbol[first[single]]
    return base


def build_trie(phrases: list[bytes]) -> Trie:
    """The trie of ``phrases`` (words joined by spaces), which keep their order."""
    split = [phrase.split(b" ") for phrase in phrases]
    words = sorted({word for parts in split for word in parts})
    ids = {word: i for i, word in enumerate(words)}
    length = np.array([len(parts) for parts in split], np.int64)
    codes = np.zeros((len(phrases), length.max(initial=0)), np.int64)
    codes[np.arange(codes.shape[1]) < length[:, None]] = [ids[word] for parts in split for word in parts]
    node, total, parents, symbols = np.zeros(len(phrases), np.int64), 1, [], []
    for column in range(codes.shape[1]):
        going = np.flatnonzero(length > column)
        for shift in range(8 * (_width(len(words)) - 1), -1, -8):
            edges, which = np.unique(node[going] << 8 | codes[going, column] >> shift & 255, return_inverse=True)
            node[going] = total + which
            total += len(edges)
            parents.append(edges >> 8)
            symbols.append(edges & 255)
    parent, symbol = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (parents, symbols))
    degree = np.bincount(parent, minlength=total)
    base = _place(degree, np.cumsum(degree) - degree, symbol)
    slot = np.append(0, base[parent] + symbol)
    size = int(max(slot.max(), base.max())) + 257
    arrays = [np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)]
    arrays[0][slot], arrays[1][slot[1:]], arrays[2][slot[node]] = base, slot[parent], np.arange(len(phrases))
    return Trie(words, *arrays)


def build_tries(candidates: DataFrame) -> DataFrame:
    """Tries of the candidates, built in tasks: lang, shard, phrases, words, base, check and phrase."""
    shards = -(-candidates.count() // TRIE_PHRASES) or 1

    def build(part: pa.Table) -> pa.Table:
        phrases = sorted(part.column("phrase").to_pylist())
        trie = build_trie(phrases)
        arrays = {name: [getattr(trie, name).tobytes()] for name in ("base", "check", "phrase")}
        return pa.table({"lang": part.column("lang")[:1], "shard": part.column("shard")[:1], "phrases": [phrases], "words": [trie.words], **arrays})

    return candidates.withColumn("shard", F.pmod(F.xxhash64("phrase"), F.lit(shards)).cast("int")).groupBy("lang", "shard").applyInArrow(
        build, "lang string, shard int, phrases array<binary>, words array<binary>, base binary, check binary, phrase binary"
    )


def count_phrases(texts: DataFrame, tries: DataFrame, longest: int) -> DataFrame:
    """How often each phrase of ``tries`` occurs: lang, phrase and n."""
    spark = texts.sparkSession
    folder = work_dir(spark, "phrase-counts")

    def count_those_of(held: dict[str, list[tuple[int, Trie]]]) -> None:
        sent = spark.sparkContext.broadcast(held)

        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[tuple[str, int], np.ndarray] = {}
            for lang, words in word_lists(batches):
                for shard, trie in sent.value.get(lang, ()):
                    totals[lang, shard] = totals.get((lang, shard), 0) + trie.count(words, longest)
            for (lang, shard), n in totals.items():
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(np.full(len(at), shard, np.int32)), pa.array(at.astype(np.int32)), pa.array(n[at])], names=["lang", "shard", "id", "n"])

        texts.mapInArrow(count, "lang string, shard int, id int, n long").write.mode("append").parquet(folder)
        sent.unpersist()

    held: dict[str, list[tuple[int, Trie]]] = {}
    size = 0
    for row in tries.drop("phrases").toLocalIterator():
        arrays = [np.frombuffer(row[name], np.int32) for name in ("base", "check", "phrase")]
        held.setdefault(row["lang"], []).append((row["shard"], Trie([bytes(word) for word in row["words"]], *arrays)))
        size += 12 * len(arrays[0]) + 40 * len(row["words"])
        if size >= TRIE_BYTES:
            count_those_of(held)
            held, size = {}, 0
    count_those_of(held)
    counts = spark.read.schema("lang string, shard int, id int, n long").parquet(folder).groupBy("lang", "shard", "id").agg(F.sum("n").alias("n"))
    names = tries.select("lang", "shard", F.posexplode("phrases").alias("id", "phrase"))
    return counts.join(names, ["lang", "shard", "id"]).select("lang", F.col("phrase").cast("string").alias("phrase"), "n")


def score_phrases(counts: DataFrame, share: int = 50) -> DataFrame:
    """Phrases of several words with the score of their weakest cut: lang, phrase, a, l, r and score.

    ``counts`` has every frequent phrase, single words included, with n. A cut's score is a million times
    a * a / (l * r), rounded down: a counts the phrase, l and r its two parts. Of equal cuts the first counts.
    A phrase is dropped if a longer one around it has at least ``share`` percent of its count.
    """
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = phrases.select("*", cut.alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("_left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("_right"),
    )
    left = counts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    wide = {name: f"cast({name} as decimal(15,0))" for name in "alr"}
    score = F.expr(f"cast(1000000 * ({wide['a']} * {wide['a']}) div ({wide['l']} * {wide['r']}) as long)")
    scored = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumn("score", score)
    best = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("_around"))
    around = inside.groupBy("lang", "phrase").agg(F.max("_around").alias("_around"))
    kept = best.join(around, ["lang", "phrase"], "left").where(F.col("_around").isNull() | (100 * F.col("_around") < share * F.col("a")))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(docs: DataFrame, least: int = 10, longest: int = 3, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that occur ``least`` times or more.

    ``docs`` has lang and text; other columns are ignored. Returns lang, rank, phrase, a, l, r (see
    ``score_phrases``), n (all words of the language) and score; best scores first, then frequent phrases, then
    by the phrase's bytes. A-Z count as a-z; punctuation and line ends part phrases. A null lang is "und", null
    and empty texts have no words, repeated rows count again, an empty table gives none. A task holds some
    megabytes of text, or one longer stretch without punctuation.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    known = docs.select(lang, F.col("text").cast("string").alias("text")).where("text is not null")
    totals = known.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("n"), F.sum(F.octet_length("text")).alias("_bytes"))
    totals = stored(totals, "words")
    parts = 1 + (totals.agg(F.sum("_bytes")).first()[0] or 0) // PART
    texts = known.select("lang", F.col("text").cast("binary").alias("text"))
    buckets = stored(frequent_buckets(texts, parts, least, longest), "buckets")
    tries = stored(build_tries(list_candidates(texts, buckets, parts, longest)), "tries")
    counts = stored(count_phrases(texts, tries, longest).where(F.col("n") >= least), "counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n").cast("long").alias("n"), "score")
