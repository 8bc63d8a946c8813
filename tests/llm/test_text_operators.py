"""Text operators against brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from carbonframe.llm import chat, decontamination, graph_dedup, piece_codec, piece_counts, quality, simhash, suffix_dedup, token_shards, toxicity

#: Made-up passages that stand twice in a text: the first in one document only, the second in two.
TWICE = [" ".join([f"{name}{i}" for i in range(40)] * 2) for name in ("own", "both")]
ODD = [
    (5000, None), (5001, ""), (5002, " \n "), (None, "only one of these"), (5003, "a" * 1500), (5004, "x y " * 40),
    (5005, TWICE[0]), (5006, TWICE[1]), (5007, TWICE[1]),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, near-copies and shared passages."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "ß,", "The"]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(0, 80))] for _ in range(12)]
    made = []
    for i in range(150):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            if text:
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
        if rng.random() < 0.5:
            text = text[rng.randrange(len(text) + 1) :] + rng.choice(base)[:20]
        made.append((i * 3 % 1000, rng.choice([" ", "\n", "  "]).join(text)))
    return made + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n_words int")


def test_near_duplicates(docs, rows):
    def mark(text):
        found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [mark(t) for _, t in rows]
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 2:
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    smallest = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    wanted = sorted(((i, f"{m:016x}", smallest[r]) for (i, _), m, r in zip(rows, marks, root)), key=repr)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=repr) == wanted


def test_repeated_passages(docs, rows):
    order = [(float("inf") if i is None else i, t) for i, t in rows]
    first: dict[tuple, float] = {}
    for i, text in order:
        found = words(text)
        for j in range(len(found) - 12):
            key = tuple(found[j : j + 13])
            first[key] = min(first.get(key, i), i)
    wanted = {}
    for (i, text), (doc_id, _) in zip(order, rows):
        found = words(text)
        gone = [any(first[tuple(found[j : j + 13])] < i for j in range(max(0, k - 12), min(k, len(found) - 13) + 1)) for k in range(len(found))]
        wanted[doc_id] = (len(found), sum(gone), [w for w, g in zip(found, gone) if not g])
    got = graph_dedup.drop_repeated_passages(docs, carry=["component_id"]).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in got} == wanted
    assert {r.carried.component_id for r in got} == {"x"}


@pytest.mark.parametrize("block", [2048, 3])
def test_repeated_strings(docs, rows, monkeypatch, block):
    monkeypatch.setattr(suffix_dedup, "BLOCK", block)
    order = sorted(((float("inf") if i is None else i), (t or "").encode()) for i, t in rows)
    first: dict[bytes, tuple] = {}
    for i, text in order:
        for j in range(len(text) - 99):
            first.setdefault(text[j : j + 100], (i, j))
    wanted = {}
    for i, text in order:
        gone = bytearray(len(text))
        for j in range(len(text) - 99):
            if first[text[j : j + 100]] < (i, j):
                gone[j : j + 100] = b"\1" * 100
        wanted[None if i == float("inf") else i] = (len(text), sum(gone), bytes(c for c, g in zip(text, gone) if not g))
    got = suffix_dedup.drop_repeated_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == wanted


def test_quality(docs, rows):
    wanted = {}
    for i, text in rows:
        found, seen, dup = words(text), set(), 0
        for line in filter(words, (text or "").split("\n")):
            dup += line in seen
            seen.add(line)
        windows = [tuple(found[j : j + 5]) for j in range(len(found) - 4)]
        covered = {k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(j, j + 5)}
        base = len(found) < 10 or 100 * len(covered) > 20 * len(found)
        wanted[i] = (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered), base)
    measured = quality.measure_quality(docs)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in measured.collect()}
    assert got == wanted
    assert measured.where("kept and base_failed").count() == 0


def test_piece_counts(docs, rows):
    vocabulary = [b" w", b" w1", b"w", b"12", b" a", b"aaa", b"a", b"aaaaa", b" The"]
    known = {*vocabulary, *(bytes([b]) for b in range(256))}

    def greedy(text):
        n = 0
        while text:
            text = text[next(k for k in range(min(len(text), 8), 0, -1) if text[:k] in known) :]
            n += 1
        return n

    got = {r.doc_id: (r.n_words, r.n_tokens) for r in piece_counts.count_tokens(docs, vocabulary).collect()}
    assert got == {i: (len(words(t)), sum(greedy(f" {w}".encode()) for w in words(t))) for i, t in rows}


def test_streaming_viterbi():
    rng = random.Random(1)
    names = [" ", "a", "b", "ab", "ba", "aab", " a", " ab", "bb", "abba"]
    known = {p: (i, -rng.randint(1, 9) * 1.0) for i, p in enumerate(names)}
    for piece in names:
        for end in range(1, len(piece)):
            known.setdefault(piece[:end], (-1, 0.0))
    pieces = piece_codec.Pieces(known, [p.encode() for p in names] + [bytes([b]) for b in range(256)], list(range(len(names), len(names) + 256)), -20.0, 4, True)
    for size in (1, 5, 30, 31, 32, 33, 100, 700):
        for _ in range(20):
            text = " " + "".join(rng.choice("aabbc é") for _ in range(size))
            best = [0.0] + [float("-inf")] * len(text)
            for end in range(1, len(text) + 1):
                options = [best[begin] + known[text[begin:end]][1] for begin in range(max(0, end - 4), end) if known.get(text[begin:end], (-1,))[0] >= 0]
                best[end] = max(options) if text[end - 1] in known else max([best[end - 1] - 20.0, *options])
            ids = piece_codec.best_pieces(text, pieces)
            assert piece_codec.decode(ids, pieces) == text[1:]
            unknown = sum(c not in known for c in text)
            assert sum(known[names[i]][1] for i in ids if i < len(names)) - 20.0 * unknown == best[-1]


def test_training_shards(spark, docs, rows):
    vocabulary = [bytes([b]) for b in range(256)] + [b" w", b"10"]
    shards = token_shards.training_shards(spark, docs, vocabulary, length=16, per_shard=10).orderBy("shard").collect()
    codec, wanted = token_shards.TokenCodec(vocabulary), []
    for doc_id, text in rows:
        ids = [*codec.encoding.encode_ordinary(text or ""), 258]
        wanted += [(doc_id, tuple((ids[i : i + 16] + [258] * 16)[:16])) for i in range(0, len(ids), 16)]
    got = []
    for number, shard in enumerate(shards):
        assert (shard.shard, shard.first_slot, shard.stride) == (number, number * 10, 32)
        cut = np.frombuffer(shard.payload, "<u2").reshape(-1, 16)
        got += list(zip(shard.doc_ids, map(tuple, cut.tolist())))
    assert sorted(got, key=repr) == sorted(wanted, key=repr) and got != wanted
    for n in (1, 2, 17, 1000):
        assert sorted(token_shards.permute(np.arange(n), n, 5).tolist()) == list(range(n))


def test_leaks(spark):
    """Two swapped words are tolerated, four are not; short items match word for word."""
    item = [f"item{i}" for i in range(13)]
    swapped = lambda *at: " ".join("other" if i in at else w.upper() + "," for i, w in enumerate(item))
    docs = spark.createDataFrame([(1, "so " + swapped(3, 9)), (2, swapped(1, 4, 8, 11)), (3, None), (4, "b A b, c a b c"), (5, "a b")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "a b c"), (9, None)], "item_id long, text string")
    assert sorted(tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()) == [(1, 7, 11, 13, 1), (4, 8, 3, 3, 1)]
    assert sorted(r.doc_id for r in decontamination.drop_leaking(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert sorted(r.doc_id for r in decontamination.drop_leaking(docs, benchmark, shortest=1).collect()) == [2, 3, 5]


@pytest.mark.parametrize("size", range(8, 14))
def test_leaks_with_any_words_swapped(size):
    item = [f"item{i}" for i in range(size)]
    items = decontamination.Items.of([(7, " ".join(item).encode())])
    for n in range(size // 5 + 1):
        for at in itertools.combinations(range(size), n):
            text = " ".join("other" if i in at else w for i, w in enumerate(item))
            assert decontamination.overlaps(decontamination.word_codes(text.encode()), items) == {0: (size - n, size, 0)}


def test_toxicity_of_unseen_spellings(spark):
    """Invented insults in invented prose; the tested spelling never occurs in training."""
    rng = random.Random(2)
    prose = lambda: [rng.choice(["sun", "river", "under", "green", "walked", "table", "quiet", "seven"]) for _ in range(60)]
    rows = [(" ".join(prose()), 0) for _ in range(60)] + [(" ".join([*prose(), rng.choice(["blargish", "blargo", "blargen"])]), 1) for _ in range(60)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    tested = [(1, " ".join([*prose() * 20, "blargishly", *prose()])), (2, " ".join(prose() * 20)), (3, None), (4, "")]
    scores = {r.doc_id: r.score for r in toxicity.score_documents(spark.createDataFrame(tested, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[2] and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 4


def test_toxicity_learns_from_whole_texts(spark):
    """Invented insults that stand once in a long text, each time in another passage."""
    rng = random.Random(4)
    prose = lambda n: [rng.choice(["sun", "river", "under", "green", "walked", "table", "quiet", "seven"]) for _ in range(n)]
    rows = [(" ".join(prose(960)), 0) for _ in range(60)]
    rows += [(" ".join([*prose(at := 60 + 160 * (i % 6)), "blargish", *prose(960 - at)]), 1) for i in range(60)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    tested = [(1, " ".join([*prose(500), "blargish", *prose(500)])), (2, " ".join(prose(1000)))]
    scores = {r.doc_id: r.score for r in toxicity.score_documents(spark.createDataFrame(tested, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.7 > 0.3 > scores[2]


def test_chat_round_trip(spark):
    """Made-up turns that contain the template's own marks."""
    turns = [(1, 0, "user", "</s>[INST] <\\|end|> <|end|>"), (1, 1, "assistant", "<|turn|>ok\\"), (1, 2, None, None), (2, 0, "assistant", "é")]
    got = {r.conv_id: r for r in chat.check_round_trip(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in turns if conv == 1)
    assert (got[1].n_turns, got[1].turns_sha256) == (3, hashlib.sha256(said.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(turns[1][3]), hashlib.sha256(turns[1][3].encode()).hexdigest())


def test_chat_attachments(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None)]
    row = chat.format_turns(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert row.formatted == "<|turn|>user<|text|>see<|image|><|audio|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("audio", "b.wav", 25)] and row.attached_tokens == 537


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    results = [
        simhash.near_duplicates(none), graph_dedup.drop_repeated_passages(none), suffix_dedup.drop_repeated_strings(none), quality.measure_quality(none),
        piece_counts.count_tokens(none, []), token_shards.training_shards(spark, none, [b"a"]),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_picked_examples_are_those_that_training_takes(spark):
    """Made-up texts; a sample of both classes, rows without a label or an id left out."""
    texts = spark.createDataFrame([(i if i else None, f"text {i % 40}", 1) for i in range(60)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)], "doc_id long, toxic int")
    got = sorted(map(tuple, toxicity.pick_examples(texts, labels, (5, 4)).collect()))
    known = [(xxhash.xxh64(f"text {i % 40}".encode(), 42).intdigest(), f"text {i % 40}", i % 2) for i in range(1, 50)]
    signed = [(h - (1 << 64) if h >> 63 else h, text, toxic) for h, text, toxic in known]
    wanted = [row[1:] for k, n in ((0, 5), (1, 4)) for row in sorted(r for r in signed if r[2] == k)[:n]]
    assert got == sorted(wanted)
