"""Phrase mining against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carbonframe.llm import phrases


def plain(rows, least, longest, top, share=50):
    """The result as described, by counting every phrase of every text."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            cuts = [(10**6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
            around = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < share * a for b in around):
                score, _, left, right = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["of", "The", "the", "new", "york", "city", "É", "ß", "a\x00b", " ", "naïve", *(f"w{i}" for i in range(300))]
    weights = [30, 10, 30, 12, 12, 8, 6, 5, 3, 3, 3, *([1] * 300)]
    made = []
    for _ in range(500):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in rng.choices(words, weights, k=rng.randint(0, 60)))
        made.append((rng.choice(["en", "en", "fr", None]), text + rng.choice(["", " new york city", "big apple pie."])))
    return made + [("de", None), ("de", ""), (None, "one two")] + [("es", "lo mismo otra vez")] * 12


@pytest.fixture()
def small(monkeypatch):
    """Limits so small that every step takes several passes."""
    for name, value in (("PIECE", 400), ("PART", 2000), ("KEYS", 150), ("TRIE_PHRASES", 60), ("TRIE_BYTES", 20_000)):
        monkeypatch.setattr(phrases, name, value)


@pytest.mark.parametrize("longest", [3, 4])
def test_phrases_equal_plain_counting(spark, rows, longest):
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string").repartition(5)
    got = sorted(map(tuple, phrases.mine_phrases(docs, least=5, longest=longest, top=40).collect()))
    assert got == plain(rows, 5, longest, 40)


def test_many_passes_give_the_same(spark, rows, small):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    assert sorted(map(tuple, phrases.mine_phrases(docs, least=6).collect())) == plain(rows, 6, 3, 2000)


def test_words_that_are_named_like_languages(spark):
    made = [("de", "brot und salz und brot"), (None, "de novo de novo"), ("en", "es la es"), ("es", "en casa en casa")] * 12
    docs = spark.createDataFrame(made, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, phrases.mine_phrases(docs).collect())) == plain(made, 10, 3, 2000)


def test_scores_beyond_64_bits(spark):
    big = 3 * 10**12
    counts = spark.createDataFrame([("en", "a", big + 1), ("en", "b", big + 7), ("en", "a b", big)], "lang string, phrase string, n long")
    assert [row["score"] for row in phrases.score_phrases(counts).collect()] == [10**6 * big * big // ((big + 1) * (big + 7))]


def test_trie_counts_phrases():
    rng = random.Random(1)
    words = [f"v{i}".encode() for i in range(700)]
    text = [rng.choice(words[: rng.choice([5, 50, 700])]) for _ in range(20_000)]
    listed = sorted({b" ".join(text[i : i + rng.randint(1, 3)]) for i in range(0, 20_000, 2)})
    wanted = Counter(b" ".join(text[i : i + k]) for k in (1, 2, 3) for i in range(len(text) - k + 1))
    assert np.array_equal(phrases.build_trie(listed).count(phrases.Words.of(b" ".join(text)), 3), [wanted[p] for p in listed])


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
