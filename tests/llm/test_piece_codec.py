"""Piece ids against the SentencePiece library, on small rows that the tests make up."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from carbonframe.llm import piece_codec


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_are_those_of_the_model(spark, model_file):
    """Nulls, empty and blank texts, spaces in a row, scripts without spaces, repeated rows and clashing columns."""
    rng = random.Random(7)
    texts = [None, "", " ", "   ", " a  b   c ", "Von allen\n\nSeiten\tkam", "don't!!", "aaaaaaaaa" * 300, "日本語の文章" * 400, "🙂 é ß\u0000x", "same", "same"]
    texts += ["".join(rng.choice(["th", "e", "in", "g", " ", "  ", "er", "ß", "1", ".", "\n", "of"]) for _ in range(rng.randint(1, 900))) for _ in range(80)]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts)], "doc_id long, text string, n_tokens int, token_ids string")
    pieces = piece_codec.load_pieces(model_file)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    got = {row.doc_id: (row.n_tokens, row.token_ids, row.exact) for row in piece_codec.encode_documents(docs, pieces).collect()}
    wanted = {i: (None, None, None) if text is None else (len(ids := model.encode(text)), ids, True) for i, text in enumerate(texts)}
    assert got == wanted
    assert piece_codec.encode_documents(docs.limit(0), pieces).count() == 0


def test_neighbours_agree_with_merging():
    """Invented merges over three letters; every text is searched as a whole, through the window."""
    rng = random.Random(11)
    for _ in range(20):
        names = ["a", "b", "c"]
        while len(names) < 25:  # each piece joins two earlier ones, as training does
            name = rng.choice(names) + rng.choice(names)
            if len(name) < 7 and name not in names:
                names.append(name)
        known = {name: (i, -float(i)) for i, name in enumerate(names)}
        for name in names:
            for end in range(1, len(name)):
                known.setdefault(name[:end], (-1, 0.0))
        pieces = piece_codec.Pieces(known, [n.encode() for n in names], [], -1000.0, 6, False, True)
        neighbours = piece_codec.Neighbours(known)
        for size in (1, 2, 5, 40, 300):
            text = "".join(rng.choice("abc") for _ in range(size))
            parts = list(text)
            while True:
                pairs = [(known.get(a + b, (-1,))[0], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
                pairs = [pair for pair in pairs if pair[0] >= 0]
                if not pairs:
                    break
                at = min(pairs)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            assert [names[i] for i in piece_codec.best_pieces(text, pieces, neighbours)] == parts
