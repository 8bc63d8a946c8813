"""SentencePiece encoding and decoding with a streaming Viterbi search.

The best split of a text into pieces is found left to right. Only positions that a piece may still reach
are kept; as soon as the best paths to all of them pass through one boundary, the pieces before it are
final and their ids are written. Memory depends on the longest piece, not on the text.

For a model that merges pairs (BPE), a piece may only follow another if merging their joined text gives just
these two. A split whose neighbours all pass is the one that merging the whole text gives, so the search finds
the model's own ids without merging long texts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from carbonframe.llm.texts import id_and_bytes, portions

#: Words whose ids, and pairs of pieces whose merging, a Python worker remembers.
REMEMBERED = 400_000
#: Stands for the id and score of what is no piece.
ABSENT = (-1, 0.0)
#: The score of what can't be.
NEVER = float("-inf")
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


class Pieces(NamedTuple):
    """A vocabulary: every piece and every beginning of one with id (-1: only a beginning) and score;
    the bytes of each id; the ids of single bytes; the score of an unknown character; the length of the
    longest piece; whether a space can only begin a piece; whether the model merges pairs, best score first."""

    known: dict[str, tuple[int, float]]
    spelled: list[bytes]
    byte_ids: list[int]
    unknown: float
    longest: int
    by_word: bool
    merges: bool = False


def load_pieces(model_file: str) -> Pieces:
    """The vocabulary of a SentencePiece model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    known: dict[str, tuple[int, float]] = {}
    spelled, byte_ids = [], [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            byte_ids[value] = i
            spelled.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            piece = piece.replace("\u2581", " ")
            known[piece] = (i, model.get_score(i))
            spelled.append(piece.encode())
    worst = min(score for _, score in known.values())
    merges = all(score == int(score) for _, score in known.values())  # ranks of merges, not log probabilities
    by_word = not any(" " in piece.lstrip(" ") for piece in known)
    for piece in list(known):
        for end in range(1, len(piece)):
            known.setdefault(piece[:end], (-1, 0.0))
    return Pieces(known, spelled, byte_ids, worst - UNKNOWN_PENALTY, max(map(len, known)), by_word, merges)


class Neighbours(dict):
    """Remembers whether merging leaves two pieces side by side; an empty first piece stands for the text's begin.

    Merging takes the best-scored pair first, then the leftmost. Two pieces stay apart if, while they grow, no
    pair across their border is ever better than the next pair inside them.
    """

    def __init__(self, known: dict[str, tuple[int, float]]) -> None:
        super().__init__()
        self.known = known
        self.grown: dict[str, tuple[list, list] | None] = {}

    def _grow(self, piece: str) -> tuple[list, list] | None:
        """The parts at the piece's begin and at its end while it is merged, each with the score of the merge that
        replaces it, and last the piece itself; None if merging doesn't give the piece."""
        parts, first, last = list(piece), [], []
        while len(parts) > 1:
            joined = [self.known.get(a + b, ABSENT) for a, b in zip(parts, parts[1:])]
            score, at = max((score if i >= 0 else NEVER, -at) for at, (i, score) in enumerate(joined))
            if score == NEVER:
                return None
            if at == 0:
                first.append((parts[0], score))
            if len(parts) - 2 == -at:
                last.append((parts[-1], score))
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return first + [(piece, NEVER)], last + [(piece, NEVER)]

    def __missing__(self, pair: tuple[str, str]) -> bool:
        self[pair] = apart = self._apart(*pair)
        return apart

    def _apart(self, left: str, right: str) -> bool:
        for piece in (left, right):
            if piece not in self.grown:
                self.grown[piece] = self._grow(piece)
        if self.grown[left] is None or self.grown[right] is None:
            return False
        if not left:
            return True
        ends, begins, i, j = self.grown[left][1], self.grown[right][0], 0, 0
        while True:
            (end, inner), (begin, other) = ends[i], begins[j]
            found = self.known.get(end + begin, ABSENT)
            if found[0] >= 0 and found[1] > inner and found[1] >= other:
                return False
            if inner == other == NEVER:
                return True
            if inner >= other:
                i += 1
            else:
                j += 1


def _trace(end: int, sizes: list[int], ids: list[int], text: str, byte_ids: list[int]) -> list[int]:
    """The ids of the best path from the window's begin to ``end``; ``text`` begins with the window."""
    path: list[int] = []
    while end:
        begin = end - sizes[end]
        path += [ids[end]] if ids[end] >= 0 else [byte_ids[b] for b in reversed(text[begin:end].encode())]
        end = begin
    return path[::-1]


def best_pieces(text: str, pieces: Pieces, neighbours: Neighbours | None = None) -> list[int]:
    """The ids of the split with the highest total score; characters without a piece become bytes.

    With ``neighbours``, only splits count whose pieces may all stand side by side; there is just one.
    Of equal splits the one found first, with the earlier last boundary, wins.
    """
    get, unknown, longest, n = pieces.known.get, pieces.unknown, pieces.longest, len(text)
    room = n + 1 if n <= 8 * longest else 8 * longest
    scores, sizes, ids = [NEVER] * room, [0] * room, [-1] * room
    scores[0] = 0.0
    done, final = 0, []  # the window begins at ``done``; ids before it are final
    for at in range(n):
        here = at - done
        if here > 4 * longest and room <= n:
            alive = {end for end in range(here, here + longest) if scores[end] > NEVER}
            while len(alive) > 1:  # back along the best paths until they meet
                last = max(alive)
                alive.remove(last)
                alive.add(last - sizes[last])
            (shared,) = alive
            if shared:
                final += _trace(shared, sizes, ids, text[done : done + shared], pieces.byte_ids)
                for column in (scores, sizes, ids):
                    del column[:shared]
                done, here = done + shared, here - shared
            more = max(8 * longest, here + 2 * longest) - len(scores)
            scores += [NEVER] * more
            sizes += [0] * more
            ids += [-1] * more
        base = scores[here]
        if base == NEVER:
            continue
        left = text[at - sizes[here] : at]
        end = here
        for stop in range(at + 1, n + 1):
            piece = text[at:stop]
            found = get(piece)
            if found is None:
                break
            end += 1
            if found[0] >= 0 and base + found[1] > scores[end] and (neighbours is None or scores[end] == NEVER and neighbours[left, piece]):
                scores[end], sizes[end], ids[end] = base + found[1], stop - at, found[0]
        if base + unknown > scores[here + 1] and get(text[at], ABSENT)[0] < 0:
            scores[here + 1], sizes[here + 1], ids[here + 1] = base + unknown, 1, -1
    return final + _trace(n - done, sizes, ids, text[done:], pieces.byte_ids)


class Encoder(dict):
    """Remembers the ids of words, each with a space before it, as packed 32-bit integers.

    Where a space can only begin a piece, all paths of the search meet before every word, so words are final
    one by one. Longer stretches without spaces are settled inside the search's window.
    """

    def __init__(self, pieces: Pieces) -> None:
        super().__init__()
        self.pieces = pieces
        self.neighbours = Neighbours(pieces.known) if pieces.merges else None

    def _search(self, text: str) -> bytes:
        if self.neighbours is not None and len(self.neighbours) > REMEMBERED:
            self.neighbours.clear()
        return array("i", best_pieces(f" {text}", self.pieces, self.neighbours)).tobytes()

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self._search(word)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; one without characters has none."""
        if not text:
            return b""
        if len(self) > REMEMBERED:
            self.clear()
        if not self.pieces.by_word:
            return self._search(text)
        words = text.split(" ")
        if not all(words):  # spaces in a row belong to the word after them
            words = [word[1:] for word in re.findall(" +[^ ]*", f" {text}")]
        return b"".join(map(self.__getitem__, words))


def decode(ids: Iterable[int], pieces: Pieces) -> str:
    """The text of ``ids``: their pieces joined, without the space that encoding puts first."""
    return b"".join(map(pieces.spelled.__getitem__, ids))[1:].decode(errors="replace")


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """The piece ids of every whole text: doc_id, n_tokens, token_ids and exact.

    ``exact`` tells that decoding the ids gave the text back. An empty text has no ids; a null text has
    null in all three. Repeated rows each get a row; other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(pieces)
        for batch in portions(batches):
            texts = [None if x is None else x.decode() for x in batch.column(1).to_pylist()]
            packed = [None if x is None else encoder.encode(x) for x in texts]
            ids = [None if x is None else np.frombuffer(x, np.int32) for x in packed]
            exact = [None if x is None else decode(i.tolist(), pieces) == x for i, x in zip(ids, texts)]
            missing = pa.array([x is None for x in ids] + [False])
            offsets = pa.array(np.concatenate([[0], np.cumsum([0 if x is None else len(x) for x in ids])]).astype(np.int32), mask=missing.to_numpy(zero_copy_only=False))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(x or b"" for x in packed), np.int32)))
            counts = pa.array([None if x is None else len(x) for x in ids], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, lists, pa.array(exact, pa.bool_())], names=["doc_id", "n_tokens", "token_ids", "exact"])

    return id_and_bytes(docs).mapInArrow(encode, "doc_id long, n_tokens int, token_ids array<int>, exact boolean")
