"""SentencePiece encoding and decoding with a prefix table.

A byte-pair encoding has one last token for every prefix of a text.  An automaton gives all
pieces that end at a place; the last token there is the one piece that is compatible with the
last token of the prefix before it.  Once the table is full, the ids are read off backwards.

Two tokens are compatible if no merge across the seam between them would have come first.  This
is found by replaying, in order of priority, the merges at the right edge of the left token and
at the left edge of the right one.

The model merges by piece, not by pair, and no piece holds a space behind another character, so
the text between two spaces is encoded once and remembered.  Runs of spaces have pieces of equal
priority, which merge from the left.  Characters without a piece are encoded as bytes.  Models
that normalise texts or hold other kinds of pieces are refused.

Null and empty texts have no ids.  Decoding gives back the text.  Texts of any length are encoded
whole, repeated rows each time, and an empty table gives an empty result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = "▁"
#: Words that a process keeps in each of two halves, about 20 MB; the words not met again go first.
_MOST_WORDS, _LONGEST_WORD = 100_000, 100
_BYTES_AT_ONCE = 1 << 20


class _State(dict):
    """A state of the automaton: the longest end of the text read that begins a piece.  Gives the next
    state for a character, worked out when first needed, and in ``pieces`` the length and id of all
    pieces that end here, the longest first."""

    __slots__ = ("coder", "text", "pieces")

    def __init__(self, coder: PieceCoder, text: str) -> None:
        self.coder, self.text = coder, text
        ends = ((len(text) - i, coder.pieces.get(text[i:])) for i in range(len(text)))
        self.pieces = tuple(x for x in ends if x[1] is not None)

    def __missing__(self, character: str) -> _State:
        text, states = self.text + character, self.coder.states
        while text not in states:
            text = text[1:]
        if states[text] is None:
            states[text] = _State(self.coder, text)
        self[character] = found = states[text]
        return found


class PieceCoder:
    """Encodes and decodes texts with the pieces of one model."""

    def __init__(self, model_file: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
            raise ValueError("only models that leave texts as they are can be used")
        ids = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in ids]
        self.byte_ids = {int(names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.decoded = [bytes([int(names[i][1:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else names[i].replace(SPACE, " ").encode() for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.runs = {len(names[i]): i for i in plain if not names[i].strip(SPACE)}
        self.pieces = {names[i]: i for i in plain if names[i] == SPACE or names[i].strip(SPACE)}
        if any(SPACE in name[1:] for name in self.pieces):
            raise ValueError("only models whose pieces begin with their one space can be used")
        self.characters = frozenset(name for name in self.pieces if len(name) == 1)
        self.names, self.priority = names, {i: model.get_score(i) for i in plain}
        self.states: dict[str, _State | None] = {name[:i]: None for name in self.pieces for i in range(len(name) + 1)}
        self.start = self.states[""] = _State(self, "")
        self.edges: dict[int, tuple[list, list]] = {}
        self.fits: list[dict[int, bool]] = [{} for _ in ids]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _edges(self, piece: int) -> tuple[list, list]:
        """The pieces at the left and right edge of a piece while it is merged, each with the
        priority of the merge that takes it up."""
        found = self.edges.get(piece)
        if found is None:
            parts = [self.pieces[c] for c in self.names[piece]]
            left, right = [], []
            while len(parts) > 1:
                at = max(range(len(parts) - 1), key=lambda i: (self._joined(parts[i], parts[i + 1]), -i))
                priority = self._joined(parts[at], parts[at + 1])
                if at == 0:
                    left.append((parts[0], priority))
                if at == len(parts) - 2:
                    right.append((parts[-1], priority))
                parts[at : at + 2] = [self.pieces[self.names[parts[at]] + self.names[parts[at + 1]]]]
            self.edges[piece] = found = ([*left, (piece, float("-inf"))], [*right, (piece, float("-inf"))])
        return found

    def _joined(self, left: int, right: int) -> float:
        """The priority of merging two pieces; without a piece for both, the lowest."""
        return self.priority.get(self.pieces.get(self.names[left] + self.names[right], -1), float("-inf"))

    def compatible(self, left: int, right: int) -> bool:
        ends, begins, i, j = self._edges(left)[1], self._edges(right)[0], 0, 0
        while True:
            seam, (a, before), (b, after) = self._joined(ends[i][0], begins[j][0]), ends[i], begins[j]
            if seam > before and seam >= after and seam > float("-inf"):  # of equal merges, the leftmost comes first
                return False
            if before == after == float("-inf"):
                return True
            if before >= after:
                i += 1
            else:
                j += 1

    def _known_characters(self, text: str) -> list[int]:
        """Ids of a text all of whose characters have pieces."""
        last, fits, state, end = [0] * (len(text) + 1), self.fits, self.start, 0
        for character in text:
            state = state[character]
            end += 1
            for length, piece in state.pieces:
                if length == end:
                    last[end] = piece
                    break
                left = last[end - length]
                if left:
                    fit = fits[left].get(piece)
                    if fit is None:
                        fit = fits[left][piece] = self.compatible(left, piece)
                    if fit:
                        last[end] = piece
                        break
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= len(self.names[last[at]])
        return ids[::-1]

    def _word(self, word: str) -> list[int]:
        """Ids of one space and the characters up to the next."""
        if self.characters.issuperset(word):
            return self._known_characters(word)
        ids, start = [], 0
        for i, c in enumerate(word):
            if c not in self.pieces:
                ids += self._known_characters(word[start:i]) + [self.byte_ids[b] for b in c.encode()]
                start = i + 1
        return ids + self._known_characters(word[start:])

    def _spaces(self, n: int) -> list[int]:
        """Ids of a run of spaces, merged from the left."""
        runs: list[int] = []
        for _ in range(n):
            runs.append(1)
            while len(runs) > 1 and runs[-2] + runs[-1] in self.runs:
                runs[-2:] = [runs[-2] + runs[-1]]
        return [self.runs[x] for x in runs]

    def _of(self, word: str) -> bytes:
        """Ids of a word with the space before it, kept for the next time."""
        found = self.older.get(word) or _packed(self._word(SPACE + word))
        if len(self.known) >= _MOST_WORDS:
            self.known, self.older = {}, self.known
        if len(word) <= _LONGEST_WORD:
            self.known[word] = found
        return found

    def packed(self, text: str | None) -> bytes:
        """Ids of a text, four bytes each."""
        if not text:
            return b""
        ids: list[bytes] = []
        spaces, alone = 0, _packed([self.runs[1]])
        for word in text.replace(SPACE, " ").split(" "):
            spaces += 1
            if word:
                found = self.known.get(word) or self._of(word)
                if spaces > 1:
                    merged = not found.startswith(alone)
                    ids.append(_packed(self._spaces(spaces - merged)))
                    found = found if merged else found[4:]
                ids.append(found)
                spaces = 0
        return b"".join(ids) + _packed(self._spaces(spaces))

    def encode(self, text: str | None) -> list[int]:
        return array("i", self.packed(text)).tolist()

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.decoded.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@cache
def _coder(model_file: str) -> PieceCoder:
    """One for all tasks that a Python process runs."""
    return PieceCoder(model_file)


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ids (array) and decoded, the text made from them."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file)
        for batch in batches:
            size = pc.binary_length(batch["text"]).fill_null(0).to_numpy().cumsum()
            edges = [0, *(np.flatnonzero(np.diff(size // _BYTES_AT_ONCE)) + 1).tolist(), len(size)]
            for part in (batch.slice(start, end - start) for start, end in zip(edges, edges[1:]) if end > start):
                ids = [coder.packed(x) for x in part["text"].to_pylist()]
                decoded = pa.array((coder.decode(array("i", x)) for x in ids), pa.string())
                ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, decoded], ["doc_id", "ids", "decoded"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(code, "doc_id long, ids array<int>, decoded string")
