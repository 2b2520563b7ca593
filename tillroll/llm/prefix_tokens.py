"""SentencePiece BPE by its prefix table.

For merge-built vocabularies, the encoding of every prefix of a text ends in
one certain piece, and the encoding of the whole text is found by walking
those last pieces backwards.  An automaton gives the pieces that end at a
character.  The right one is the piece that stands firm beside the last piece
of the prefix before it: merged on their own, the two stay two.

Pieces never reach over the start of a word (a piece holds the word mark only
at its front), so each distinct word is encoded once and then looked up.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space
KEPT_WORDS = 500_000  # encoded words that a task keeps at hand, and as many that it met before those
_WORD = re.compile(f"{MARK}+[^{MARK}]*")


class PrefixEncoder:
    """Encode and decode with a SentencePiece BPE model that has byte pieces.

    ``pieces`` is the vocabulary in id order, as ``(text, score, kind)`` with
    kind ``"normal"``, ``"byte"`` or ``"control"``.
    """

    def __init__(self, pieces: list[tuple[str, float, str]]):
        normal = {text: number for number, (text, _, kind) in enumerate(pieces) if kind == "normal"}
        self.ids = normal
        self.score = {text: pieces[number][1] for text, number in normal.items()}
        self.byte_ids = [n for n, (_, _, kind) in enumerate(pieces) if kind == "byte"]
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte pieces")
        if any(MARK in text.lstrip(MARK) for text in normal):
            raise ValueError("the model has pieces that reach over a word's start")
        self.bytes = [b"" if kind == "control" else text.replace(MARK, " ").encode() for text, _, kind in pieces]
        for value, number in enumerate(self.byte_ids):
            self.bytes[number] = bytes([value])
        self.automaton = ahocorasick.Automaton()
        for text in normal:
            if self._merge(text) == [text]:  # a piece that merging never makes is never used
                self.automaton.add_word(text, text)
        self.automaton.make_automaton()
        self._firm: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours again and again: the definition of BPE."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.score.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == float("-inf"):
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stands(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when they stand side by side."""
        if len(self._firm) > 4 * KEPT_WORDS:
            self._firm.clear()
        self._firm[left, right] = self._merge(left + right) == [left, right]
        return self._firm[left, right]

    def encode_word(self, word: str) -> array:
        """Ids of one word by its prefix table."""
        last, known, firm = list(word), -1, self._firm  # the last piece of each prefix; a character without one stands alone
        for end, piece in self.automaton.iter(word):
            if end == known:
                continue
            before = end - len(piece)
            if before >= 0:
                stands = firm.get((last[before], piece))
                if not (self._stands(last[before], piece) if stands is None else stands):
                    continue
            last[end], known = piece, end
        found, end = [], len(word) - 1
        while end >= 0:
            piece = last[end]
            number = self.ids.get(piece)
            found.extend([number] if number is not None else [self.byte_ids[b] for b in reversed(piece.encode())])
            end -= len(piece)
        return array("I", reversed(found))

    def _split(self, text: str) -> list[str]:
        """The text's words, each without the one mark that starts it."""
        if MARK in text or "  " in text or text[0] == " ":
            return [word[1:] for word in _WORD.findall(MARK + text.replace(" ", MARK))]
        return text.split(" ")

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, without begin or end ids, as 32-bit integers."""
        if not text:
            return b""
        words, kept = self._split(text), self._words
        try:
            return b"".join([kept[word] for word in words])
        except KeyError:
            if len(kept) >= KEPT_WORDS:
                self._older, self._words = kept, {}
                kept = self._words
            for word in {word for word in words if word not in kept}:
                kept[word] = self._older.get(word) or self.encode_word(MARK + word).tobytes()
            return b"".join([kept[word] for word in words])

    def decode(self, ids) -> str:
        """Text of ids; the space put before the first word is taken off again."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", errors="replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_encoder(model_file: str) -> PrefixEncoder:
    """The encoder of a SentencePiece model file, built once in each process."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kind = lambda n: "byte" if model.is_byte(n) else "control" if model.is_control(n) or model.is_unknown(n) else "normal"
    return PrefixEncoder([(model.id_to_piece(n), model.get_score(n), kind(n)) for n in range(model.get_piece_size())])


def encode(text: Column | str, model_file: str) -> Column:
    """A column of the ids of each whole text (NULL or empty text: no ids)."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(model_file)
        found = [encoder.encode(text) if text else b"" for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return ids(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """A column of the texts of lists of ids (NULL: empty)."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        encoder = load_encoder(model_file)
        values, ends = lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy().cumsum()
        return pa.array([encoder.decode(part.tolist()) for part in np.split(values, ends[:-1])][:len(lists)], pa.string())

    return texts(ids)
