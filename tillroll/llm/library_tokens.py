"""Ids of whole texts by a `tokenizers` file, encoding each distinct part of them once.

Both kinds of tokenizer supported here never let a token reach from a word
into the space or the mark after it.  So a text falls into parts that encode
alike wherever they stand, and most parts of a text were met before.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

SLICE_CHARS = 2_000_000  # text whose parts are told apart at a time
PARTS = 20_000  # new parts encoded at a time
WHOLE_CHARS = 500_000  # text that goes through the whole tokenizer at a time; it needs far more memory
KEPT_BYTES = 16 << 20  # parts and their ids that a worker keeps at hand
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies print each byte as one character: itself, or one from U+0100 on.
BYTE_NAMES = {byte: 256 + n for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTED)))}
BREAK = chr(BYTE_NAMES[10])


def _bytes_in(chosen) -> np.ndarray:
    return np.isin(np.arange(256), list(chosen))


_WHITE, _PRINTABLE, _MARK = _bytes_in(b" \n"), _bytes_in(range(33, 127)), _bytes_in(b".,;:!?)]}*&%$#")
_LETTER = _bytes_in(byte for byte in range(128) if chr(byte).isalpha())
# Last two bytes of the white space beyond ASCII.
_WHITE_ENDS = [int.from_bytes(chr(code).encode()[-2:]) for code in range(128, 0x3001) if chr(code).isspace()]


def split_parts(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Parts of all texts in a row, and the number of parts before each text and after the last.

    A text is cut before a mark that follows a letter, and before white space
    that follows something else.  White space that stands together may be one
    token, so it is never cut.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    before, after = data[:-1], data[1:]
    cut = np.zeros(len(data) + 1, bool)
    white = _WHITE[after]
    cut[1:-1] = white & _PRINTABLE[before] | _MARK[after] & _LETTER[before]
    foreign = np.flatnonzero(white & (before > 127))
    ends = data[foreign - 1].astype(np.int32) << 8 | data[foreign]
    cut[foreign[~np.isin(ends, _WHITE_ENDS)] + 1] = True
    cut[offsets] = True
    bounds = np.flatnonzero(cut).astype(np.int32)
    parts = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), texts.buffers()[2]])
    return parts, np.searchsorted(bounds, offsets)


class PartEncoder:
    """Encode texts with a byte-level BPE or a BPE that drops white space.

    ``spaces_count`` says which: byte-level BPE gives a space to the word
    after it, and the other kind puts letters in lower case.
    """

    def __init__(self, tokenizer, spaces_count: bool):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.spaces_count = spaces_count
        self._parts, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _letters(self, part: str) -> str | None:
        """A part of letters alone as the model takes it, or None for other parts."""
        word = part.removeprefix(" ")
        if not word.isalpha():
            return None
        if self.spaces_count:
            return part
        if word.isascii():
            return word.lower()
        word = "".join(map(str.lower, word))
        return word if word.isalpha() and is_normalized("NFC", word) else None

    def _encode_parts(self, parts: list[str]) -> pa.BinaryArray:
        """Ids of each part.  The model takes letters directly; all else goes the whole way."""
        letters = [self._letters(part) for part in parts]
        names = "\n".join(filter(None, letters)).encode().decode("latin-1").translate(BYTE_NAMES).split(BREAK)
        others = [part for part, word in zip(parts, letters) if word is None]
        direct = ([token.id for token in self.model.tokenize(name)] for name in names)
        whole = (found.ids for some in slices(others, WHOLE_CHARS)
                 for found in self.tokenizer.encode_batch_fast(some, add_special_tokens=False))
        ids, ends = [], [0]
        for word in letters:
            ids.extend(next(whole if word is None else direct))
            ends.append(len(ids))
        return pa.Array.from_buffers(pa.binary(), len(parts), [
            None, pa.py_buffer(np.array(ends, np.int32) * 4), pa.py_buffer(np.array(ids, "<u4"))])

    def _encode_slice(self, texts: list[str | None]) -> list[bytes]:
        parts, firsts = split_parts(pa.array([text or "" for text in texts], pa.string()))
        known = len(self._parts)
        coded = pa.concat_arrays([self._parts, parts]).dictionary_encode()  # known parts keep their places
        places = coded.indices[known:]
        distinct = coded.dictionary
        ids = pa.concat_arrays([self._ids, *[self._encode_parts(distinct[start:start + PARTS].to_pylist())
                                             for start in range(known, len(distinct), PARTS)]])
        found = ids.take(places)
        if distinct.nbytes + ids.nbytes > KEPT_BYTES:
            used = places.unique()
            distinct, ids = distinct.take(used), ids.take(used)
        self._parts, self._ids = distinct, ids
        ends = np.frombuffer(found.buffers()[1], np.int32)[firsts].tolist() if len(found) else [0] * len(firsts)
        data = memoryview(found.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers (NULL: none)."""
        return [ids for some in slices(texts) for ids in self._encode_slice(some)]


@lru_cache(maxsize=4)
def load_encoder(tokenizer_file: str) -> PartEncoder:
    """The encoder of a tokenizer file, built once in each process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    import json

    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        spaces_count = json.load(file)["normalizer"] is None
    return PartEncoder(Tokenizer.from_file(tokenizer_file), spaces_count)


def slices(texts: list[str | None], chars: int = SLICE_CHARS):
    """Runs of texts of about ``chars`` characters each."""
    start = size = 0
    for row, text in enumerate(texts):
        size += len(text or "")
        if size >= chars:
            yield texts[start:row + 1]
            start, size = row + 1, 0
    if start < len(texts):
        yield texts[start:]
