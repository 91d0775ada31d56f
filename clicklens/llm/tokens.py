"""Fast encoding of whole texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Kinds of bytes, by which texts are cut: white space last, and of it the kinds that are one byte first.
_OTHER, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _BLANK, _SPACE, _WIDE_SPACE = range(8)

#: Unicode white space beyond ASCII.
_WIDE_SPACES = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

#: A word of letters that no tokenizer cuts or combines, with the space before it.
_WORD = re.compile(" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")

#: Longer pieces are not remembered, which bounds the memory that the others take.
_LONGEST = 64


def _kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[0x21:0x7F] = _SIGN
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    for first, last in ("AZ", "az"):
        kinds[ord(first):ord(last) + 1] = _LETTER
    kinds[ord("'")] = _APOSTROPHE
    kinds[ord("\t"):ord("\r") + 1] = _SPACE
    kinds[ord(" ")] = _BLANK
    return kinds


def _borders() -> np.ndarray:
    """Whether a piece may start between two kinds: 1 for yes, 2 if the second is the last white space of its run."""
    borders = np.zeros((8, 8), np.uint8)
    borders[_LETTER:_BLANK, _LETTER:_BLANK] = ~np.eye(4, dtype=bool)
    borders[_SIGN, _APOSTROPHE] = borders[_APOSTROPHE, _SIGN] = 0
    borders[_APOSTROPHE, _LETTER] = 0  # "'s" is one token
    borders[:_BLANK, _BLANK:_WIDE_SPACE] = 1
    borders[_SPACE, :_BLANK] = 1
    borders[_BLANK:, _BLANK:_WIDE_SPACE] = 2
    return borders.ravel()


_KINDS, _BORDERS = _kinds(), _borders()


class TextEncoder:
    """Encodes texts piece by piece and remembers the pieces, which repeat far more than texts do.

    A piece is about a word, with the space before it.  Splitting there never
    changes the ids, as no pre-token reaches over such a border.  Many texts are
    cut at once, and each different piece of them is looked up once.  New words go
    straight to the library's model, written as its pre-tokenizer writes their
    letters; other new pieces are encoded in one call, with a separator between them.
    Special tokens spelled out in a text get their own ids, as by default in the library.
    """

    def __init__(self, path: str, remember: int = 200_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # what was known when the memory was last full
        self._remember = remember
        added = {token.content: i for i, token in self._tokenizer.get_added_tokens_decoder().items()}
        self._separator = next(iter(added))
        self._special = {content: i.to_bytes(4, "little") for content, i in added.items()}
        self._specials = re.compile(b"|".join(re.escape(content.encode()) for content in added))
        self._written = {ord(c): self._as_written(c) for c in map(chr, range(256)) if c == " " or _WORD.fullmatch(c)}

    def _as_written(self, letter: str) -> str:
        """How the model's input spells a letter."""
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(part for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        ids: list[int] = []
        ends = [0]
        tokenize = self._model.tokenize
        for word in "\n".join(words).translate(self._written).split("\n"):
            ids += [token.id for token in tokenize(word)]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        return dict(zip(words, [data[a:b] for a, b in zip(ends, ends[1:])]))

    def _encode_others(self, pieces: list[str]) -> dict[str, bytes]:
        text = self._separator.join(pieces)
        data = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        border = np.frombuffer(self._special[self._separator], "<u4")
        ends = np.append(np.flatnonzero(data == border), len(data)).tolist()
        return {piece: data[a:b].tobytes() for piece, a, b in zip(pieces, [0, *(end + 1 for end in ends)], ends)}

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces."""
        found = list(map(self._known.get, pieces))
        if None in found:
            new: dict[str, bytes] = {}
            words, others = [], []
            for piece in [piece for piece, ids in zip(pieces, found) if ids is None]:
                if ids := self._older.get(piece) or self._special.get(piece):
                    new[piece] = ids
                else:
                    (words if _WORD.fullmatch(piece) else others).append(piece)
            if words:
                new |= self._encode_words(words)
            for at in range(0, len(others), 100):
                new |= self._encode_others(others[at:at + 100])
            found = [new[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
            if len(self._known) >= self._remember:
                self._known, self._older = {}, self._known
            self._known.update((piece, ids) for piece, ids in new.items() if len(piece) <= _LONGEST)
        return found

    def _cut(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Where the pieces of joined texts start, and where the last ends; ``bounds`` are those of the texts."""
        stream = np.frombuffer(data, np.uint8)
        kinds = _KINDS[stream]
        latin = np.flatnonzero(stream == 0xC3)  # the first of two bytes, which are letters but for the signs of
        latin = latin[(stream[latin + 1] & 0xDF) != 0x97]  # multiplication and division
        kinds[latin] = kinds[latin + 1] = _LETTER
        for match in _WIDE_SPACES.finditer(data):
            kinds[match.start():match.end()] = _WIDE_SPACE
        specials = [match.span() for match in self._specials.finditer(data)]
        for start, end in specials:
            kinds[start:end] = _OTHER
        borders = np.ones(len(data) + 1, np.uint8)
        borders[1:-1] = _BORDERS[kinds[:-1] << 3 | kinds[1:]]
        fixed = np.concatenate([bounds, np.array(specials, np.int64).ravel()])
        borders[fixed] = 3
        spaces = np.flatnonzero(borders == 2)
        borders[spaces] = (borders[spaces + 1] != 3) & (kinds[np.minimum(spaces + 1, len(data) - 1)] < _BLANK)
        return np.flatnonzero(borders)

    def encode_all(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as UTF-8, one after the other, and where each text's ids end."""
        data, bounds = b"".join(texts), np.cumsum([0, *map(len, texts)])
        if not data:
            return np.zeros(0, "<u4"), np.zeros(len(texts), np.int64)
        cuts = self._cut(data, bounds)
        pieces = pa.Array.from_buffers(
            pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        known = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, sizes = np.frombuffer(b"".join(known), "<u4"), np.array(list(map(len, known))) // 4
        which = pieces.indices.to_numpy()
        counts = sizes[which]
        ends = np.append(0, np.cumsum(counts))
        at = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts) + np.arange(ends[-1])
        return ids[at], ends[np.searchsorted(cuts, bounds[1:])]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text.encode()])[0].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept for the later tasks of the same Python worker."""
    return TextEncoder(path)
