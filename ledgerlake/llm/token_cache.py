"""Token ids of whole texts, encoding each distinct word once per worker.

Both kinds of vocabularies split a text before they look for tokens. They never join
what stands on both sides of these places: before white space that follows something
else, after a single line break, and between an ASCII letter or digit and a comma or
full stop. So a text can be cut there, and the ids of its pieces put together are the
ids of the text. Pieces repeat, so most are found in a table that the worker keeps
between tasks, by a 64-bit hash. The table is emptied when it reaches ``MOST_PIECES``
entries, which bounds its memory. Cutting, hashing and looking up is done with numpy on
UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm.shingles import Powers, mix

MOST_PIECES = 500_000
_GROUP_BYTES = 250_000
_JOINED = 500
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


#: Byte-level vocabularies write each byte as a letter: printable ones as themselves, the others from 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PLAIN]
BYTE_LETTERS = {b: chr(b) for b in _PLAIN} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}


def _marked(*codes: int) -> np.ndarray:
    marks = np.zeros(256, dtype=bool)
    marks[list(codes)] = True
    return marks


_SPACE = _marked(9, 10, 11, 12, 13, 32)
_WORD = _marked(*range(48, 58), *range(65, 91), *range(97, 123))
_STOP = _marked(44, 46)
_CONTROL = _marked(*range(32))
#: Non-ASCII white space ends in bytes after one of these.
_WIDE_SPACE = _marked(0xE1, 0xE2, 0xE3)


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Marks of the bytes where a piece may begin."""
    space, word = _SPACE[data], _WORD[data]
    starts = np.zeros(len(data), dtype=bool)
    if len(data) > 3:
        before = space[3:] & ~space[2:-1] & ~_CONTROL[data[2:-1]] & (data[1:-2] != 0xC2) & ~_WIDE_SPACE[data[:-3]]
        after = (data[2:-1] == 10) & word[3:] & ~space[1:-2] & ~_CONTROL[data[1:-2]] & (data[:-3] != 0xC2)
        # The byte before the line break must begin its own piece, or nothing is known of what precedes it.
        after &= word[1:-2] | _STOP[data[1:-2]]
        starts[3:] = before | after | (_STOP[data[3:]] & word[2:-1])
    return starts


def _groups(texts: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Lists of texts of about ``_GROUP_BYTES`` together, one text at least."""
    group: list[np.ndarray] = []
    held = 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= _GROUP_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


class WordEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, without special tokens."""

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.mark_id, mark = next((i, t) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self.mark = mark.content

        def ids(text: str) -> list[int]:
            return self.tokenizer.encode(text, add_special_tokens=False).ids

        self.space = "" if ids(" a") == ids("a") else BYTE_LETTERS[32]
        self.lower_cases = ids("A") == ids("a")
        self._forget()

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The worker's encoder for a file."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.begin, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, self.dtype)

    def encode(self, texts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """The ids of each text, given as UTF-8 bytes, in order."""
        for group in _groups(texts):
            ends, _, slot, _ = self._look_up(group)
            size = self.size[slot]
            total = np.concatenate(([0], np.cumsum(size)))
            ids = self.ids[np.repeat(self.begin[slot] - total[:-1], size) + np.arange(total[-1])]
            edges = total[ends]
            for i in range(len(group)):
                yield ids[edges[i] : edges[i + 1]]

    def segments(self, texts: Iterator[np.ndarray], chars: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Characters and tokens of each text's segments, which are runs of pieces of about ``chars`` characters."""
        for group in _groups(texts):
            ends, begin, slot, data = self._look_up(group)
            # Every byte but those that continue a character begins one.
            at = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[np.append(begin, len(data))]
            total = np.concatenate(([0], np.cumsum(self.size[slot])))
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                run = (at[a:b] - at[a]) // chars
                cuts = np.append(a + np.flatnonzero(np.diff(run, prepend=-1)), b)
                yield np.diff(at[cuts]), np.diff(total[cuts])

    def _look_up(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's pieces end, where pieces begin, their table slots, and all bytes."""
        data = np.concatenate(texts)
        ends = np.cumsum([0, *map(len, texts)])
        if not len(data):
            none = np.empty(0, np.int64)
            return np.zeros(len(texts) + 1, np.int64), none, none, data
        starts = _piece_starts(data)
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            # What the neighbouring text holds says nothing about the first bytes of this one.
            starts[a : min(a + 3, b)] = False
        starts[ends[:-1][np.diff(ends) > 0]] = True
        begin = np.flatnonzero(starts)
        end = np.append(begin[1:], len(data))
        forward, backward = Powers.upto(len(data) + 1)
        running = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_VALUE[data] * forward[: len(data)], dtype=np.uint64, out=running[1:])
        hashes = mix((running[end] - running[begin]) * backward[begin])
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._learn(keys, data, begin[first], end[first])
        return np.searchsorted(begin, ends), begin, np.searchsorted(self.keys, keys)[which], data

    def _learn(self, keys: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        if len(self.keys) + len(keys) > MOST_PIECES:
            self._forget()
        if len(self.keys):
            new = self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys
            keys, begin, end = keys[new], begin[new], end[new]
        if not len(keys):
            return
        raw = data.tobytes()
        found = self._ids([raw[b:e].decode() for b, e in zip(begin.tolist(), end.tolist(), strict=True)])
        size = np.array([len(x) for x in found])
        place = np.searchsorted(self.keys, keys)
        self.begin = np.insert(self.begin, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.keys = np.insert(self.keys, place, keys)
        self.ids = np.concatenate((self.ids, *found))

    def _ids(self, pieces: list[str]) -> list[np.ndarray]:
        """The ids of each piece.

        A word of Latin letters is one unit to the vocabulary and goes straight to its
        model; other pieces take the tokenizer's whole way, many in one text that a
        special token parts.
        """
        out: dict[int, np.ndarray] = {}
        rest: list[int] = []
        tokenize = self.tokenizer.model.tokenize
        for i, piece in enumerate(pieces):
            word = piece[1:] if piece[0] == " " else piece
            if not word.isalpha() or max(word) > "\u017f" or "\u0130" in word:
                rest.append(i)
                continue
            word = word.lower() if self.lower_cases else word
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
            word = self.space + word if piece[0] == " " else word
            out[i] = np.array([t.id for t in tokenize(word)], self.dtype)
        for i in range(0, len(rest), _JOINED):
            part = rest[i : i + _JOINED]
            texts = [pieces[k] for k in part]
            found = self.tokenizer.encode(self.mark.join(texts), add_special_tokens=False).ids
            ids = np.array(found, dtype=self.dtype)
            cuts = np.flatnonzero(ids == self.mark_id)
            if len(cuts) == len(part) - 1 and not any("<|" in t for t in texts):
                edges = np.concatenate(([-1], cuts, [len(ids)]))
                out.update((k, ids[a + 1 : b]) for k, a, b in zip(part, edges[:-1], edges[1:], strict=True))
            else:
                for k, text in zip(part, texts, strict=True):
                    out[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        return [out[i] for i in range(len(pieces))]
