"""Word shingles of whole texts as 64-bit hashes, computed on UTF-8 bytes with numpy.

Words are runs of bytes other than space and 0x09-0x0D; A-Z count as a-z. A
shingle is five consecutive words. A text of one to four words has one shingle,
its whole word sequence; a text without words has none. Every distinct shingle
of a text becomes one hash; two different shingles share a hash with a chance of
2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_MASK = 2**64
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, _MASK)
_POSITION = np.array([pow(0xD6E8FEB86659FD93, i + 1, _MASK) for i in range(SHINGLE_WORDS)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BYTE_VALUE = mix(_LOWER + np.uint64(_STEP))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Powers:
    """Powers of the byte step and of its inverse, grown to the longest text seen."""

    forward = np.ones(1, dtype=np.uint64)
    backward = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forward) < n:
            size = max(n + n // 4, 1 << 16)
            for name, base in (("forward", _STEP), ("backward", _STEP_BACK)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.forward, cls.backward


#: Everything in ASCII but letters and digits.
NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_hashes(text: np.ndarray, between: np.ndarray = _IS_SPACE) -> np.ndarray:
    """Hashes of the words of one text, given as UTF-8 bytes, in order; ``between`` marks bytes outside words."""
    edge = np.flatnonzero(np.diff(np.concatenate(([True], between[text], [True]))))
    start, end = edge[::2], edge[1::2]
    forward, backward = Powers.upto(len(text) + 1)
    running = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[text] * forward[: len(text)], dtype=np.uint64, out=running[1:])
    return mix((running[end] - running[start]) * backward[start])


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Distinct shingle hashes of one text, ascending."""
    words = word_hashes(text)
    count = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    total = np.zeros(count, dtype=np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total += words[i : i + count] * _POSITION[i]
    return np.unique(mix(total))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    column = column.fill_null("") if column.null_count else column
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    for i in range(len(column)):
        yield data[offsets[i] : offsets[i + 1]]
