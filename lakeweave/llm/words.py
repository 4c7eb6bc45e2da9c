"""Words of many texts at once, as numpy arrays.

The texts of a batch are joined into one buffer, so finding, hashing and windowing words
costs a few array passes instead of a Python step per word. Hashes are the same in every
process. Memory is about 40 bytes per byte of text in a chunk; ``chunks`` keeps chunks
small, and a chunk holds at least one whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint8)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)

#: Bytes that belong to a word when words are separated by ASCII white space.
UNSPACED = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
#: Bytes that belong to a word when only ASCII digits, ASCII letters and everything beyond ASCII do.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, kept for the next call
    unless one text made them unusually long."""
    global _powers, _inverse
    if len(_powers) >= n:
        return _powers, _inverse
    powers, inverse = (np.full(n, base, np.uint64) for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    if n <= 4 * CHUNK_BYTES:
        _powers, _inverse = powers, inverse
    return powers, inverse


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, equal for equal contents."""
    if not len(start):
        return np.zeros(0, np.uint64)
    powers, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of a sequence of texts; ``start`` and ``end`` are byte positions in ``data``."""

    data: np.ndarray  #: all texts, a newline after each
    text_start: np.ndarray  #: position of each text, and the total length
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  #: number of the first word of each text, and the number of words
    hashes: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words that lie in one text."""
        at = np.arange(max(0, len(self.start) - size + 1))
        owner = self.owner
        at = at[owner[at] == owner[at + size - 1]]
        return at, range_hashes(self.hashes, at, at + size)

    def spaced(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The words with one blank after each, and where they start and end there."""
        lengths = self.end - self.start
        end = np.cumsum(lengths + 1) - 1
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.start] = 1
        edges[self.end + 1] -= 1
        kept = self.data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
        if len(end):
            kept[end] = 32
        return kept.tobytes(), end - lengths, end


def find_words(texts: Sequence[bytes | None], in_word: np.ndarray, lower: bool = False) -> Words:
    """Words of UTF-8 texts: longest runs of the bytes marked in ``in_word``; a missing
    text has none. ``lower`` turns A to Z into lower case first."""
    texts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if lower:
        data = _LOWER[data]
    text_start = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    inside = np.concatenate(([False], in_word[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    first = np.searchsorted(start, text_start)
    return Words(data, text_start, start, end, first, range_hashes(_BYTE_VALUES[data], start, end))


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of stretches of raw bytes."""
    return range_hashes(_BYTE_VALUES[data], start, end)


def chunks(texts: Iterable[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``limit`` bytes; missing texts become empty."""
    held, size = [], 0
    for text in texts:
        text = text or b""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held
