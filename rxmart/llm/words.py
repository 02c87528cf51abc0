"""Vectorised word and shingle hashes over Arrow text batches.

A word is a maximal run of ASCII letters, digits and non-ASCII characters; A-Z
count as a-z. Words get 64-bit hashes straight from the UTF-8 bytes of a whole
batch, so no Python object is made per word. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Lower-cased byte for bytes of words, 0 for all others.
_FOLD = np.zeros(256, np.uint8)
_FOLD[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
SLICE_BYTES = 2 << 20

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        base = np.full(n, _BASE, np.uint64)
        inverse = np.full(n, _BASE_INVERSE, np.uint64)
        base[0] = inverse[0] = 1
        _powers = np.multiply.accumulate(base)
        _inverse_powers = np.multiply.accumulate(inverse)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finishing step of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a batch of texts into (first row, slice) of about ``limit`` bytes; a longer text stays whole."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, texts.slice(first, end - first)
        first = end


def slice_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch of texts and the bounds of each text in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def range_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges from ``first`` to ``last``, both included."""
    _grow_powers(len(data))
    sums = np.cumsum(data * _powers[:len(data)], dtype=np.uint64)
    before = np.where(first > 0, sums[first - 1], np.uint64(0))
    return mix((sums[last] - before) * _inverse_powers[first] + (last - first).astype(np.uint64))


def _spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of every run of bytes marked ``inside``, and per text the index of its first run."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(inside))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    return first, last, np.searchsorted(first, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the index of its first word (one more entry at the end)."""
    data, offsets = slice_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = _FOLD[data]
    first, last, bounds = _spans(data != 0, offsets)
    return range_hashes(data, first, last), bounds


@dataclass
class SpacedWords:
    """The words of a batch of texts when only white space (U+0009 to U+000D and U+0020) ends a word."""

    data: np.ndarray    # the batch's UTF-8 bytes
    first: np.ndarray   # first byte of every word
    last: np.ndarray    # last byte of every word
    bounds: np.ndarray  # per text the index of its first word, and one more entry at the end
    hashes: np.ndarray


def spaced_words(texts: pa.Array, fold_case: bool = False) -> SpacedWords:
    """Find the words between white space; with ``fold_case``, A-Z hash like a-z."""
    data, offsets = slice_bytes(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return SpacedWords(data, none, none, np.zeros(len(texts) + 1, np.int64), np.empty(0, np.uint64))
    first, last, bounds = _spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    folded = data + (((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(32)) if fold_case else data
    return SpacedWords(data, first, last, bounds, range_hashes(folded, first, last))


def sequence_hashes(words: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of first places and lengths that gives hashes of those stretches of ``words``."""
    _grow_powers(len(words) + 1)
    sums = np.append(np.uint64(0), np.cumsum(words * _powers[:len(words)], dtype=np.uint64))
    return lambda first, length: (sums[first + length] - sums[first]) * _inverse_powers[first]


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` consecutive words from each position, and their bounds per text.

    A text of 1 to ``n`` - 1 words has one shingle: all its words.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    shingle_bounds = np.concatenate(([0], np.cumsum(sizes)))
    if not len(words):
        return words, shingle_bounds
    full = np.zeros(len(words), np.uint64)
    used = max(len(words) - n + 1, 0)
    for i in range(n):
        full[:used] = full[:used] * np.uint64(_BASE) + words[i:i + used]
    short = np.flatnonzero((counts > 0) & (counts < n))
    for row in short:
        h = 0
        for w in words[bounds[row]:bounds[row + 1]].tolist():
            h = (h * _BASE + w + 1) & 0xFFFFFFFFFFFFFFFF
        full[bounds[row]] = h
    position = np.arange(shingle_bounds[-1]) + np.repeat(bounds[:-1] - shingle_bounds[:-1], sizes)
    return mix(full[position]), shingle_bounds
