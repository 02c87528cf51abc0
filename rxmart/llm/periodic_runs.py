"""Find stretches of a text that repeat the same words over and over, and collapse them.

A run is a stretch of words with a smallest period q (words q apart are the
same) that repeats it at least :data:`REPEATS` times, is at least
:data:`SHORTEST` words long and cannot be made longer.

Every word of a run occurs at least four times in it. So words that are rarer
within their segment split it, which makes further words rare, until nothing
changes. Only what is left is searched for periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxmart.llm.tables import plain_texts
from rxmart.llm.words import SpacedWords, sequence_hashes, spaced_words, text_slices

REPEATS = 4
SHORTEST = 6
# Places compared at once; bounds the memory of a long segment's search.
COMPARED = 1 << 20


def _pieces(kept: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Number the stretches of adjacent kept places within a segment."""
    new = np.ones(len(kept), bool)
    new[1:] = (np.diff(kept) != 1) | (np.diff(segment) != 0)
    return np.cumsum(new) - 1


def frequent_segments(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Split texts at words that are too rare within their segment, until none is left.

    Returns (first place, place after the last) of each surviving segment.
    """
    place = np.arange(len(words))
    segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    done = [np.empty((0, 2), np.int64)]
    while len(place):
        order = np.lexsort((words[place], segment))
        same = np.flatnonzero(np.append(True, (np.diff(segment[order]) != 0) | (np.diff(words[place[order]]) != 0)))
        counts = np.diff(np.append(same, len(order)))
        frequent = np.empty(len(place), bool)
        frequent[order] = np.repeat(counts >= REPEATS, counts)
        # Segments that keep all their words are finished, the others are cut and counted again.
        starts = np.flatnonzero(np.append(True, np.diff(segment) != 0))
        sizes = np.diff(np.append(starts, len(segment)))
        whole = np.logical_and.reduceat(frequent, starts)
        done.append(np.stack([place[starts[whole]], place[starts[whole]] + sizes[whole]], axis=1))
        left = frequent & ~np.repeat(whole, sizes)
        place, segment = place[left], segment[left]
        if len(place):
            segment = _pieces(place, segment)
            long = np.bincount(segment)[segment] >= SHORTEST
            place, segment = place[long], segment[long]
    found = np.concatenate(done)
    return found[found[:, 1] - found[:, 0] >= SHORTEST]


def _agreement(equal, limit: np.ndarray) -> np.ndarray:
    """The largest n up to ``limit`` for which ``equal(n)`` holds, if it holds for all smaller ones too."""
    low, high = np.zeros_like(limit), limit.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = equal(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def _scan_lags(hashed, start: np.ndarray, end: np.ndarray, lag: np.ndarray) -> np.ndarray:
    """Runs (start, end, lag) of segments for one lag each.

    A run of four periods covers three whole periods from some multiple of the
    lag on. So only those places are compared, and every hit is then extended.
    """
    anchors = (end - start) // lag - 2
    row = np.repeat(np.arange(len(lag)), anchors)
    q = lag[row]
    at = start[row] + (np.arange(len(row)) - np.repeat(np.cumsum(anchors) - anchors, anchors)) * q
    hit = np.flatnonzero(hashed(at, 2 * q) == hashed(at + q, 2 * q))
    if not len(hit):
        return np.empty((0, 3), np.int64)
    chain = np.append(True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0))
    head, tail = hit[chain], hit[np.append(chain[1:], True)]
    q, row, first, last = q[head], row[head], at[head], at[tail] + 3 * q[head]
    before = _agreement(lambda n: hashed(first - n, n) == hashed(first - n + q, n), np.minimum(q, first - start[row]))
    after = _agreement(lambda n: hashed(last, n) == hashed(last - q, n), np.minimum(q, end[row] - last))
    runs = np.stack([first - before, last + after, q], axis=1)
    return runs[runs[:, 1] - runs[:, 0] >= np.maximum(SHORTEST, REPEATS * q)]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) of texts given as word hashes, by start and period."""
    segments = frequent_segments(words, bounds)
    lags = (segments[:, 1] - segments[:, 0]) // REPEATS
    found = [np.empty((0, 3), np.int64)]
    if len(segments):
        hashed = sequence_hashes(words)
        row = np.repeat(np.arange(len(segments)), lags)
        lag = np.arange(len(row)) - np.repeat(np.cumsum(lags) - lags, lags) + 1
        start, end = segments[row].T
        work = np.cumsum((end - start) // lag)
        cuts = np.searchsorted(work, np.arange(COMPARED, work[-1] + COMPARED, COMPARED), "right")
        for a, b in zip(np.append(0, cuts), np.append(cuts, len(row))):
            if a < b:
                found.append(_scan_lags(hashed, start[a:b], end[a:b], lag[a:b]))
    runs = np.concatenate(found)
    # A run also repeats with every multiple of its period: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(words: SpacedWords, kept: np.ndarray) -> pa.Array:
    """Per text its kept words, joined by single spaces."""
    place = np.flatnonzero(kept)
    bounds = np.searchsorted(place, words.bounds)
    first, size = words.first[place], words.last[place] - words.first[place] + 2
    size[bounds[1:][np.diff(bounds) > 0] - 1] -= 1  # no space after a text's last word
    after = np.append(0, np.cumsum(size))
    source = np.arange(after[-1]) + np.repeat(first - after[:-1], size)
    out = np.append(words.data, np.uint8(0x20))[source]
    spaces = np.ones(len(place), bool)
    spaces[bounds[1:][np.diff(bounds) > 0] - 1] = False
    out[after[1:][spaces] - 1] = 0x20
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(after[bounds].astype(np.int32)), pa.py_buffer(out))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Returns per row ``doc_id``, ``n_words``, ``runs`` (start, length and period in
    words, by start and period) and ``collapsed`` (the words that no run repeats,
    joined by single spaces). Words stand between white space and are compared
    exactly. Null and empty texts have no words and an empty ``collapsed``. Every
    row is taken by itself, so repeated rows and ids give repeated results, and
    other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(plain_texts(batch.column(1))):
                words = spaced_words(texts)
                runs = find_runs(words.hashes, words.bounds)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                text = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
                columns = [runs[:, 0] - words.bounds[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
                places = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
                cuts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(texts)), pa.array(np.diff(words.bounds), pa.int64()),
                    pa.ListArray.from_arrays(cuts, places), _joined(words, np.cumsum(change)[:-1] == 0),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
