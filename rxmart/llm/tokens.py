"""Token ids of whole texts, computed once per distinct part.

Byte-pair encoders work inside the pieces that their split pattern makes. Both
supported patterns always begin a new piece where white space follows a word,
and, within a word, between letters and other characters. So a text is cut there,
its parts are told apart by 64-bit hashes, and the tokenizers library only sees
parts that the worker has not met yet. Words where a cut inside is in doubt (with
an apostrophe, letters of other scripts, or several white-space characters in a
row) stay whole. The tokenizer's added tokens, such as ``<|endoftext|>``, are parts
of their own wherever they stand, and the text on either side begins or ends there.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxmart.llm.words import range_hashes, slice_bytes

KNOWN_PARTS = 1_000_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
_LETTER = np.zeros(256, bool)
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = _LETTER[0x80:] = True
# First bytes of two-byte letters of Latin alphabets, and of all other non-ASCII characters.
_LATIN = np.zeros(256, bool)
_LATIN[0xC3:0xC9] = True
_OTHER = np.zeros(256, bool)
_OTHER[0xC2] = _OTHER[0xC9:] = True


def _after(flags: np.ndarray) -> np.ndarray:
    """For each position, the flag of the one before."""
    moved = np.empty_like(flags)
    moved[:1] = False
    moved[1:] = flags[:-1]
    return moved


def part_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the parts of a batch of texts begin, as flags by byte."""
    space, letter, latin = _SPACE[data], _LETTER[data], _LATIN[data]
    word = (data == 32) & ~_after(space) & (_after(data < 0x80) | _after(_after(latin)))
    word[text_starts] = True
    # The signs × and ÷, and İ, whose lower case is a letter and a mark.
    after = np.append(data[1:], 0)
    sign = (data == 0xC3) & ((after == 0x97) | (after == 0xB7)) | (data == 0xC4) & (after == 0xB0)
    doubtful = (data == ord("'")) | _OTHER[data] | sign | (space & _after(space))
    first = np.flatnonzero(word)
    plain = np.repeat(~np.logical_or.reduceat(doubtful, first), np.diff(first, append=len(data)))
    opened = _after(word & (data == 32))
    return word | (plain & (letter != _after(letter)) & ~(letter & opened))


class PartTokenizer:
    """Encodes batches of texts with one tokenizer file, without adding special tokens.

    The ids of at most about ``KNOWN_PARTS`` parts are kept; then it starts afresh.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.any_added = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids, self.bounds = np.empty(0, np.uint64), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        codes = [code.ids for code in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, codes), np.int64, len(codes))
        self.hashes = np.append(self.hashes, hashes)
        self.ids = np.append(self.ids, np.fromiter((i for code in codes for i in code), np.uint32, sizes.sum()))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))

    def _added_spans(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        """Start and end of every added token in the joined texts."""
        spans, at = [], 0
        if any(token in raw for token in self.added):
            while match := self.any_added.search(raw, at):
                start, end = match.span()
                whole = np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end, "left")
                at = end if whole else start + 1
                if whole:
                    spans.append((start, end))
        return np.array(spans, np.int64).reshape(-1, 2)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, each followed by ``end_id``, and the bounds of each text."""
        data, offsets = slice_bytes(texts)
        if not len(data):
            return np.full(len(texts), end_id, np.uint32), np.arange(len(texts) + 1)
        raw = data.tobytes()
        added = self._added_spans(raw, offsets)
        begins = np.concatenate([offsets[:-1], added.ravel()])
        starts = part_starts(data, begins[begins < len(data)])
        for start, end in added.tolist():
            starts[start + 1:end] = False
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(data)) - 1
        coded = pa.array(range_hashes(data, first, last)).dictionary_encode()
        distinct, codes = coded.dictionary, coded.indices.to_numpy()
        if len(self.hashes) > KNOWN_PARTS:
            self._forget()
        place = pc.fill_null(pc.index_in(distinct, pa.array(self.hashes)), -1).to_numpy().astype(np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            place[new] = len(self.hashes) + np.arange(len(new))
            example = np.empty(len(distinct), np.int64)
            example[codes] = np.arange(len(codes))
            example = example[new]
            self._learn(distinct.to_numpy()[new], [raw[a:b + 1].decode() for a, b in
                                                   zip(first[example].tolist(), last[example].tolist())])
        place = place[codes]
        sizes = self.bounds[place + 1] - self.bounds[place]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.bounds[place] - ends[:-1], sizes)]
        text_ends = ends[np.searchsorted(first, offsets[1:])]
        return (np.insert(ids, text_ends, np.uint32(end_id)),
                np.append(0, text_ends + np.arange(1, len(texts) + 1)))


@lru_cache(maxsize=2)
def part_tokenizer(path: str) -> PartTokenizer:
    """The worker's tokenizer for a file, kept between batches and tasks."""
    return PartTokenizer(path)
