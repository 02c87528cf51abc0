"""Packing of tokenised documents into training sequences by reciprocal-capacity classes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rxmart.llm.tables import plain_texts
from rxmart.llm.tokens import part_tokenizer
from rxmart.llm.words import text_slices

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class HarmonicPacker:
    """Places pieces of documents into sequences of ``capacity`` tokens.

    Documents are cut so that every piece is as long as a ``k``-th of the
    capacity for some ``k``. Pieces of class ``k`` share sequences, and exactly
    ``k`` of them fill one. Only the open sequence of each class is held, at
    most one capacity of tokens per class. What is left in open sequences at
    the end is laid end to end and cut at the capacity; the very last tokens
    form sequences of a power of two, which need no padding.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.next_sequence = first_sequence
        reciprocal = {capacity // k for k in range(1, capacity + 1)}
        self.cut = [0] * (capacity + 1)
        for size in range(1, capacity + 1):
            self.cut[size] = size if size in reciprocal else self.cut[size - 1]
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, size, doc_tokens, ids in pieces:
            self.rows.append((doc_id, start, size, doc_tokens, self.next_sequence, offset, ids))
            offset += size
        self.next_sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Cut one document (its ids as little-endian 32-bit integers) and place its pieces."""
        total, start = len(ids) // 4, 0
        while start < total:
            size = self.cut[min(total - start, self.capacity)]
            waiting = self.open.setdefault(size, [])
            waiting.append((doc_id, start, size, total, ids[4 * start:4 * (start + size)]))
            if len(waiting) == self.capacity // size:
                self._close(self.open.pop(size))
            start += size

    def finish(self) -> None:
        """Join the open sequences of all classes."""
        rest = [piece for size in sorted(self.open, reverse=True) for piece in self.open[size]]
        left = sum(piece[2] for piece in rest)
        self.open.clear()
        room, sequence = 0, []
        for doc_id, start, size, doc_tokens, ids in rest:
            while size:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                used = min(size, room)
                sequence.append((doc_id, start, used, doc_tokens, ids[:4 * used]))
                start, size, room, left, ids = start + used, size - used, room - used, left - used, ids[4 * used:]
                if not room:
                    self._close(sequence)
                    sequence = []

    def take(self) -> pa.RecordBatch:
        """The pieces placed since the last call."""
        columns = list(zip(*self.rows)) if self.rows else [[]] * 7
        self.rows = []
        kinds = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenise every whole text and pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its first
    token in the document), ``length``, ``doc_tokens`` (the document's tokens
    with the closing ``end_id``), ``sequence_id``, ``offset`` (its place in the
    sequence) and ``ids`` (little-endian 32-bit integers). Every token lies in
    one piece, and sequences have no gaps. Each input partition packs alone, so
    nothing is shuffled; a repeated task only replaces its own sequences.

    A null or empty text is a document of ``end_id`` alone. Rows with a null or
    repeated ``doc_id`` are packed like others. An empty table gives no rows;
    other columns are ignored.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = part_tokenizer(tokenizer_path)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, texts in text_slices(plain_texts(batch.column(1))):
                ids, bounds = tokenizer.encode(texts, end_id)
                data, bounds = ids.astype("<u4").tobytes(), (4 * bounds).tolist()
                for i in range(len(texts)):
                    packer.add(doc_ids[first + i], data[bounds[i]:bounds[i + 1]])
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
