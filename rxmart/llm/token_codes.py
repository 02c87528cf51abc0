"""Token ids stored as directly addressable codes.

An id is split into chunks of eight bits, lowest first. Level 0 holds the first
chunk of every id, level 1 the second chunk of those that have one, and so on.
A bitmap per level marks the ids that continue, and a rank directory counts the
marks before every block of the bitmap, so the place of any id on the next level
follows from one directory entry and one block. Small ids take one byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxmart.llm.tables import plain_texts
from rxmart.llm.tokens import part_tokenizer
from rxmart.llm.words import text_slices

MAGIC = b"DAC1"
BLOCK_BYTES = 32
SEGMENTS = ("part int, segment int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, codes binary")


def encode_segment(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids: a header with each level's length, then per level chunks, bitmap, directory."""
    lengths, body, rest = [], [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), BLOCK_BYTES), dtype=np.uint32)
        lengths.append(len(rest))
        body += [(rest & 0xFF).astype(np.uint8), bitmap, (np.cumsum(marks) - marks).astype("<u4")]
        rest = rest[more] >> np.uint32(8)
    return b"".join([MAGIC, np.array([len(lengths), *lengths], "<u4").tobytes(), *(x.tobytes() for x in body)])


class Segment:
    """Random access to the ids of one encoded segment."""

    def __init__(self, codes: bytes):
        if codes[:4] != MAGIC:
            raise ValueError("not a segment of token codes")
        levels = int(np.frombuffer(codes, "<u4", 1, 4)[0])
        self.levels, at = [], 8 + 4 * levels
        for n in np.frombuffer(codes, "<u4", levels, 8).tolist():
            marked = (n + 7) // 8
            blocks = (marked + BLOCK_BYTES - 1) // BLOCK_BYTES
            self.levels.append((np.frombuffer(codes, np.uint8, n, at), np.frombuffer(codes, np.uint8, marked, at + n),
                                np.frombuffer(codes, "<u4", blocks, at + n + marked)))
            at += n + marked + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        """The ``i``-th id, reading one bitmap block per level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = byte // BLOCK_BYTES
            before = int(np.bitwise_count(bitmap[block * BLOCK_BYTES:byte]).sum())
            i = int(ranks[block]) + before + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level from the highest."""
        ids = np.empty(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            higher, ids = ids, chunks.astype(np.uint32)
            ids[np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)] |= higher << np.uint32(8)
        return ids


def write_token_codes(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Tokenise every whole text and write all ids, documents in ascending ``doc_id`` order, under ``path``.

    The files are Parquet; a row is a segment of whole documents with their
    token counts and codes. ``part`` and ``segment`` give the order. Range
    partitions write independently, and Spark publishes the files of finished
    tasks only, so lost tasks are simply repeated.

    A null or empty text is ``end_id`` alone. Rows with a null ``doc_id`` come
    first; repeated ids stand side by side. An empty table writes no segment.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, segment = part_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in text_slices(plain_texts(batch.column(1))):
                ids, bounds = tokenizer.encode(texts, end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([len(ids)], pa.int64()),
                    pa.array([batch.column(0).slice(first, len(texts)).to_pylist()], pa.list_(pa.int64())),
                    pa.array([np.diff(bounds)], pa.list_(pa.int64())), pa.array([encode_segment(ids)], pa.binary()),
                ], ["part", "segment", "n_tokens", "doc_ids", "doc_tokens", "codes"])
                segment += 1

    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, SEGMENTS).write.parquet(path)


def _segment_starts(segments: DataFrame) -> DataFrame:
    """``part``, ``segment``, ``start`` (ids before the segment) and ``n_tokens``, without reading any codes.

    Starts are running sums over the segments of a part, after the totals of
    the parts before it (one row per part).
    """
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "segment", "n_tokens", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("inside"))
    return starts.join(parts, "part").select(
        "part", "segment", (F.col("part_start") + F.col("inside")).alias("start"), "n_tokens")


def read_tokens(spark: SparkSession, path: str, positions: Sequence[int]) -> DataFrame:
    """The ids at the given places of written token codes: ``position`` (ids before it) and ``token``.

    Finds the segments that hold the positions from their sizes, then reads the
    codes of these segments only and takes each id by itself, without decoding
    the rest. The positions pass through the driver, so ask for a list, not for a
    corpus. Repeated positions give one row, those outside the corpus none.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    asked = F.lit(np.unique(np.array(positions, np.int64)).tolist()).cast("array<long>")
    held = F.filter(asked, lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_tokens")))
    places = {(row.part, row.segment): (row.start, row.held) for row in
              _segment_starts(segments).select("part", "segment", "start", held.alias("held")).where("size(held) > 0").collect()}
    wanted = F.lit(False)
    for part in {part for part, _ in places}:
        wanted |= (F.col("part") == part) & F.col("segment").isin([segment for p, segment in places if p == part])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, codes in zip(*(column.to_pylist() for column in batch.columns)):
                start, held = places[part, number]
                segment = Segment(codes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, pa.int64()), pa.array([segment[p - start] for p in held], pa.int64())], ["position", "token"])

    return segments.where(wanted).select("part", "segment", "codes").mapInArrow(look_up, "position long, token long")


def read_token_codes(spark: SparkSession, path: str) -> DataFrame:
    """Every document of written token codes: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids`` (binary)."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    starts = _segment_starts(segments).drop("n_tokens")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, codes in zip(*(batch.column(i) for i in range(4))):
                ids, sizes = Segment(codes.as_py()).all(), np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                    pa.array([data[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(starts, ["part", "segment"]).select("start", "doc_ids", "doc_tokens", "codes")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
