"""Search for benchmark items inside documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.llm.minhash import bands_for, multipliers
from rxmart.llm.tables import plain_texts, stored
from rxmart.llm.words import mix, shingle_hashes, text_slices, word_hashes

FILTER_BITS = 26
MOST_HASHES = 128


def bands_by_size(containment: float, recall: float, most_hashes: int = MOST_HASHES) -> dict[int, tuple[int, int]]:
    """MinHash bands and rows for every size step between a document and an item it may hold.

    Sizes are classes of powers of two. A document ``step`` classes above an item has at most
    2^(step + 1) times its shingles, which bounds their Jaccard similarity from below. Steps
    whose bound needs more than ``most_hashes`` hashes are left out.
    """
    steps = {}
    step = math.floor(math.log2(containment))
    while True:
        try:
            steps[step] = bands_for(containment / (1 + 2 ** (step + 1) - containment), recall, most_hashes)
        except ValueError:
            return steps
        step += 1


def _size_class(shingles: np.ndarray) -> int:
    return len(shingles).bit_length() - 1


def _band_keys(shingles: np.ndarray, bands: dict[tuple[int, int], tuple[int, int]]) -> np.ndarray:
    """One key per band for every (item's size class, size step) in ``bands``."""
    if not bands:
        return np.empty(0, np.int64)
    lowest = np.array([(shingles * factor).min() for factor in multipliers(max(b * r for b, r in bands.values()))])
    keys = []
    for (item_class, step), (count, rows) in bands.items():
        key = mix(np.arange(count, dtype=np.uint64) + np.uint64((item_class << 40) + ((step + 64) << 20)))
        for row in lowest[:count * rows].reshape(count, rows).T:
            key = mix(key ^ row)
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def item_signatures(items: DataFrame, n: int, steps: dict[int, tuple[int, int]]) -> DataFrame:
    """``item_id``, ``size_class``, distinct ``shingles`` and MinHash band ``keys`` of every item that has words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, bounds = shingle_hashes(*word_hashes(plain_texts(batch.column(1))), n)
            sets = [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]
            keys = [_band_keys(s, {(_size_class(s), step): b for step, b in steps.items()} if len(s) else {}) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_size_class(s) for s in sets], pa.int32()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))],
                ["item_id", "size_class", "shingles", "keys"])

    return items.selectExpr("cast(item_id as long) item_id", "text").where("item_id is not null").mapInArrow(
        sign, "item_id long, size_class int, shingles array<long>, keys array<long>").where("size(shingles) > 0").distinct()


def find_contained_items(docs: DataFrame, items: DataFrame, n: int = 5, containment: float = 0.8,
                         recall: float = 0.999) -> DataFrame:
    """Find the items of which at least ``containment`` of the shingles (runs of ``n`` words) stand in a document.

    Returns one row per document and item found: ``doc_id``, ``item_id`` and
    ``containment`` (the share of the item's shingles found anywhere in the document).

    Workers keep the shingles of a document that a fixed-size bit filter of all
    items' shingles knows, so a long document shrinks to what it may share with items.
    Documents and items are partitioned by the size of these sets. Their sizes bound the
    similarity of a document and an item it holds, and each pair of sizes gets the MinHash
    bands that find such a pair with probability ``recall``. Documents too large beside an
    item for ``MOST_HASHES`` hashes are matched on the item's rarest shingles: as enough of
    them can't all be missing, that finds every pair. Exact shingle sets then decide.

    Null and empty texts hold no item. Items of fewer than ``n`` words count as
    one shingle, which only a document of the same words has. Rows with a null
    id are ignored; repeated rows give one result. Other columns are ignored.
    """
    steps = bands_by_size(containment, recall)
    signed = stored(item_signatures(items, n, steps), "item-signatures").withColumn("item_set", F.xxhash64("shingles"))
    grams = signed.select("item_id", "item_set", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # At most 2^FILTER_BITS / 64 words, whatever the number of items.
    words = grams.select(F.shiftrightunsigned("shingle", 64 - FILTER_BITS).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))
    known = np.zeros((1 << FILTER_BITS) // 64, np.int64)
    for row in words.toLocalIterator():
        known[row.word] = row.bits
    occupied = np.flatnonzero(known)
    sent = docs.sparkSession.sparkContext.broadcast((occupied.astype(np.int32), known[occupied]))
    # A class per power of two: at most some thirty rows.
    classes = [row.size_class for row in signed.select("size_class").distinct().collect()]

    def document_keys(shingles: np.ndarray) -> np.ndarray:
        size = _size_class(shingles)
        keys = _band_keys(shingles, {(c, size - c): steps[size - c] for c in classes if size - c in steps})
        if any(size - c > max(steps) for c in classes):
            keys = np.concatenate((keys, shingles.view(np.int64)))
        return keys

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((1 << FILTER_BITS) // 64, np.int64)
        bits[sent.value[0]] = sent.value[1]
        bits = bits.view(np.uint8)
        for batch in batches:
            for first, texts in text_slices(plain_texts(batch.column(1))):
                shingles, bounds = shingle_hashes(*word_hashes(texts), n)
                bit = shingles >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                cuts = np.searchsorted(hit, bounds)
                rows = np.flatnonzero(np.diff(cuts))
                sets = [np.unique(shingles[hit[cuts[r]:cuts[r + 1]]]) for r in rows]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + rows)),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([document_keys(s) for s in sets], pa.list_(pa.int64()))], ["doc_id", "found", "keys"])

    found = stored(docs.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null").mapInArrow(
        search, "doc_id long, found array<long>, keys array<long>").where("size(keys) > 0"),
        "known-shingles").withColumn("found_set", F.xxhash64("found"))
    rarest = Window.partitionBy("item_id", "item_set").orderBy("items", "shingle")
    missing = F.floor(F.col("size") * (1 - containment) + 1e-6)
    telling = (grams.join(grams.groupBy("shingle").agg(F.count("*").alias("items")), "shingle")
               .withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= missing + 1)
               .select("item_id", "item_set", F.col("shingle").alias("key")))
    named = signed.select("item_id", "item_set", F.explode("keys").alias("key")).unionByName(telling)
    candidates = (found.select("doc_id", "found_set", F.explode("keys").alias("key")).join(named, "key")
                  .select("doc_id", "found_set", "item_id", "item_set").distinct())
    shared = F.size(F.array_intersect("shingles", "found")) / F.size("shingles")
    return (candidates.join(found.drop("keys"), ["doc_id", "found_set"])
            .join(signed.select("item_id", "item_set", "shingles"), ["item_id", "item_set"])
            .select("doc_id", "item_id", shared.alias("containment")).where(F.col("containment") >= containment)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
