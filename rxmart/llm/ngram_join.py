"""Similarity join of documents on their word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.components import connected_components
from rxmart.llm.minhash import bands_for, multipliers
from rxmart.llm.tables import join_summary, plain_texts, stored
from rxmart.llm.words import mix, shingle_hashes, text_slices, word_hashes

BLOCK = 512
MOST_HASHES = 256


def _ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct n-gram hashes of each text, with its row."""
    for first, part in text_slices(texts):
        grams, bounds = shingle_hashes(*word_hashes(part), n)
        for i in range(len(part)):
            yield first + i, np.unique(grams[bounds[i]:bounds[i + 1]])


def ngram_signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``ngram_set`` (128-bit identity of the set of n-grams, null without words) and ``bands`` (hashes)."""
    factors = multipliers(bands * rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, signatures = [], []
            for _, grams in _ngram_sets(plain_texts(batch.column(1)), n):
                if not len(grams):
                    keys.append(None)
                    signatures.append(None)
                    continue
                keys.append(grams.sum(dtype=np.uint64).tobytes() + mix(grams ^ factors[0]).sum(dtype=np.uint64).tobytes())
                lowest = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
                for at in range(0, len(grams), 4096):
                    lowest = np.minimum(lowest, (grams[at:at + 4096, None] * factors).min(axis=0))
                band = np.zeros(bands, np.uint64)
                for row in lowest.reshape(bands, rows).T:
                    band = mix(band + row)
                signatures.append(band.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
                ["doc_id", "ngram_set", "bands"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        sign, "doc_id long, ngram_set binary, bands array<long>")


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many elements every two sets share, from products of blocks of their incidence matrix."""
    sizes = [len(s) for s in sets]
    elements, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[places] > 1
    owners, places = owners[shared], np.unique(places[shared], return_inverse=True)[1]
    order = np.argsort(places, kind="stable")
    owners, places = owners[order], places[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(places[-1]) + 1 if len(places) else 0, columns):
        a, b = np.searchsorted(places, [at, at + columns])
        incidence = np.zeros((len(sets), columns), np.float32)
        incidence[owners[a:b], places[a:b] - at] = 1
        common += incidence @ incidence.T
    np.fill_diagonal(common, sizes)
    return common


def _verify(rows: pa.Table, n: int, similarity: float) -> Iterator[tuple]:
    """Per document of a work unit: (node, links, linked node), looking at pairs of the same component and block pair."""
    component, low, high, block = (rows.column(c).to_numpy() for c in ("component", "low", "high", "block"))
    node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
    texts = rows.column("text").combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    sets = [grams for _, grams in _ngram_sets(plain_texts(texts), n)]
    order = np.lexsort((node, high, low, component))
    keys = np.stack([component[order], low[order], high[order]])
    starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    for members in np.split(order, starts[1:]):
        common = common_counts([sets[i] for i in members])
        sizes = common.diagonal()
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(linked, False)
        if low[members[0]] != high[members[0]]:
            linked &= block[members][:, None] != block[members]
        links = linked @ copies[members]
        first = np.where(linked.any(axis=1), linked.argmax(axis=1), -1)
        root = np.arange(len(members))
        while True:
            near = np.where(linked, root, len(members)).min(axis=1)
            lower = np.minimum(root, near)
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        for i in np.flatnonzero(first >= 0):
            yield int(node[members[i]]), int(links[i]), int(node[members[root[i]]])


def ngram_jaccard_join(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Find all documents whose sets of word n-grams have a Jaccard similarity of at least ``similarity``.

    Returns per document ``doc_id``, ``class_id`` (the smallest ``doc_id`` that
    links lead to, its own without any) and ``links`` (how many other documents
    are that similar, copies included).

    Documents with equal n-gram sets are one node with a number of copies.
    MinHash bands, sized for ``recall`` at the threshold, put similar nodes into
    common buckets; each bucket ties its nodes to its smallest one, so a bucket
    of any size adds only as many rows as it has nodes. Within each set of nodes
    tied together, all pairs are then compared on full n-gram sets. Large sets
    are cut into blocks, and every two blocks are one piece of work, so no task
    holds a whole group and no pair leaves a task.

    Texts with no word have no links. Texts of fewer than ``n`` words count as
    one n-gram. Rows with a null ``doc_id`` are returned as documents without
    links. An empty table gives an empty result; other columns are ignored.
    """
    bands, rows = bands_for(similarity, recall, MOST_HASHES)
    signed = stored(ngram_signatures(docs, n, bands, rows), "ngram-signatures")
    known = signed.where("doc_id is not null and ngram_set is not null")
    nodes = known.groupBy("ngram_set").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes, "ngram-nodes")

    keys = known.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), F.posexplode("bands").alias("band", "key")).select(
        "node", F.xxhash64("band", "key").alias("bucket"))
    buckets = keys.groupBy("bucket").agg(F.min("node").alias("b"), F.count("*").alias("size")).where("size > 1")
    ties = join_summary(keys, buckets, "bucket").select(F.col("node").alias("a"), "b")
    groups = connected_components(ties)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = join_summary(groups, sizes, "component").join(nodes, "node").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    work = members.select(
        "node", "copies", "component", "block", "blocks",
        F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other")).select(
        "node", "copies", "component", "block", "blocks", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    units = max(1, groups.count() // BLOCK)
    unit = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(units))).otherwise(
        F.xxhash64("component", "low", "high"))
    texts = docs.selectExpr("cast(doc_id as long) node", "text").join(members.select("node"), "node", "left_semi")
    texts = texts.dropDuplicates(["node"])
    compared = stored(
        work.withColumn("unit", unit).join(texts, "node").groupBy("unit").applyInArrow(
            lambda table: pa.Table.from_arrays(
                [pa.array(c, pa.int64()) for c in (list(zip(*_verify(table, n, similarity))) or [[]] * 3)],
                ["node", "links", "root"]),
            "node long, links long, root long"), "ngram-links")

    classes = connected_components(compared.selectExpr("node a", "root b"))
    found = compared.groupBy("node").agg(F.sum("links").alias("links")).join(
        classes.withColumnRenamed("component", "class_id"), "node", "left")
    found = nodes.join(found, "node", "left").select(
        "ngram_set", F.coalesce("class_id", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("ngram_set")).alias("ngram_set")).join(
        found, "ngram_set", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
