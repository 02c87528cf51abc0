"""Groups of near copies, searched with compressed MinHash registers.

A document's word shingles are dealt over registers by hash. Of the smallest
hash in each, a register keeps only the number of leading zeros and the next
ten bits (HyperMinHash): two bytes instead of eight. Some registers together
are a band, and documents with an equal band are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.llm.components import connected_components
from rxmart.llm.minhash import bands_for
from rxmart.llm.tables import join_summary, plain_texts, stored
from rxmart.llm.words import mix, shingle_hashes, spaced_words, text_slices

MOST_REGISTERS = 256
MANTISSA_BITS = 10
EMPTY = np.iinfo(np.uint64).max
# How many standard deviations below the threshold an estimate may lie before a pair is ruled out. Small sets get
# the weight of one shingle on top: two shingles in one register shift their estimates.
MARGIN = 3
# Nodes on each side of one comparison of a bucket's members.
BLOCK = 512


def _probes(registers: int) -> np.ndarray:
    """For every register, the order in which others lend it a value."""
    order = np.arange(registers, dtype=np.uint64)
    return np.argsort(mix(order[:, None] * np.uint64(registers) + order + np.uint64(1)), axis=1)


def compressed_registers(shingles: np.ndarray, bounds: np.ndarray, registers: int) -> np.ndarray:
    """One row of 16-bit registers per text that has shingles.

    Small sets leave registers empty. Each takes the value of the first filled one
    in its own fixed order, so that two sets agree in any register with the
    probability of their similarity, whatever their size.
    """
    sizes = np.diff(bounds)
    lowest = np.full((np.count_nonzero(sizes), registers), EMPTY)
    row = np.repeat(np.arange(len(lowest)), sizes[sizes > 0])
    place = ((shingles >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
    np.minimum.at(lowest.reshape(-1), row * registers + place.astype(np.int64), mix(shingles + np.uint64(1)))
    filled, probes = lowest != EMPTY, _probes(registers)
    row, place = np.nonzero(~filled)
    for step in range(registers):
        if not len(row):
            break
        lender = probes[place, step]
        found = filled[row, lender]
        lowest[row[found], place[found]] = lowest[row[found], lender[found]]
        row, place = row[~found], place[~found]
    fraction, exponent = np.frexp(lowest.astype(np.float64))
    zeros = np.minimum(64 - exponent, 63)
    return ((zeros << MANTISSA_BITS) | ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of unrelated sets of sizes ``a`` and ``b`` are equal.

    The smallest of n hashes has density n exp(-n x), and a register tells apart cells of
    width 2^-r times the power of two below x, on average x / (2 ln 2). Integrated over x for both sets.
    """
    return a * b / (a + b) ** 2 / (2 * np.log(2)) / (1 << MANTISSA_BITS)


def _unpacked(registers: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(registers.to_pylist()), np.uint16).reshape(len(registers), -1)


def corrected(agreement: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers of sets of sizes ``a`` and ``b``, less what compression adds."""
    chance = chance_agreement(a.astype(np.float64), b.astype(np.float64))
    return (agreement - chance) / (1 - chance)


def estimated_similarity(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    """Estimates for pairs of registers and set sizes."""
    if not len(a):
        return pa.array([], pa.float64())
    return pa.array(corrected((_unpacked(a) == _unpacked(b)).mean(axis=1), n_a.to_numpy(), n_b.to_numpy()))


def overlap_enough(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share ``percent`` of their union, in whole numbers."""
    place = np.minimum(np.searchsorted(one, other), len(one) - 1)
    common = int(np.count_nonzero(one[place] == other))
    return 100 * common >= percent * (len(one) + len(other) - common)


def _similar(percent: int) -> Column:
    """Whether the sets of shingles of a pair overlap enough."""
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([overlap_enough(x.values.to_numpy(), y.values.to_numpy(), percent) for x, y in zip(a, b)], pa.bool_())
    return F.arrow_udf(compare, "boolean")("shingles_a", "shingles_b")


def _shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, distinct shingles per text) of slices of a batch."""
    for first, part in text_slices(plain_texts(texts)):
        words = spaced_words(part, fold_case=True)
        grams, bounds = shingle_hashes(words.hashes, words.bounds, n)
        yield first, [np.unique(grams[a:b]) for a, b in zip(bounds, bounds[1:])]


def _node(grams: np.ndarray) -> int | None:
    """A 64-bit name of a set of shingles; None for the empty set."""
    return int(mix(grams).sum(dtype=np.uint64).view(np.int64)) if len(grams) else None


def sketch_documents(docs: DataFrame, n: int, registers: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (names the set of shingles; null without words) and ``registers`` per document."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in _shingle_sets(batch.column(1), n):
                sizes = np.array([len(s) for s in sets])
                packed = iter(compressed_registers(np.concatenate(sets), np.append(0, np.cumsum(sizes)), registers))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), pa.array(sizes, pa.int64()), pa.array(map(_node, sets), pa.int64()),
                    pa.array([next(packed).tobytes() if size else None for size in sizes], pa.binary()),
                ], ["doc_id", "n_shingles", "node", "registers"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, node long, registers binary")


def _sets_of(docs: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """``node`` and its sorted ``shingles``, cut anew from one document of each node."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _shingle_sets(batch.column(0), n):
                yield pa.RecordBatch.from_arrays([
                    pa.array(map(_node, sets), pa.int64()), pa.array([np.sort(s.view(np.int64)) for s in sets], pa.list_(pa.int64()))],
                    ["node", "shingles"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text").join(nodes.select("doc_id"), "doc_id", "left_semi")
    return texts.select("text").mapInArrow(cut, "node long, shingles array<long>").join(
        nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes with ``columns`` of each node."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns)), end)
    return pairs


def _links_across(table: pa.Table, least: float, percent: int) -> pa.Table:
    """Links of a work unit between nodes that share a bucket but no component, one per node and component."""
    bucket, node, component, size = (table.column(c).to_numpy() for c in ("bucket", "node", "component", "n_shingles"))
    seeks, registers = table.column("seeks").to_numpy(), _unpacked(table.column("registers"))
    shingles = [s.values.to_numpy() for s in table.column("shingles")]
    order, links = np.argsort(bucket, kind="stable"), set()
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        others = rows[~seeks[rows]]
        for i in rows[seeks[rows]]:
            apart = others[component[others] != component[i]]
            estimate = corrected((registers[apart] == registers[i]).mean(axis=1), size[apart], size[i])
            near = estimate >= least - 1 / np.minimum(size[apart], size[i])
            met = set()
            for j in apart[near][np.argsort(-estimate[near])]:
                if component[j] not in met and overlap_enough(shingles[i], shingles[j], percent):
                    met.add(component[j])
                    links.add((int(node[i]), int(node[j])))
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _across_components(members: DataFrame, nodes: DataFrame, least: float, percent: int) -> DataFrame:
    """Links between nodes that share a bucket but no component, found by estimate and confirmed on full sets.

    Only nodes outside a bucket's largest component look for partners, so a
    group whose links are known compares nothing. Both sides of a bucket are cut into
    blocks, and every two blocks are one piece of work; small buckets share one.
    """
    parts = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    mixed = parts.groupBy("bucket").agg(F.max(F.struct("size", "component")).alias("home"), F.sum("size").alias("size"), F.count("*").alias("parts"))
    mixed = mixed.where("parts > 1").select(
        "bucket", F.col("home.component").alias("home"), F.ceil((F.col("size") - F.col("home.size")) / BLOCK).alias("seeking"),
        F.ceil(F.col("size") / BLOCK).alias("sought"))
    rows = join_summary(members.select("bucket", "node", "component"), mixed, "bucket").join(
        nodes, "node")
    own = {side: F.pmod(F.xxhash64("node"), side) for side in ("seeking", "sought")}
    every = {side: F.explode(F.sequence(F.lit(0).cast("long"), F.col(side) - 1)) for side in own}
    columns = ["bucket", "node", "component", "registers", "n_shingles", "shingles", "seeking", "sought"]
    seek = rows.where("component <> home").select(*columns, F.lit(True).alias("seeks"), own["seeking"].alias("i"), every["sought"].alias("j"))
    wait = rows.select(*columns, F.lit(False).alias("seeks"), own["sought"].alias("j"), every["seeking"].alias("i"))
    unit = F.when((F.col("seeking") == 1) & (F.col("sought") == 1), F.pmod("bucket", F.lit(BLOCK))).otherwise(F.xxhash64("bucket", "i", "j"))
    return seek.unionByName(wait).withColumn("unit", unit).drop("seeking", "sought", "i", "j").groupBy("unit").applyInArrow(
        lambda table: _links_across(table, least, percent), "a long, b long").distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) brought up to date with further links of nodes."""
    for end in ("a", "b"):
        links = links.join(groups.withColumnRenamed("node", end), end, "left").withColumn(
            end, F.coalesce("component", end)).drop("component")
    wider = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("wider"))
    known = groups.join(wider, "component", "left").select("node", F.coalesce("wider", "component").alias("component"))
    alone = wider.join(groups.select("component"), "component", "left_anti").select(F.col("component").alias("node"), F.col("wider").alias("component"))
    return known.union(alone)


def group_near_copies(docs: DataFrame, n: int = 4, percent: int = 80, recall: float = 0.9995) -> DataFrame:
    """Link documents whose sets of word ``n``-grams overlap by at least ``percent`` of their union, and group them.

    Returns per row ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest ``doc_id`` that links lead to) and ``kept`` (whether that is its own).

    Words stand between white space; A-Z count as a-z. Texts of fewer than ``n``
    words have one shingle, all their words. Null texts and texts without words
    have none and are linked with nothing. Two texts with one ``doc_id`` are
    searched as two documents. Rows with a null ``doc_id`` are returned by themselves
    with a null ``component_id`` and ``kept``. An empty table gives an empty result; other columns are ignored.

    Documents with the same set are one node. The pivot of a bucket of equal bands is
    the node that meets most others in all its buckets. By estimate, each node picks
    its best and its smallest pivot and is compared with them on full sets. Nodes that this leaves
    outside their buckets' groups are then compared with the rest of the bucket. So
    work grows with the links of a group, not with its pairs. ``recall`` is the chance that a
    pair at the threshold shares a band; links through other documents make up for misses.
    """
    bands, rows = bands_for(percent / 100, recall, MOST_REGISTERS)
    sketches = stored(sketch_documents(docs, n, bands * rows), "copy-sketches")
    known = sketches.where("doc_id is not null and node is not null")
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))

    width = 2 * rows
    bucket = F.expr(f"transform(sequence(0, {bands - 1}), i -> xxhash64(i, substring(registers, i * {width} + 1, {width})))")
    keys = nodes.select("node", F.explode(bucket).alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(join_summary(keys, shared, "bucket"), "copy-buckets")
    central = members.groupBy("node").agg(F.sum("size").alias("met"))
    pivots = members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("pivot"))
    nodes = stored(nodes.join(members.select("node").distinct(), "node", "left_semi"), "copy-nodes")
    sets = stored(_sets_of(docs, nodes, n), "copy-shingles")

    least = percent / 100 - MARGIN * np.sqrt(percent / 100 * (1 - percent / 100) / (bands * rows))

    def estimated(pairs: DataFrame) -> DataFrame:
        estimate = F.arrow_udf(estimated_similarity, "double")("registers_a", "registers_b", "n_shingles_a", "n_shingles_b")
        return _with_both(pairs, nodes, "registers", "n_shingles").withColumn("estimate", estimate).where(
            F.col("estimate") >= least - 1 / F.least("n_shingles_a", "n_shingles_b"))

    def verified(pairs: DataFrame) -> DataFrame:
        return stored(_with_both(pairs, sets, "shingles").where(_similar(percent)).select("a", "b"), "copy-links")

    near = estimated(join_summary(members, pivots.select("bucket", F.col("pivot.node").alias("pivot")), "bucket").where(
        "node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct())
    chosen = near.groupBy("a").agg(F.array_distinct(F.array(F.max_by("b", "estimate"), F.min("b"))).alias("b"))
    groups = stored(connected_components(verified(chosen.select("a", F.explode("b").alias("b")))), "copy-groups")
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    described = nodes.select("node", "registers", "n_shingles").join(sets, "node")
    more = stored(_across_components(placed, described, least, percent), "copy-links")
    if not more.isEmpty():
        # The groups become the nodes of the later links.
        groups = _merged(groups, more)

    # A component takes its smallest document id from all rows of its nodes.
    placed = known.select("node", "doc_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.select("node", "component").distinct().join(lowest, "component").select("node", "component_id")
    return sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
