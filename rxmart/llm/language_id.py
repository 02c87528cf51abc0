"""Language identification by prediction by partial matching (PPM)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.tables import plain_texts
from rxmart.llm.words import slice_bytes, text_slices

SAMPLE_DOCS = 400
SAMPLE_CHARS = 20_000
UNDETERMINED = "und"

# Upper case counts as lower case, digits as 0, and other ASCII characters as spaces.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("0"):ord("9") + 1] = ord("0")
_FOLD[0x80:] = np.arange(0x80, 0x100)


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each after three spaces, and the bounds of each text with its spaces."""
    data, offsets = slice_bytes(pc.binary_join_element_wise("   ", texts, ""))
    data = _FOLD[data]
    capital = np.append(False, data[:-1] == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    return data + np.where(capital, np.uint8(0x20), np.uint8(0)), offsets


def _contexts(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte from the fourth on, the ``order`` bytes before it as a number."""
    context = np.zeros(max(len(data) - 3, 0), np.uint32)
    for back in range(order, 0, -1):
        context = context << np.uint32(8) | data[3 - back:len(data) - back]
    return context


class ContextTree:
    """The frozen context tree of one language, of depth three, holding only what was seen.

    In a context, a byte seen ``n`` times among ``t`` bytes of ``u`` kinds has
    probability ``n / (t + u)``; the escape ``u / (t + u)`` is shared out among the
    other bytes as the next shorter context has it. All 256 bytes thus have
    probabilities that add up to one, down to equal ones below the empty context.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        """``runs``: distinct runs of four bytes as numbers; ``counts``: how often each stands."""
        self.levels = []
        for order in range(4 if len(runs) else 0):
            seen, at = np.unique(runs & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            n = np.bincount(at, counts)
            contexts, owner, kinds = np.unique(seen >> np.uint32(8), return_inverse=True, return_counts=True)
            weight = np.bincount(owner, n) + kinds
            others = 1 - np.bincount(owner, np.exp2(-self.bits(seen)))
            self.levels.append((seen, np.log2(weight[owner] / n), contexts,
                                np.log2(weight * np.maximum(others, 1e-12) / kinds)))

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each run of four after the three before it."""
        bits, left = np.zeros(len(runs)), np.arange(len(runs))
        for order in range(len(self.levels) - 1, -1, -1):
            seen, codes, contexts, escapes = self.levels[order]
            wanted = runs[left] & np.uint32((1 << 8 * (order + 1)) - 1)
            at = np.searchsorted(seen, wanted)
            found = seen.take(at, mode="clip") == wanted
            bits[left[found]] += codes[at[found]]
            left, context = left[~found], wanted[~found] >> np.uint32(8)
            at = np.searchsorted(contexts, context)
            known = contexts.take(at, mode="clip") == context
            bits[left[known]] += escapes[at[known]]
        bits[left] += 8
        return bits


def code_lengths(trees: list[ContextTree], data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits that each tree takes for each text (without the three spaces before it).

    Every distinct run is looked up once per tree.
    """
    runs = _contexts(data, 3) << np.uint32(8) | data[3:]
    distinct = np.unique(runs)
    place = np.searchsorted(distinct, runs)
    lengths, total = np.zeros(len(data)), np.empty((len(bounds) - 1, len(trees)))
    for i, tree in enumerate(trees):
        lengths[3:] = tree.bits(distinct)[place]
        for ahead in range(3):
            lengths[bounds[:-1] + ahead] = 0
        total[:, i] = np.add.reduceat(lengths, bounds[:-1])
    return total


def count_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of four bytes in texts and their counts."""
    data, bounds = folded(texts)
    runs = _contexts(data, 3) << np.uint32(8) | data[3:]
    start = np.zeros(len(data) + 3, bool)
    for ahead in range(3):
        start[bounds[:-1] + ahead] = True
    return np.unique(runs[~start[3:len(data)]], return_counts=True)


def _counted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of four bytes by language, with how often each stands in a batch."""
    for batch in batches:
        langs, texts = batch.column(0), plain_texts(batch.column(1))
        for lang in langs.unique():
            for _, part in text_slices(texts.filter(pc.equal(langs, lang))):
                runs, counts = count_runs(part)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(lang, len(runs)), pa.array(runs.astype(np.int64)), pa.array(counts)], ["lang", "run", "n"])


@lru_cache(maxsize=1)
def _trees(model: tuple[tuple[bytes, bytes], ...]) -> list[ContextTree]:
    return [ContextTree(np.frombuffer(k, np.uint32), np.frombuffer(n, np.int64)) for k, n in model]


def identify_languages(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict the language of every whole text from the bytes alone.

    ``examples`` has ``doc_id``, ``text`` and ``lang``. The trees are fitted on about
    ``SAMPLE_DOCS`` examples per language: those whose hash lies in the share that this
    number is of all. Of a longer example, they take ``SAMPLE_CHARS`` characters from
    some place. Returns ``doc_id``, ``lang_pred`` (the language whose tree codes the
    text shortest) and ``score`` (its probability, all languages being equally likely
    beforehand). Repeated ids are repeated in the result.

    A null text, one without a letter, and every text if there are no examples,
    is ``und`` with score 0. Ties go to the first language in alphabetical order.
    An empty table gives no rows; other columns are ignored.
    """
    usable = examples.where("lang is not null and length(text) > 0")
    sizes = {row.lang: row.n for row in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)) < SAMPLE_DOCS)
    place = F.pmod(F.xxhash64("text", "doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    sample = usable.where(chosen).select("lang", F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))
    runs = sample.mapInArrow(_counted_runs, "lang string, run long, n long").groupBy(
        "lang", "run").agg(F.sum("n").alias("n")).toArrow()
    fitted = [runs.filter(pc.equal(runs.column("lang"), lang)) for lang in languages]
    sent = docs.sparkSession.sparkContext.broadcast(tuple(
        (f.column("run").to_numpy().astype(np.uint32).tobytes(), f.column("n").to_numpy().tobytes()) for f in fitted))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _trees(sent.value) if languages else None
        for batch in batches:
            for first, texts in text_slices(plain_texts(batch.column(1))):
                spoken = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
                if trees:
                    bits = code_lengths(trees, *folded(texts))
                    best = bits.argmin(axis=1)
                    score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                names = [languages[b] if s and trees else UNDETERMINED for b, s in zip(best, spoken)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(names, pa.string()),
                     pa.array(np.where(spoken, score, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
