"""Language-model scores of documents from n-gram counts of the whole corpus.

Texts are dealt into chunks of a few megabytes. Every chunk asks for the counts of
its distinct n-grams, packed by ranges of their keys; each range is counted on its
own, and the totals go back to the chunks that asked. So no table of words or
n-grams is ever held in one place, and a very common n-gram is one entry per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.tables import plain_texts
from rxmart.llm.words import mix, word_hashes

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 8 << 20
# Key ranges: at least so many, and one per so many bytes of text.
RANGES = 1024
RANGE_BYTES = 16 << 20
KEY_BITS = 56

_BEGIN = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers as their width in bytes, then all lowest bytes, all second bytes and so on."""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.view("<i8").ravel()


def ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the n-grams of one to ``ORDER`` words that end at each place, and the text of each place.

    A mark stands before the first word of each text. N-grams that would begin before it have key 0.
    """
    words, bounds = word_hashes(texts)
    sizes = np.diff(bounds)
    words = np.insert(words, bounds[:-1][sizes > 0], _BEGIN)
    text = np.repeat(np.arange(len(texts)), sizes + (sizes > 0))
    keys = np.zeros((ORDER, len(words)), np.uint64)
    run = words
    for n in range(ORDER):
        keys[n, n:] = np.where(text[n:] == text[:len(text) - n], mix(run + np.uint64(n)) >> np.uint64(64 - KEY_BITS), 0)
        run = run[:-1] * _STEP + words[n + 1:]
    return keys, text


def _texts(table: pa.Table) -> pa.Array:
    return plain_texts(pa.concat_arrays(table.column("text").chunks))


def score_chunk(doc_ids: pa.Array, texts: pa.Array, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and summed logarithms for each row; rows of a document stand together.

    ``totals`` are the corpus counts of the chunk's distinct keys in order; that of key 0 is the number of all words.
    """
    keys, text = ngram_keys(texts)
    same = pc.fill_null(pc.equal(doc_ids[1:], doc_ids[:-1]), False).to_numpy(zero_copy_only=False)
    row_doc = np.append(0, np.cumsum(~same))
    if not keys.size:
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    doc = row_doc[text]
    order = np.argsort(keys, axis=None, kind="stable")
    ordered, places = keys.ravel()[order], doc[order % len(doc)]
    new = np.append(True, ordered[1:] != ordered[:-1])
    own = np.diff(np.flatnonzero(new | np.append(True, places[1:] != places[:-1])), append=len(order))
    others = np.empty(keys.size, np.int64)
    others[order] = totals[np.cumsum(new) - 1] - np.repeat(own, own)
    others = np.where(keys > 0, others.reshape(keys.shape), 0)

    word = np.append(False, text[1:] == text[:-1])
    n_words = np.bincount(doc, word, row_doc[-1] + 1).astype(np.int64)
    longest = np.count_nonzero(keys, axis=0)
    chance = np.full(len(doc), BACKOFF ** ORDER / totals[0])
    before = totals[0] - n_words[doc]
    for n in range(ORDER):
        seen = np.flatnonzero(others[n] > 0)
        chance[seen] = BACKOFF ** (longest[seen] - n - 1.0) * others[n, seen] / before[seen]
        before = np.append(0, others[n, :-1])
    return n_words[row_doc], np.bincount(doc[word], np.log(chance[word]), row_doc[-1] + 1)[row_doc]


def score_fluency(docs: DataFrame) -> DataFrame:
    """Score every whole text by stupid backoff over runs of up to ``ORDER`` words counted in all other documents.

    Returns ``doc_id``, ``n_words``, ``score`` (the mean natural logarithm per word;
    higher is more usual) and ``perplexity``. A word scores its share of what follows
    the words before it: the longest run that another document has counts, times
    ``BACKOFF`` for each word that it is shorter than it could be. A word that no
    other document has scores ``BACKOFF ** ORDER`` of one word in the corpus, less
    than any other. A document's own runs are taken off the counts, so it does not
    vouch for itself. Every word and run is counted, however rare.

    Texts without words (null and empty ones too) have 0 words and null scores.
    Rows with a null ``doc_id`` get no score, but count for the others; rows that
    share an id are one document. An empty table gives no rows; other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    range_bits = max(RANGES, size // RANGE_BYTES).bit_length() - 1
    shift = KEY_BITS - range_bits
    dealt = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    chunks = docs.selectExpr("cast(doc_id as long) doc_id", "text").withColumn(
        "chunk", F.pmod(dealt, F.lit(size // CHUNK_BYTES + 1))).groupBy("chunk")

    def ask(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys, text = ngram_keys(_texts(table))
        ordered = np.sort(keys, axis=None)
        starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        distinct, counts = ordered[starts], np.diff(starts, append=len(ordered))
        if len(counts):
            counts[0] = np.count_nonzero(text[1:] == text[:-1])
        bases = np.arange((1 << range_bits) + 1, dtype=np.uint64) << np.uint64(shift)
        cuts = np.searchsorted(distinct, bases)
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "chunk": pa.repeat(key[0], len(filled)), "range": pa.array(filled),
            "keys": pa.array([pack(np.diff(distinct[cuts[r]:cuts[r + 1]], prepend=bases[r])) for r in filled], pa.binary()),
            "counts": pa.array([pack(counts[cuts[r]:cuts[r + 1]]) for r in filled], pa.binary())})

    def count(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k)) for k in table.column("keys").to_pylist()]
        counts = np.concatenate([unpack(c) for c in table.column("counts").to_pylist()])
        ends = np.cumsum([len(k) for k in keys])
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        new = np.append(True, np.diff(keys[order]) > 0)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        return pa.table({"chunk": table.column("chunk"), "range": table.column("range"),
                         "totals": pa.array([pack(t) for t in np.split(totals, ends[:-1])], pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        doc_ids = pa.concat_arrays(table.column("doc_id").chunks)
        totals = [unpack(t) for t in answers.sort_by("range").column("totals").to_pylist()]
        n_words, logs = score_chunk(doc_ids, _texts(table), np.concatenate(totals) if totals else np.empty(0, np.int64))
        n_words = np.where(doc_ids.is_valid().to_numpy(zero_copy_only=False), n_words, 0)
        mean = logs / np.maximum(n_words, 1)
        return pa.table({"doc_id": doc_ids, "n_words": pa.array(n_words), "score": pa.array(mean, mask=n_words == 0),
                         "perplexity": pa.array(np.exp(-mean), mask=n_words == 0)})

    asked = chunks.applyInArrow(ask, "chunk long, range long, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(count, "chunk long, range long, totals binary")
    return chunks.cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_words long, score double, perplexity double")
