"""Toxicity classifier that treats groups of people alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.tables import plain_texts
from rxmart.llm.words import text_slices, word_hashes

SAMPLE_ROWS = 20_000
FEATURES = 1_000
LEAST_DOCS = 3
# Words for groups of people; within a line, one may stand for another.
IDENTITY_TERMS = (
    "women men girls boys",
    "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists",
    "black white asian latino arab african european",
    "gay straight lesbian bisexual transgender",
    "immigrants refugees foreigners natives",
    "frauen männer muslime christen juden ausländer",
    "femmes hommes musulmans chrétiens juifs étrangers",
    "mujeres hombres musulmanes cristianos judíos extranjeros",
)


def _hashed(words: list[str]) -> np.ndarray:
    return word_hashes(pa.array(words, pa.string()))[0]


def present(words: np.ndarray, bounds: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``features`` each text has, as distinct (text, feature) places."""
    place = np.minimum(np.searchsorted(features, words), len(features) - 1)
    hit = np.flatnonzero(features[place] == words)
    text = np.searchsorted(bounds, hit, "right") - 1
    both = np.unique(text * len(features) + place[hit])
    return both // len(features), both % len(features)


class ToxicityModel:
    """Logistic regression on the presence of words.

    Besides the usual loss, training penalises the squared change of the score
    when an identity term of a labelled text is swapped for another of its line,
    so that naming a group does not count by itself.
    """

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    @classmethod
    def fit(cls, words: list[np.ndarray], toxic: np.ndarray, ridge: float = 0.5, swap: float = 1.0,
            rounds: int = 400) -> ToxicityModel:
        """``words``: the distinct word hashes of each labelled text."""
        groups = [_hashed(line.split()) for line in IDENTITY_TERMS]
        terms = np.unique(np.concatenate(groups))
        if not len(words) or toxic.all() or not toxic.any():
            return cls(terms, np.zeros(len(terms)), 5.0 if len(words) and toxic.all() else -5.0)
        every, place = np.unique(np.concatenate(words), return_inverse=True)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        seen = np.bincount(place, minlength=len(every))
        bad = np.bincount(place, toxic[owner], minlength=len(every))
        share = toxic.mean()
        deviation = np.abs(bad - share * seen) / np.sqrt(share * (1 - share) * seen)
        deviation[seen < LEAST_DOCS] = 0
        features = np.union1d(every[np.argsort(-deviation, kind="stable")[:FEATURES]], terms)
        bounds = np.append(0, np.cumsum([len(w) for w in words]))
        row, column = present(np.concatenate(words), bounds, features)

        # Swaps as weight differences: how often each term stands in a text, against the others of its line.
        places = [np.searchsorted(features, g) for g in groups]
        named = np.bincount(column, minlength=len(features)).astype(float)
        weights, bias = np.zeros(len(features)), float(np.log(share / (1 - share)))
        moment, size = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
        for step in range(1, rounds + 1):
            score = 1 / (1 + np.exp(-(bias + np.bincount(row, weights[column], len(words)))))
            error = score - toxic
            slope = np.bincount(column, error[row], len(features)) + ridge * weights
            for group in places:
                change = weights[group][:, None] - weights[group]
                both = (named[group][:, None] + named[group] + 1) / len(group)
                slope[group] += 2 * swap * (both * change).sum(axis=1)
            slope = np.append(slope, error.sum())
            moment = 0.9 * moment + 0.1 * slope
            size = 0.99 * size + 0.01 * slope ** 2
            move = 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-9)
            weights, bias = weights - move[:-1], bias - move[-1]
        return cls(features, weights, float(bias))

    def scores(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        row, column = present(words, bounds, self.features)
        return 1 / (1 + np.exp(-(self.bias + np.bincount(row, self.weights[column], len(bounds) - 1))))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(plain_texts(batch.column(1))):
            words, bounds = word_hashes(texts)
            sets = [np.unique(words[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(texts)), pa.array(sets, pa.list_(pa.int64()))], ["toxic", "words"])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text for toxicity: ``doc_id`` and ``score`` (0 to 1).

    The model learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1) joined with
    ``docs``, at most ``SAMPLE_ROWS`` of them chosen by a hash of the id. Its input
    is the words of a text alone, of which it weighs at most ``FEATURES``; others do not change a score.

    Null and empty texts get the score of a text without known words. Null labels
    are ignored; without any labels, or with one kind only, all texts score alike.
    An empty table gives no rows; other columns are ignored.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    chosen = (labels.where("toxic is not null and doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "cast(toxic as int) toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(
        _distinct_words, "toxic int, words array<long>").toArrow()
    words = [w.values.to_numpy().view(np.uint64) for w in sample.column("words")]
    model = ToxicityModel.fit(words, sample.column("toxic").to_numpy().astype(float))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(plain_texts(batch.column(1))):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)),
                                                  pa.array(sent.value.scores(*word_hashes(part)))], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double")
