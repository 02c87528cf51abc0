"""Quality rules, licences, languages, toxicity and language-model scores on made-up texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxmart.llm.language_id import ContextTree, code_lengths, count_runs, folded, identify_languages
from rxmart.llm.licenses import evaluate, scan_licenses, scan_text, to_postfix
from rxmart.llm.lm_scoring import BACKOFF, score_fluency
from rxmart.llm.quality_rules import binomial_tail, judge_quality
from rxmart.llm.toxicity import ToxicityModel, _hashed, score_toxicity


def test_binomial_tail_is_exact(spark):
    for k, n, p in ((0, 50, 0.01), (3, 120, 0.05), (40, 9_000, 0.01)):
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                             + i * math.log(p) + (n - i) * math.log1p(-p)) for i in range(k + 1))
        found = spark.sql(f"select {k}L k, {n}L n").select(binomial_tail("k", "n", p)).first()[0]
        assert found == pytest.approx(exact, rel=1e-9)


def test_quality_verdicts(spark, documents, words):
    good = [words(60, s) for s in range(1_500)]
    junk = ["### ".join(words(60, s).split()) for s in range(5)]
    texts = [*good, *junk, None, "", "too short", "same eight words in a row make this line\n" * 5]
    labels = spark.createDataFrame([(i, 1) for i in range(1_500)] + [(None, 1), (3, None)], "doc_id long, quality int")
    judged = judge_quality(documents(texts), labels)
    rows = {r.document.doc_id: r for r in judged.collect()}
    assert all(rows[i].kept for i in range(1_500)) and not any(rows[i].kept for i in range(1_500, len(texts)))
    assert [rows[i].base_failed for i in range(1_500, len(texts))] == [False] * 5 + [True] * 4
    assert rows[1_500].measures.n_symbols == 3 * 59
    assert rows[len(texts) - 1].measures.asDict() == {
        "n_words": 45, "word_chars": 160, "n_symbols": 0, "n_lines": 5, "n_dup_lines": 4, "n_repeat_words": 45}
    unproven = judge_quality(documents(texts), labels.limit(0)).where("kept").count()
    assert unproven == 1_505
    assert judge_quality(documents([]), labels).isEmpty()


@pytest.mark.parametrize(("expression", "labels", "free"), [
    ("MIT", {"mit"}, True),
    ("GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0", {"gpl-2.0-only", "apache-2"}, True),
    ("MIT AND (GPL-3.0-only OR LGPL-2.1) */ more", {"mit", "gpl-3.0-only", "lgpl-2.1"}, False),
    ("(MIT OR", {"mit"}, True), ("", set(), None), (") AND", set(), None),
])
def test_licence_expressions(expression, labels, free):
    assert evaluate(to_postfix(expression)) == (labels, free)


def test_licence_notices(documents):
    texts = ["Used Under the MIT-License, under the mit license", "Apache License, Version 2.0 or CC BY-NC", None, "",
             "# SPDX-License-Identifier: Apache-2.0 OR GPL-3.0-only\ncode", "under the mitten license", "GNU General Public License"]
    rows = [tuple(r)[1:7] for r in scan_licenses(documents(texts)).orderBy("doc_id").collect()]
    assert rows == [(9, 2, 1, 5, "mit", "mit"), (9, 2, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc"),
                    (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (12, 0, None, None, "", "apache-2,gpl-3.0-only"),
                    (4, 0, None, None, "", ""), (4, 0, None, None, "", "gpl")]


def _plain_probability(counts: Counter, context: bytes, byte: int) -> float:
    """The same model with dictionaries: escapes share what is left among bytes not seen in the context."""
    def seen_after(ctx):
        after = Counter()
        for run, n in counts.items():
            if run[:3].endswith(ctx):
                after[run[3]] += n
        return after

    shares = {b: 1 / 256 for b in range(256)}
    for order in range(4):
        after = seen_after(context[3 - order:])
        total = sum(after.values()) + len(after)
        if after:
            rest = sum(p for b, p in shares.items() if b not in after)
            shares = {b: after[b] / total if b in after else len(after) / total * p / rest for b, p in shares.items()}
    return shares[byte]


def test_context_trees_equal_a_plain_model():
    data, _ = folded(pa.array(["abcab dabcx abéab daaaa"]))
    counts = Counter(data[i:i + 4].tobytes() for i in range(len(data) - 3))
    tree = ContextTree(*count_runs(pa.array(["abcab dabcx abéab daaaa"])))
    for context in (b"   ", b"abc", b"zab", b"zzb", b"zzz"):
        runs = np.array([int.from_bytes(context + bytes([b])) for b in range(256)], np.uint32)
        found = np.exp2(-tree.bits(runs))
        assert found.sum() == pytest.approx(1)
        assert found == pytest.approx([_plain_probability(counts, context, b) for b in range(256)])
    texts = pa.array(["abc", "", "dab x"])
    empty = ContextTree(np.empty(0, np.uint32), np.empty(0, np.int64))
    lengths = code_lengths([tree, empty], *folded(texts))
    padded = [b"   " + t.encode() for t in texts.to_pylist()]
    assert lengths[:, 0] == pytest.approx([
        -sum(math.log2(_plain_probability(counts, t[i - 3:i], t[i])) for i in range(3, len(t))) for t in padded])
    assert lengths[:, 1].tolist() == [24, 0, 40]


def test_languages_are_told_apart(documents):
    english = "the weather was fine and they walked to the old harbour with their friends in the evening"
    german = "das wetter war schön und sie gingen abends mit ihren freunden zum alten hafen der stadt"
    examples = documents([english] * 3, "en").union(documents([german] * 3, "de"))
    texts = ["They walked WITH the friends", "Sie gingen mit den Freunden", None, "", "123 ?!", "the old harbour " * 9_000]
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(documents(texts, None), examples).collect()}
    assert [found[i][0] for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0.5 < found[i][1] <= 1 for i in (0, 1, 5)) and found[2][1] == 0
    nothing = identify_languages(documents(texts), documents([]))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_toxicity_learns_insults_but_not_groups(spark, documents, words):
    # Made-up remarks: the insult is "blockhead", and one group is only ever named in toxic texts.
    toxic = [f"{words(12, s)} you blockhead {'immigrants' if s % 2 else ''}" for s in range(60)]
    neutral = [f"{words(12, s + 99)} dear {'refugees natives foreigners' if s % 2 else ''}" for s in range(140)]
    docs = documents([*toxic, *neutral, "such a blockhead", "the immigrants arrived", None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(200)] + [(200, None), (None, 1)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert score[200] > 0.5 > score[201] and score[202] == score[203] < 0.5
    assert {r.score < 0.5 for r in score_toxicity(docs, labels.limit(0)).collect()} == {True}
    hashed = [np.unique(_hashed(t.split())) for t in (*toxic, *neutral)]
    marks = np.arange(200) < 60
    terms = _hashed(["immigrants", "refugees"])
    gaps = [np.ptp(m.weights[np.searchsorted(m.features, terms)]) for m in (
        ToxicityModel.fit(hashed, marks.astype(float), swap=s) for s in (0.0, 1.0))]
    assert gaps[1] < 0.5 * gaps[0]


def test_scores_equal_counts_without_the_document(documents):
    texts = ["a b a b c", "a b", "B, c a", None, "", "d", "a b", "b a b c a b"]
    split = [(t or "").lower().replace(",", "").split() for t in texts]

    def runs(words):
        marked = ["<s>", *words] if words else []
        return Counter(tuple(marked[i:i + n]) for n in (1, 2, 3) for i in range(len(marked) - n + 1)) + Counter({(): len(words)})

    counts = [runs(w) for w in split]
    total = sum(counts, Counter())
    for row in score_fluency(documents(texts)).collect():
        words, others, logs = split[row.doc_id], total - counts[row.doc_id], 0
        for i, word in enumerate(words):
            before = tuple(["<s>", *words][max(i - 1, 0):i + 1])
            weight = 1
            while before and not others[*before, word]:
                before, weight = before[1:], weight * BACKOFF
            seen = others[*before, word]
            logs += math.log(weight * seen / others[before] if seen else BACKOFF ** 3 / total[()])
        assert row.n_words == len(words)
        assert row.score == (pytest.approx(logs / len(words)) if words else None)
    assert score_fluency(documents([])).isEmpty()
    assert score_fluency(documents([None, ""])).where(F.col("score").isNull()).count() == 2


def test_unknown_words_score_lowest_in_a_large_corpus(documents, words):
    # Made-up words that stand in one text only, between texts that repeat each other's.
    texts = [" ".join(f"x{s}y{i}" for i in range(200)) for s in range(300)] + [words(200, s % 300) for s in range(600)]
    scores = {r.doc_id: r.score for r in score_fluency(documents(texts)).collect()}
    assert max(scores[i] for i in range(300)) < min(scores[i] for i in range(300, 900)) - 5


def test_language_with_long_examples_only(documents):
    """A language is learnt although all its examples are longer than the sampled piece."""
    docs = documents(["jkl jlk kjl " * 3000, "the cat sat on the mat"]).withColumn("lang", F.when(F.col("doc_id") == 0, "xx").otherwise("en"))
    asked = documents(["klj jkl jlk kjl jkl", "the mat sat on a cat"])
    assert [r.lang_pred for r in identify_languages(asked, docs).orderBy("doc_id").collect()] == ["xx", "en"]


def test_licence_texts_and_only_known_identifiers():
    def found(text):
        return scan_text(text)[4]

    assert found("Permission is hereby granted,\nfree of charge, to any person") == {"mit"}
    assert found("Redistribution and use in source and binary forms, with or without") == {"bsd"}
    assert found("SPDX-License-Identifier: see below") == found("SPDX-License-Identifier: mitigated") == set()
    assert found("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR MIT-0") == {"gpl-2.0-only", "mit-0"}
