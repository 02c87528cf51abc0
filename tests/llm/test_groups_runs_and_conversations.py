"""Groups of near copies, collapsed word runs and repaired conversations on made-up texts, against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rxmart.llm.conversation_repair import cheapest_edits, repair_conversations
from rxmart.llm.near_copies import compressed_registers, corrected, group_near_copies
from rxmart.llm.periodic_runs import collapse_runs, find_runs
from rxmart.llm.words import mix, spaced_words


def _groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_groups_of_near_copies(documents, words):
    rng, texts = random.Random(3), [None, "", " \n", "Two words", "two WORDS", "two words more", words(30_000, 9), words(30_000, 9) + " end"]
    for size, seed in ((12, 1), (60, 2), (300, 3)):
        last = words(size, seed).split()
        for _ in range(12):  # a chain: each text is like the one before, the ends are not alike
            last = list(last)
            last[rng.randrange(len(last))] = f"new{rng.random()}"
            texts.append(" ".join(last))
    rng.shuffle(texts)
    rows = group_near_copies(documents(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == _groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_groups_with_repeated_and_missing_ids_and_without_rows(spark, words):
    schema = "doc_id long, text string"
    rows = [(5, words(40, 1)), (5, words(40, 1)), (5, words(40, 2)), (3, words(40, 2)), (None, words(40, 2))]
    found = sorted((r.doc_id or -1, r.component_id or -1) for r in group_near_copies(spark.createDataFrame(rows, schema)).collect())
    assert found == [(-1, -1), (3, 3), (5, 3), (5, 5), (5, 5)]
    assert not group_near_copies(spark.createDataFrame([], schema)).count()


def test_registers_estimate_similarity():
    shared, rest = mix(np.arange(800, dtype=np.uint64)), mix(np.arange(10_000, 10_200, dtype=np.uint64))
    for size in (5, 50, 800):
        a, b = shared[:size], np.concatenate([shared[:size], rest[:size // 4]])
        one, other = compressed_registers(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 231)
        estimate = corrected((one == other).mean(keepdims=True), np.array([len(a)]), np.array([len(b)]))[0]
        assert abs(estimate - len(a) / len(b)) < 0.1


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(3):
            words = rng.choices("abcdefg"[:rng.randint(1, 5)], k=rng.choice([0, 5, 12, 60]))
            if words:
                at, period = rng.randrange(len(words)), rng.randint(1, 6)
                words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
            texts.append(words)
        found = spaced_words(pa.array([" ".join(t) for t in texts]))
        expected = [(s + b, e + b, q) for t, b in zip(texts, found.bounds) for s, e, q in _runs(t)]
        assert [tuple(r) for r in find_runs(found.hashes, found.bounds).tolist()] == expected


def test_collapsed_texts(spark, documents):
    texts = [None, " \t", "a b\n" * 5 + "c", "Go go Go go", "x " * 100_000, "é é é é é é end"]
    rows = {r.doc_id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(documents(texts)).collect()}
    assert rows == {0: (0, [], ""), 1: (0, [], ""), 2: (11, [(0, 10, 2)], "a b c"), 3: (4, [], "Go go Go go"),
                    4: (100_000, [(0, 100_000, 1)], "x"), 5: (7, [(0, 6, 1)], "é end")}
    assert not collapse_runs(documents(texts).limit(0)).count()


@pytest.mark.parametrize(("rows", "cost", "audit"), [
    ("", 0, ""), ("sua", 0, "KKK"), ("ua", 0, "KK"), ("u", 2, "KI"), ("a", 2, "IK"), ("uu", 2, "KR"), ("s", 3, "D"), ("xua", 3, "DKK"),
    ("uA", 1, "KK"), ("ouao", 6, "DKKD"), ("us", 2, "KR")])
def test_cheapest_edits(rows, cost, audit):
    assert cheapest_edits(rows) == (cost, audit)


def test_repaired_conversations(spark):
    """Made-up turns: out of order, repeated, without text, role or number."""
    rows = [(1, 2, "assistant", "Yes."), (1, 1, "user", "Really?"), (1, 5, "assistant", "Yes."), (1, 6, "user", None),
            (2, None, None, None), (3, 1, "user", "And then"), (None, 1, "system", "Be kind.")]
    columns = "conv_id long, turn long, role string, text string"
    damaged = spark.createDataFrame(rows, columns).selectExpr("*", "'x' as cost", "'x' as rows")
    found = {r.conv_id: (*r[1:8], [tuple(x) for x in r.repaired]) for r in repair_conversations(damaged).collect()}
    assert found == {
        1: (2, 1, 1, 0, 1, 6, "KKDD", [("user", "Really?"), ("assistant", "Yes.")]), 2: (0, 1, 0, 0, 0, 3, "D", []),
        3: (0, 0, 0, 1, 0, 3, "D", []), None: (0, 0, 0, 0, 0, 3, "D", [])}
    assert not repair_conversations(spark.createDataFrame([], columns)).count()
