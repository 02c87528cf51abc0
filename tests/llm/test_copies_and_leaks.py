"""Near-copy join and benchmark search against brute force on small texts."""

import re

from rxmart.llm.components import connected_components
from rxmart.llm.decontamination import bands_by_size, find_contained_items
from rxmart.llm.minhash import bands_for
from rxmart.llm.ngram_join import ngram_jaccard_join


def _grams(text, n=5):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    return {tuple(found[i:i + n]) for i in range(max(len(found) - n + 1, min(len(found), 1)))}


def _changed(text, *places):
    parts = text.split(" ")
    for i in places:
        parts[i] = "changed"
    return " ".join(parts)


def test_bands_reach_the_recall():
    bands, rows = bands_for(0.8, 0.999, 256)
    assert bands * rows <= 256 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r.node, r.component) for r in found.collect()} == {
        *((i, 0) for i in range(41)), *((i, 100) for i in range(100, 130)), (200, 200), (201, 200)}
    assert found.count() == 73
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_links_and_classes_equal_brute_force(spark, documents, words):
    base = [words(200, s) for s in range(6)]
    texts = [*base, None, "", "!!", "two words", "Two, words!", base[0].upper(), base[0],
             *(_changed(base[1], i) for i in range(5, 190, 2)), *(_changed(base[2], i, i + 40, i + 80) for i in range(9)),
             words(20_000, 9), words(20_000, 9) + " more"]
    sets = [_grams(t) for t in texts]
    linked = {i: {j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)}
              for i, a in enumerate(sets)}
    classes = {i: i for i in linked}
    for _ in linked:
        classes = {i: min(classes[j] for j in {i, *near}) for i, near in linked.items()}
    found = {r.doc_id: (r.class_id, r.links) for r in ngram_jaccard_join(documents(texts)).collect()}
    assert found == {i: (classes[i], len(near)) for i, near in linked.items()}
    assert ngram_jaccard_join(documents([])).isEmpty()
    nameless = spark.createDataFrame([(None, base[0]), (1, base[0])], "doc_id long, text string")
    assert sorted(map(tuple, ngram_jaccard_join(nameless).collect()), key=str) == [(1, 1, 0), (None, None, 0)]


def test_items_are_found_in_texts_of_any_length(spark, documents, words):
    items = [words(n, 50 + n) for n in (3, 6, 12, 40, 150)] + [None, ""]
    texts = [words(3_000, 1) + " " + items[2] + " " + words(9_000, 2), items[3], items[3].upper() + "!", None, "", items[0],
             words(90, 3) + " " + _changed(items[4], 70) + " tail", "start " + _changed(items[4], *range(0, 150, 9)),
             words(500, 4), items[1] + " " + items[1]]
    expected = {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items)
                if _grams(item) and len(_grams(item) & _grams(t)) >= 0.8 * len(_grams(item))}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_contained_items(documents(texts), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(expected)
    assert find_contained_items(documents(texts), benchmark.limit(0)).isEmpty()
    assert find_contained_items(documents([]), benchmark).isEmpty()


def test_interrupted_items_are_found_wherever_they_stand(spark, documents, words):
    item = words(34, 70)
    halves = " ".join(item.split()[:17]), " ".join(item.split()[17:])
    texts = [f"{words(start, 1)} {halves[0]} {words(gap, 2)} {halves[1]} {words(300, 3)}"
             for gap in (25, 60, 2_000) for start in range(1, 130, 16)]
    benchmark = spark.createDataFrame([(0, item), (0, item), (1, words(34, 71))], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.containment) for r in find_contained_items(documents(texts), benchmark).collect()}
    assert found == {i: (0, 26 / 30) for i in range(len(texts))}


def test_every_size_step_reaches_the_recall():
    steps = bands_by_size(0.8, 0.999)
    assert list(steps) == [-1, 0, 1, 2]
    for step, (bands, rows) in steps.items():
        similarity = 0.8 / (0.2 + 2 ** (step + 1))
        assert bands * rows <= 128 and 1 - (1 - similarity ** rows) ** bands >= 0.999


def test_items_are_found_beside_few_or_many_other_items(spark, documents, words):
    items = [words(n, 300 + i) for i, n in enumerate([5, 8, 13, 20, 33, 60, 90, 140] * 12)]
    texts = [" . ".join(_changed(item, len(item.split()) // 2) if i % 3 else item for i, item in enumerate(items[a:a + held]))
             for held in (1, 2, 5, 20, 96) for a in range(0, 96, held)]
    sets = [_grams(item) for item in items]
    expected = {(i, j) for i, t in enumerate(map(_grams, texts)) for j, s in enumerate(sets) if len(s & t) >= 0.8 * len(s)}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contained_items(documents(texts), benchmark).collect()}
    assert found <= expected and len(found) >= 0.99 * len(expected) > 200
