"""Licence notices and identifier tags in texts."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxmart.llm.tables import plain_texts
from rxmart.llm.words import text_slices, word_hashes

# Phrases whose places are counted, and further notices that only add labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
MORE_PHRASES = {
    "gnu general public license": "gpl", "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl", "mozilla public license": "mpl", "bsd license": "bsd",
    "cc by sa": "cc-by-sa", "mit license": "mit", "apache license": "apache-2",
    # First words of licence texts that do not name their licence.
    "permission is hereby granted free of charge": "mit", "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
# Licence families of SPDX identifiers; versions and variants follow after a dash, dot, plus or digit.
FAMILIES = ("0bsd afl agpl apache artistic bsd bsl cc cc0 cddl cecill epl eupl gfdl gpl isc lgpl licenseref mit mpl ms "
            "ncsa odbl ofl openssl osl postgresql psf python unlicense w3c wtfpl x11 zlib").split()
# Labels of identifiers that phrases name too.
SAME = {"apache-2.0": "apache-2", "cc-by-nc-4.0": "cc-by-nc"}
# Beginnings of labels that allow any use, with or without naming the author.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "cc0", "unlicense", "zlib")

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_KNOWN = re.compile(rf"(?:{'|'.join(FAMILIES)})(?:[-.+0-9].*)?")
# Every phrase and tag holds one of these.
_TRIGGER = r"(?i)licen|hereby|redistribution|cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by"
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def to_postfix(expression: str) -> list[str]:
    """Order a licence expression for evaluation (shunting-yard): "with" binds closest, then "and", then "or".

    Reading stops where the expression ends or breaks off, so trailing words and comment marks do no harm.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    at = 0
    while match := re.compile(r"[ \t]*").match(expression, at):
        token = _TOKEN.match(expression, match.end())
        if not token:
            break
        word = token.group().lower()
        if word == "(" and operand_next:
            waiting.append(word)
        elif word == ")" and not operand_next and "(" in waiting:
            while (last := waiting.pop()) != "(":
                output.append(last)
        elif word in _BINDS and not operand_next:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word not in _BINDS and word not in "()" and operand_next:
            output.append(word)
            operand_next = False
        else:
            break
        at = token.end()
    if operand_next and waiting and waiting[-1] in _BINDS:
        waiting.pop()
    return output + [w for w in reversed(waiting) if w != "("]


def evaluate(postfix: list[str]) -> tuple[set[str], bool | None]:
    """Labels named by an expression, and whether it permits any use.

    "and" needs both sides to permit it, "or" one; an exception after "with" leaves its licence as it is.
    Words that are no identifier of a known family give no label and permit nothing.
    """
    stack: list[tuple[set[str], bool]] = []
    for word in postfix:
        if word not in _BINDS:
            label = SAME.get(word, word)
            known = _KNOWN.fullmatch(word) is not None
            stack.append(({label} if known else set(), known and label.startswith(PERMISSIVE)))
        elif len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            stack.append(left if word == "with" else
                         (left[0] | right[0], left[1] and right[1] if word == "and" else left[1] or right[1]))
    return stack[-1] if stack else (set(), None)


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **MORE_PHRASES, TAG: TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str) -> tuple[int, int | None, int | None, set[str], set[str], float, bool | None]:
    """Places, first and last word of base phrases, base labels, all labels, score and permissiveness of one text."""
    words = list(_WORD.finditer(text.translate(_LOWER)))
    joined = " " + " ".join(w.group() for w in words) + " "
    starts = np.cumsum([0] + [len(w.group()) + 1 for w in words]).tolist()
    places, base, labels, score, permitted = [], set(), set(), 0.0, []
    for end, phrase in _automaton().iter(joined):
        first = bisect_right(starts, end - len(phrase) - 1) - 1
        if phrase == TAG:
            line = text[words[first + 2].end():].split("\n", 1)[0].lstrip(" \t:")
            named, free = evaluate(to_postfix(line))
            labels |= named
            permitted += [free] if named else []
            score = 1.0 if named else score
            continue
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        permitted.append(label.startswith(PERMISSIVE))
        score = max(score, 0.9 if phrase in BASE_PHRASES else 0.7)
        if phrase in BASE_PHRASES:
            places.append(first)
            base.add(label)
    return (len(places), min(places, default=None), max(places, default=None), base, labels, score,
            all(permitted) if permitted else None)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence notices in every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (the first words of the first and last place,
    from 0; null without any), ``base_labels`` and ``labels`` (sorted, joined by
    commas; ``labels`` adds other notices and the licences of SPDX tags), ``score``
    (1 with a tag, 0.9 with a base phrase, 0.7 with another notice, else 0) and
    ``permissive`` (whether all notices and expressions permit any use; null without any).

    Words are runs of ASCII letters and digits and other characters beyond ASCII;
    A-Z count as a-z. One automaton finds all phrases in one pass. Null and empty
    texts have no words and empty labels; an empty table gives no rows; other
    columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(plain_texts(batch.column(1))):
                n = len(texts)
                rows = [(0, None, None, set(), set(), 0.0, None)] * n
                for i in np.flatnonzero(pc.match_substring_regex(texts, _TRIGGER).to_numpy(zero_copy_only=False)).tolist():
                    rows[i] = scan_text(texts[i].as_py())
                places, low, high, base, labels, score, free = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(np.diff(word_hashes(texts)[1])), pa.array(places, pa.int64()),
                    pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                    pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in labels]),
                    pa.array(score, pa.float64()), pa.array(free, pa.bool_()),
                ], ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, permissive boolean")
