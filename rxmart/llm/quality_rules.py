"""Quality rules whose cutoffs are certified on labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.llm.tables import stored

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5)
SHARES = ("symbol_share", "repeated_line_share", "repeated_word_share")


def _let(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def measures(text: str = "text") -> Column:
    """Word and repetition counts of a text, as one struct; a null text has none.

    A word is a run of characters other than ASCII white space. Repeated words
    are those inside windows of eight words that stand twice or more in the text.
    """
    windows = ("if(size(h) < {n}, cast(array() as array<bigint>), transform(sequence(0, size(h) - {n}), i -> xxhash64({at})))"
               .format(n=WINDOW, at=", ".join(f"h[i + {k}]" for k in range(WINDOW))))
    places = _let("array_sort(transform(v, (x, i) -> struct(x as x, i as i)))", "s", """
        array_sort(transform(filter(s, (p, i) -> (i > 0 and p.x = get(s, i - 1).x) or p.x = get(s, i + 1).x), p -> p.i))""")
    covered = _let(places, "p", f"""
        aggregate(transform(p, (x, i) -> least({WINDOW}, coalesce(get(p, i + 1) - x, {WINDOW}))), 0, (a, x) -> a + x)""")
    repeated = _let("transform(w, x -> xxhash64(x))", "h", _let(
        windows, "v", f"if(size(array_distinct(v)) = size(v), 0, {covered})"))
    text = f"coalesce({text}, '')"
    words = rf"filter(split({text}, '[\\x20\\x09-\\x0D]+'), x -> x <> '')"
    lines = rf"filter(split({text}, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"
    return F.expr(_let(words, "w", _let(lines, "l", f"""named_struct(
        'n_words', cast(size(w) as bigint),
        'word_chars', cast(length(array_join(w, '')) as bigint),
        'n_symbols', cast(regexp_count({text}, '[#*$%&|<>]') as bigint),
        'n_lines', cast(size(l) as bigint),
        'n_dup_lines', cast(size(l) - size(array_distinct(l)) as bigint),
        'n_repeat_words', cast({repeated} as bigint))""")))


def _shares(m: str) -> dict[str, Column]:
    ratios = (f"{m}.n_symbols / {m}.word_chars", f"{m}.n_dup_lines / {m}.n_lines", f"{m}.n_repeat_words / {m}.n_words")
    return {name: F.coalesce(F.expr(f"try_divide({a}, {b})"), F.lit(0.0))
            for name, (a, b) in zip(SHARES, (r.split(" / ") for r in ratios))}


def base_failed(m: str = "measures") -> Column:
    """Too few words, or too many of them repeated."""
    return F.expr(f"{m}.n_words < {MIN_WORDS} or 100 * {m}.n_repeat_words > {MAX_REPEATED_PERCENT} * {m}.n_words")


def binomial_tail(rejected: str, trials: str, rate: float) -> Column:
    """Exact probability of at most ``rejected`` successes in ``trials`` draws at ``rate``, summed as logarithms."""
    step = f"a.term + ln(({trials} - i + 1) / i) + ln({rate}D / (1 - {rate}D))"
    return F.expr(f"""exp(aggregate(
        if({rejected} = 0, cast(array() as array<bigint>), sequence(1L, {rejected})),
        named_struct('term', {trials} * ln(1 - {rate}D), 'total', {trials} * ln(1 - {rate}D)),
        (a, i) -> named_struct('term', {step}, 'total',
            greatest(a.total, {step}) + log1p(exp(-abs(a.total - ({step}))))),
        a -> a.total))""")


def certified_cutoffs(measured: DataFrame, false_rejection: float, confidence: float) -> DataFrame:
    """The strictest cutoff per ``stratum`` and ``rule`` that provably spares good documents.

    ``measured`` holds good labelled documents: ``stratum`` and the shares. A
    cutoff qualifies if, were its true rate of rejecting good documents above
    the rule's part of ``false_rejection``, so few rejections would have a
    probability below ``1 - confidence`` divided by the number of all cutoffs
    tried (Bonferroni). Strata with too few labels get no cutoff.
    """
    counts = measured.groupBy("stratum").agg(
        F.count("*").alias("n"),
        *(F.count_if(F.col(s) > c).alias(f"{s}_{i}") for s in SHARES for i, c in enumerate(CUTOFFS)))
    tried = counts.select("stratum", "n", F.explode(F.array(*(
        F.struct(F.lit(s).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"{s}_{i}").alias("rejected"))
        for s in SHARES for i, c in enumerate(CUTOFFS)))).alias("t")).select("stratum", "n", "t.*")
    tests = counts.select((F.count("*") * len(SHARES) * len(CUTOFFS)).alias("tests"))
    rate = false_rejection / len(SHARES)
    proven = tried.where(F.col("rejected") <= rate * F.col("n")).withColumn("p", binomial_tail("rejected", "n", rate))
    return proven.where(F.col("p") <= (1 - confidence) / tests.scalar()).groupBy("stratum", "rule").agg(
        F.min("cutoff").alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.03, confidence: float = 0.95,
                  columns: list[str] | None = None) -> DataFrame:
    """Judge all documents: ``document`` (a struct of their ``columns``, all by default), ``measures``, ``base_failed``
    and ``kept``.

    Base rules reject texts of under 20 words or with over 30 % repeated words.
    Of the rest, a document goes if its share of symbols, repeated lines or
    repeated words exceeds the cutoff certified for its language: with
    ``confidence``, all cutoffs together reject at most ``false_rejection`` of the
    good documents of each language. ``labels`` has ``doc_id`` and ``quality`` (1: good).

    Everything runs as built-in functions. Texts are measured once, into a table
    in the shared folder. The cutoffs, at most one per language and rule, are
    read by the driver and become constants of the final step. A null language
    is a stratum of its own; null and empty texts fail the base rules; null
    labels are ignored; empty tables pass through.
    """
    measured = stored(docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns or docs.columns)).alias("document"),
        F.expr("cast(doc_id as long)").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("stratum"),
        measures().alias("measures")), "quality-measures").withColumn("base_failed", base_failed())
    shares = _shares("measures")
    good = labels.where("quality = 1").selectExpr("cast(doc_id as long) doc_id").distinct()
    held = measured.where("not base_failed").select("doc_id", "stratum", *(c.alias(s) for s, c in shares.items()))
    rejected = F.col("base_failed")
    for row in sorted(certified_cutoffs(held.join(good, "doc_id", "left_semi"), false_rejection, confidence).collect()):
        rejected |= (F.col("stratum") == row.stratum) & (shares[row.rule] > row.cutoff)
    return measured.select("document", "measures", "base_failed", (~rejected).alias("kept"))
