"""Operators against brute-force Python on generated small inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, exact_dollars, percent_of
from rxmart.operators.dedup import first_row_per_key
from rxmart.operators.ranking import top_n_per_group
from rxmart.operators.unpivot import unpivot_periods

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
text = st.one_of(st.none(), st.sampled_from(["", " a", "a", "B", "b ", "ä", "\t"]))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), text, text), min_size=1, max_size=25))
def test_first_row_per_key_is_the_smallest_row(spark, rows):
    df = spark.createDataFrame(rows, "k string, a string, b string").repartition(3)
    got = {r.k: (r.a, r.b) for r in first_row_per_key(df, ["k"]).collect()}

    def order(v):
        return tuple((x is None, x.encode("utf-8") if x is not None else b"") for x in v)

    expected = {}
    for k, a, b in rows:
        if k not in expected or order((a, b)) < order(expected[k]):
            expected[k] = (a, b)
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 10**6)), min_size=1, max_size=20))
def test_percent_of_rounds_half_up_after_dividing(spark, pairs):
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r.s for r in df.select(percent_of("p", "t").alias("s")).collect()]
    expected = []
    for p, t in pairs:
        if t == 0:
            expected.append(None)
        else:
            x = p / t * 100.0
            expected.append(float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
    assert got == expected


@SETTINGS
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=30))
def test_cents_sum_is_exact(spark, cents):
    amounts = [c / 100 for c in cents]
    df = spark.createDataFrame([(a,) for a in amounts], "d double").repartition(4)
    got = df.agg(dollars_to_double(F.sum(exact_dollars("d"))).alias("s")).collect()[0].s
    assert got == float(Decimal(sum(cents)) / 100)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=10))
def test_unpivot_keeps_every_period_and_cell(spark, rows):
    df = spark.createDataFrame(rows, "id string, p1_v int, p2_v int")
    def key(t):
        return (t[0], t[1], t[2] is None, t[2] or 0)

    got = [(r.id, r.period, r.v) for r in
           unpivot_periods(df, ["id"], {"1": ["p1_v"], "2": ["p2_v"]}, ["v"], "period").collect()]
    expected = [(i, "1", a) for i, a, _ in rows] + [(i, "2", b) for i, _, b in rows]
    assert sorted(got, key=key) == sorted(expected, key=key)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.integers(0, 5), st.integers(0, 99)),
                min_size=1, max_size=30, unique_by=lambda t: t[2]))
def test_top_n_per_group_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(3)
    got = sorted((r.g, r.rk, r.id) for r in
                 top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3, "rk").collect())
    expected = []
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        expected += [(g, i + 1, r[2]) for i, r in enumerate(ranked)]
    assert got == sorted(expected)
