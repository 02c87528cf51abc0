"""Data-quality views against brute-force Python, and reports on skewed made-up data."""

import json

import pytest
from pyspark.sql import functions as F

from rxmart.operators.joins import lookup_on, lookup_required, lookup_using
from rxmart.plans import quality, reports
from rxmart.plans.layers import Conformed
from tests.fixtures import golden_raw, schema, wide_row


def test_quarantine_matches_brute_force(spark):
    raw = golden_raw(spark)
    got = quality.quarantine_rejected_rows(raw).collect()
    expected = {("sl_geo_hierarchy", "null_code"): 1, ("sl_geo_hierarchy", "bad_level"): 1,
                ("sl_market_definition", "null_code"): 1, ("sl_market_definition", "null_name"): 1,
                ("sl_prescriber", "null_id"): 1, ("sl_prescriber_address", "null_zip"): 1,
                ("sl_zip_to_terr", "null_territory"): 1, ("sl_product_master", "null_id"): 1,
                ("sl_sales", "null_prescriber"): 1}
    counts = {}
    for r in got:
        counts[(r.table_name, r.reason)] = counts.get((r.table_name, r.reason), 0) + 1
    assert counts == expected
    geo = [json.loads(r.raw_record) for r in got if r.table_name == "sl_geo_hierarchy"]
    assert {"geo_code": None, "geo_level": "TERR", "geo_name": "No Code", "parent_id": "D1"} in geo
    summary = {r.table_name: r.rejected_rows for r in quality.data_quality_summary(raw).collect()}
    per_table = {}
    for (t, _), n in expected.items():
        per_table[t] = per_table.get(t, 0) + n
    assert summary == {**{t: 0 for t in summary}, **per_table}


def test_quality_summary_balances(spark):
    rows = quality.data_quality_summary(golden_raw(spark)).collect()
    for r in rows:
        if r.table_name == "sl_sales":
            assert r.output_rows == 12 * (r.input_rows - r.rejected_rows) and r.duplicate_rows == 0
        else:
            assert r.input_rows == r.rejected_rows + r.duplicate_rows + r.output_rows


def test_lookup_helpers(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    dim = spark.createDataFrame([("a", "x"), ("b", None)], "k string, attr string")
    assert sorted(tuple(r) for r in lookup_using(facts, dim, "k").collect() if r.k) == [("a", 1, "x"), ("b", 2, None)]
    assert [tuple(r) for r in lookup_required(facts, dim, "k", "attr").collect()] == [("a", 1, "x")]
    other = dim.withColumnRenamed("k", "code")
    got = lookup_on(facts, other, "k", "code")
    assert got.columns == ["k", "v", "attr"] and got.count() == 3


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up extracts where one pack and one prescriber carry a third of all sales rows
    and one city holds most practices."""
    raw = golden_raw(spark)
    hot = [wide_row("P1", "101", {m: (1, 2, 0.5) for m in range(1, 13)}) for _ in range(60)]
    cold = [wide_row(f"P{i % 5 + 2}", str(200 + i % 7), {i % 12 + 1: (3, 4, 1.25)}) for i in range(120)]
    sales = spark.createDataFrame(hot + cold, schema("rx_sales")).repartition(6)
    products = spark.createDataFrame(
        [("M1", "101", "Hot", "1MG", 1, "HOT", "ACME")] +
        [("M1" if i % 2 else "M2", str(200 + i), f"p{i}", "1MG", i, f"B{i}", "ZEN") for i in range(7)],
        schema("product_master"))
    addresses = spark.createDataFrame([(f"P{i}", "x", None, "Metro", "ST", "01101") for i in range(1, 7)],
                                      schema("prescriber_address"))
    return Conformed({**raw, "rx_sales": sales, "product_master": products, "prescriber_address": addresses})


def test_skewed_sales_give_exact_results(skewed):
    share = {r.product_id: r for r in reports.g_market_share(skewed.sales, skewed.products).collect()}
    assert share["101"].product_trx_unit == 60 * 12 and share["101"].product_trx_dollar == 360.0
    cold_units = {str(200 + j): 3 * sum(1 for i in range(120) if i % 7 == j) for j in range(7)}
    assert {k: v.product_trx_unit for k, v in share.items() if k != "101"} == cold_units
    market1 = 720 + sum(cold_units[str(200 + i)] for i in range(7) if i % 2)
    assert share["101"].market_trx_unit == market1
    top = reports.g_top5_physicians_by_city(skewed.sales, skewed.prescribers, skewed.addresses).collect()
    assert [r.prescriber_id for r in sorted(top, key=lambda r: r.rank_in_city)][0] == "P1"
    assert len(top) == 5


def test_partial_aggregation_before_every_sales_shuffle(skewed):
    df = reports.g_product_sales_by_specialty(skewed.sales, skewed.prescribers, skewed.products)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The first exchange above the unpivot is fed by a partial aggregate (map-side combine).
    expand_at = plan.find("Expand")
    before = plan[:expand_at]
    assert "partial_sum" in before[before.rfind("Exchange"):]
    assert df.agg(F.sum("total_trx_unit")).collect()[0][0] > 0
