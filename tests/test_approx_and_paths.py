"""Approximate aggregates against exact counts, and the hierarchy walk on made-up chains."""

import pytest
from pyspark.sql import functions as F

from rxmart.operators.hierarchy import ancestor_paths
from rxmart.plans import analytics
from rxmart.plans.geography import geo_ancestor_paths
from rxmart.plans.layers import Conformed


@pytest.fixture(scope="module")
def c(spark, sf_small):
    return Conformed.from_extracts(spark, sf_small)


def test_reach_estimate_within_five_percent(c):
    est = analytics.approx_prescriber_reach(c.sales, c.products)
    brands = c.products.where(F.col("brand_name").isNotNull()).select(
        F.col("prd_pack_id").alias("product_id"), "brand_name", "prod_mnf")
    exact = (c.sales.where(F.col("t_rx_unit") > 0).join(brands, "product_id")
             .groupBy("brand_name", "prod_mnf").agg(F.countDistinct("prescriber_id").alias("n")))
    j = est.join(exact, [est.brand_name.eqNullSafe(exact.brand_name), est.prod_mnf.eqNullSafe(exact.prod_mnf)], "full")
    rows = j.select("reach_estimate", "n").collect()
    assert rows and all(r.n and r.reach_estimate is not None and abs(r.reach_estimate - r.n) <= 0.05 * r.n
                        for r in rows)


def test_quantiles_within_one_percent_of_rank(c):
    q = {r.specialty: r for r in analytics.approx_prescriber_dollar_quantiles(c.sales, c.prescribers).collect()}
    per = (c.sales.groupBy("prescriber_id").agg(F.sum(F.col("t_rx_dollar").cast("decimal(18,2)")).cast("double")
                                                .alias("v"))
           .where(F.col("v").isNotNull())
           .join(c.prescribers.where(F.col("specialty").isNotNull()), "prescriber_id"))
    groups = {}
    for r in per.select("specialty", "v").collect():
        groups.setdefault(r.specialty, []).append(r.v)
    assert set(groups) == set(q)
    for spec, values in groups.items():
        values.sort()
        n = len(values)
        assert q[spec].prescriber_count == n
        for p, got in ((0.5, q[spec].p50_trx_dollar), (0.9, q[spec].p90_trx_dollar)):
            target = p * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n) + 1


def test_walk_handles_deep_chains_cycles_and_dangling_parents(spark):
    nodes = spark.createDataFrame(
        [("A", "B"), ("B", "C"), ("C", "D"), ("D", "E"), ("E", "F"), ("F", None),
         ("X", "Y"), ("Y", "X"), ("Q", "MISSING"), ("S", "S")], "code string, parent string")
    got = {r.code: (list(r.path), r.depth, r.root_code, r.broken) for r in ancestor_paths(nodes).collect()}
    assert got["A"] == (["A", "B", "C", "D", "E", "F"], 5, "F", False)
    assert got["X"] == (["X", "Y"], 1, "Y", True)
    assert got["Q"] == (["Q"], 0, "Q", True)
    assert got["S"] == (["S"], 0, "S", True)
    assert got["F"] == (["F"], 0, "F", False)


def test_geo_paths_pick_smallest_parent_and_level(spark):
    geo = spark.createDataFrame([("T1", "TERR", "a", "D2"), ("T1", "TERR", "b", "D1"), ("D1", "DIST", "d", None)],
                                "geo_code string, geo_level string, geo_name string, parent_geo_code string")
    got = {r.geo_code: (list(r.path), r.geo_level, r.broken) for r in geo_ancestor_paths(geo).collect()}
    assert got == {"T1": (["T1", "D1"], "TERR", False), "D1": (["D1"], "DIST", False)}


def test_flatten_levels_any_number_of_levels(spark):
    from rxmart.operators.hierarchy import flatten_levels

    nodes = spark.createDataFrame(
        [("A", "L1", "a", "B"), ("B", "L2", "b", "C"), ("C", "L3", "c", "X"), ("A2", "L1", "a2", "Q"),
         ("B", "L2", "b again", "C")],
        "geo_code string, geo_level string, geo_name string, parent_geo_code string")
    flat = flatten_levels(nodes, [("L1", "one"), ("L2", "two"), ("L3", "three"), ("L4", "four")])
    got = sorted(tuple(r[c] for c in ("one_code", "two_code", "two_name", "three_code", "four_code", "four_name"))
                 for r in flat.collect())
    assert got == [("A", "B", "b", "C", "X", None), ("A", "B", "b again", "C", "X", None),
                   ("A2", "Q", None, None, None, None)]
