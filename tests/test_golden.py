"""The small dirty extracts of tests.fixtures through all conformed tables and reports."""

import pytest

from rxmart import jobs
from rxmart.operators.joins import lookup_using
from rxmart.plans import analytics, geography, quality, reports
from rxmart.plans.layers import Conformed
from tests.fixtures import golden_raw


@pytest.fixture(scope="module")
def c(spark):
    return Conformed(golden_raw(spark))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_row_counts(c):
    counts = {"geo": 9, "geo_resolved": 5, "markets": 2, "prescribers": 4, "addresses": 4, "zip_terr": 4,
              "products": 4, "sales": 72}
    assert {k: getattr(c, k).count() for k in counts} == counts


def test_geography_cleaning(c):
    geo = {r.geo_code: r for r in c.geo.collect()}
    assert geo["R1"].geo_name == "East" and geo["R1"].parent_geo_code == "US"
    assert geo["US"].parent_geo_code is None
    assert "T6" not in geo
    assert rows(c.geo_resolved, "territory_code", "district_code", "district_name", "region_code", "region_name",
                "nation_code", "nation_name") == [
        ("T1", "D1", "Harbor", "R1", "East", "US", "Country"),
        ("T2", "D1", "Harbor", "R1", "East", "US", "Country"),
        ("T3", "D2", "Ridge", "R9", None, None, None),
        ("T4", "D9", None, None, None, None, None),
        ("T5", None, None, None, None, None, None),
    ]


def test_dimension_cleaning(c):
    assert rows(c.markets, "market_code", "market_name") == [("M1", "CARDIO"), ("M2", "NEURO")]
    p = {r.prescriber_id: r for r in c.prescribers.collect()}
    assert (p["P1"].first_name, p["P1"].last_name, p["P1"].specialty) == ("Ann", "O'brien", "CARD")
    assert p["P2"].last_name == "Li-wong" and p["P3"].specialty is None
    a = {r.prescriber_id: r for r in c.addresses.collect()}
    assert (a["P1"].city, a["P1"].state, a["P1"].zip_code) == ("Springfield", "MA", "01101")
    assert a["P2"].zip_code == "01102" and "P5" not in a
    assert rows(c.zip_terr, "zip_code", "territory_code") == [
        ("01101", "T1"), ("01102", "T2"), ("01102", "T3"), ("62701", "T4")]
    prod = {r.prd_pack_id: r for r in c.products.collect()}
    assert (prod["101"].brand_name, prod["101"].prod_mnf, prod["101"].market_name) == ("ALPHA", "ACME", "CARDIO")
    assert prod["301"].market_code == "M3" and prod["301"].market_name is None


def test_market_share(c):
    g = rows(reports.g_market_share(c.sales, c.products), "market_code", "market_name", "product_id", "prod_mnf",
             "product_trx_unit", "product_trx_vol", "product_trx_dollar", "market_trx_unit", "market_trx_vol",
             "market_trx_dollar", "market_share_pct", "market_share_vol", "market_share_dollar")
    assert g == sorted([
        ("M1", "CARDIO", "101", "ACME", 45, 450, 300.0, 115, 800, 510.0, 39.13, 56.25, 58.82),
        ("M1", "CARDIO", "102", "ZENITH", 70, 350, 210.0, 115, 800, 510.0, 60.87, 43.75, 41.18),
        ("M2", "NEURO", "201", "ACME", 5, 5, 25.0, 5, 5, 25.0, 100.0, 100.0, 100.0),
        ("M3", None, "301", "ZENITH", 8, 16, 4.0, None, None, None, None, None, None),
        (None, None, "999", None, 2, 2, 0.0, None, None, None, None, None, None),
    ], key=lambda t: tuple(str(x) for x in t))


def test_brand_trend(c):
    g = {(r.brand_name, r.quarter): (r.trx_unit, r.trx_vol, r.trx_dollar)
         for r in reports.g_brand_sales_trend_qtr(c.sales, c.products).collect()}
    assert len(g) == 12
    assert g[("ALPHA", "Q1")] == (25, 250, 200.0) and g[("ALPHA", "Q2")] == (20, 200, 100.0)
    assert g[("ALPHA", "Q3")] == (None, None, None)
    assert g[("BETA", "Q4")] == (40, 200, 120.0) and g[("GAMMA", "Q3")] == (5, 5, 25.0)


def test_specialty(c):
    g = rows(reports.g_product_sales_by_specialty(c.sales, c.prescribers, c.products),
             "market_code", "brand_name", "product_id", "specialty", "total_trx_unit", "total_trx_vol",
             "total_trx_dollar")
    assert g == [("M1", "ALPHA", "101", "CARD", 30, 300, 150.0), ("M1", "BETA", "102", "NEUR", 70, 350, 210.0),
                 ("M3", None, "301", "CARD", 8, 16, 4.0)]


def test_top_districts(c):
    g = reports.g_top_10_districts_by_sales(c.sales, c.products, c.addresses, c.zip_terr, c.geo_resolved)
    assert [tuple(r) for r in g.collect()] == [
        ("D1", "Harbor", "ZENITH", 70, 350, 210.0),
        ("D2", "Ridge", "ZENITH", 70, 350, 210.0),
        ("D1", "Harbor", "ACME", 45, 450, 300.0),
        ("D9", None, "ACME", 5, 5, 25.0),
        ("D1", "Harbor", None, 2, 2, 0.0),
    ]


def test_top_physicians(c):
    g = reports.report_top_physicians(reports.g_top5_physicians_by_city(c.sales, c.prescribers, c.addresses))
    assert [(r.city, r.state, r.prescriber_id, r.specialty, r.total_trx_dollar, r.total_trx_unit, r.rank_in_city)
            for r in g.collect()] == [
        ("Springfield", "IL", "P3", None, 25.0, 5, 1),
        ("Springfield", "MA", "P2", "NEUR", 210.0, 70, 1),
        ("Springfield", "MA", "P1", "CARD", 150.0, 32, 2),
        ("Springfield", "MA", "P4", None, 150.0, 15, 3),
    ]


def test_manufacturer_slices(c):
    share = reports.g_market_share(c.sales, c.products)
    acme = reports.report_market_share(share, "ACME")
    assert sorted(r.product_id for r in acme.collect()) == ["101", "201"]
    assert {r.market_trx_unit for r in acme.collect()} == {115, 5}
    top = reports.g_top_10_districts_by_sales(c.sales, c.products, c.addresses, c.zip_terr, c.geo_resolved)
    assert reports.report_top_districts(top, "ZENITH").count() == 2
    trend = reports.report_brand_trend(reports.g_brand_sales_trend_qtr(c.sales, c.products), "ACME")
    assert [(r.brand_name, r.quarter) for r in trend.collect()] == [
        ("ALPHA", q) for q in ("Q1", "Q2", "Q3", "Q4")] + [("GAMMA", q) for q in ("Q1", "Q2", "Q3", "Q4")]


def test_deciles_follow_volume(c):
    g = rows(analytics.prescriber_deciles(c.sales, c.products, c.prescribers), "market_code", "market_name",
             "prescriber_id", "specialty", "trx_unit", "rank_in_market", "decile")
    assert g == [("M1", "CARDIO", "P1", "CARD", 30, 2, 4), ("M1", "CARDIO", "P2", "NEUR", 70, 1, 10),
                 ("M1", "CARDIO", "P4", None, 15, 3, 2), ("M2", "NEURO", "P3", None, 5, 1, 10)]


def test_equal_volumes_are_ranked_by_id(spark, c):
    sales = spark.createDataFrame([(f"P{i}", "101", 1) for i in range(5)], "prescriber_id string, product_id string, t_rx_unit int")
    g = rows(analytics.prescriber_deciles(sales, c.products, c.prescribers), "prescriber_id", "rank_in_market", "decile")
    assert g == [("P0", 1, 10), ("P1", 2, 8), ("P2", 3, 6), ("P3", 4, 4), ("P4", 5, 2)]


def test_brands_written_together(spark, c):
    sold = [("P1", "101", 5), ("P1", "102", 3), ("P2", "101", 4), ("P3", "102", 2), ("P4", "101", 1), ("P4", "102", -1), ("P1", "201", 9)]
    sales = spark.createDataFrame(sold, "prescriber_id string, product_id string, t_rx_unit int")
    assert [tuple(r) for r in analytics.brand_coprescribing(sales, c.products).collect()] == [
        ("M1", "CARDIO", "ALPHA", "BETA", 1, 3, 2)]


def test_shares_of_brands_and_manufacturers(c):
    assert rows(analytics.brand_market_share(c.sales, c.products), "market_code", "brand_name", "brand_trx_unit",
                "market_trx_unit", "share_unit_pct", "share_dollar_pct") == [
        ("M1", "ALPHA", 45, 115, 39.13, 58.82), ("M1", "BETA", 70, 115, 60.87, 41.18), ("M2", "GAMMA", 5, 5, 100.0, 100.0)]
    assert rows(analytics.manufacturer_market_share(c.sales, c.products), "market_code", "prod_mnf", "mnf_trx_unit",
                "mnf_trx_dollar", "share_unit_pct") == [
        ("M1", "ACME", 45, 300.0, 39.13), ("M1", "ZENITH", 70, 210.0, 60.87), ("M2", "ACME", 5, 25.0, 100.0)]


def test_concentration_and_growth(c):
    found = {r.market_code: r for r in analytics.market_concentration(reports.g_market_share(c.sales, c.products)).collect()}
    assert (found["M1"].product_count, found["M1"].top_product_id, found["M1"].top_share_pct) == (2, "102", 60.87)
    assert found["M1"].hhi == pytest.approx((45**2 + 70**2) / 115**2 * 10_000) and found["M2"].hhi == 10_000 and len(found) == 2
    growth = {(r.brand_name, r.quarter): (r.unit_growth_pct, r.dollar_growth_pct) for r in analytics.brand_qoq_growth(
        reports.g_brand_sales_trend_qtr(c.sales, c.products)).collect()}
    assert growth["ALPHA", "Q2"] == (-20.0, -50.0)
    assert {v for k, v in growth.items() if k != ("ALPHA", "Q2")} == {(None, None)}


def test_new_and_refilled_prescriptions(spark, c):
    sales = spark.createDataFrame([("101", 3, 1, 4), ("101", 2, None, 2), ("102", 0, 0, 0), ("999", 5, 5, 10)],
                                  "product_id string, n_rx_unit int, r_rx_unit int, t_rx_unit int")
    assert rows(analytics.new_vs_refill_mix(sales, c.products), "brand_name", "prod_mnf", "nrx_unit", "rrx_unit", "trx_unit",
                "new_share_pct") == [("ALPHA", "ACME", 5, 1, 6, 83.33), ("BETA", "ZENITH", 0, 0, 0, None)]


def test_sales_by_territory_and_level(c):
    assert rows(geography.territory_sales(c.sales, c.addresses, c.zip_terr), "territory_code", "prescriber_count",
                "total_trx_unit", "total_trx_vol", "total_trx_dollar") == [
        ("T1", 2, 47, 452, 300.0), ("T2", 1, 70, 350, 210.0), ("T3", 1, 70, 350, 210.0), ("T4", 1, 5, 5, 25.0)]
    levels = {(r.geo_level, r.geo_code): (r.geo_name, r.total_trx_unit, r.total_trx_dollar) for r in geography.geo_rollup_sales(
        c.sales, c.addresses, c.zip_terr, c.geo_resolved).collect()}
    assert levels["DIST", "D1"] == ("Harbor", 117, 510.0) and levels["DIST", "D9"] == (None, 5, 25.0)
    assert levels["REGN", "R1"] == ("East", 117, 510.0) and levels["REGN", "R9"] == (None, 70, 210.0)
    assert levels["NATION", "US"] == ("Country", 117, 510.0)
    assert [tuple(r) for r in geography.zip_multi_territory(c.zip_terr).collect()] == [("01102", 2, ["T2", "T3"])]


def test_territories_are_reached_by_filled_months_only(spark, c):
    sales = spark.createDataFrame([("P1", 5), ("P2", None)], "prescriber_id string, t_rx_unit int")
    assert rows(geography.territories_without_sales(sales, c.addresses, c.zip_terr, c.geo_resolved), "territory_code") == [
        ("T2",), ("T3",), ("T4",), ("T5",)]


def test_orphans_and_repeated_keys(spark, c):
    assert [tuple(r) for r in quality.sales_orphan_products(c.sales, c.products).collect()] == [("999", 1, 1, 2, 0.0)]
    assert rows(quality.sales_orphan_prescribers(c.sales, c.prescribers, c.addresses), "prescriber_id", "missing_profile",
                "missing_address", "total_trx_dollar") == [("P4", True, False, 150.0), ("P5", False, True, 4.0)]
    assert rows(quality.duplicate_key_audit(golden_raw(spark)), "table_name", "key_value", "candidate_rows", "distinct_versions") == [
        ("sl_market_definition", "M1", 2, 1), ("sl_prescriber", "P1", 2, 1), ("sl_product_master", "101", 2, 1)]


def test_specialty_report_starts_with_the_most_units(c):
    report = reports.report_specialty_sales(reports.g_product_sales_by_specialty(c.sales, c.prescribers, c.products))
    assert [r.total_trx_unit for r in report.collect()] == [70, 30, 8]


def test_lookup_on_two_keys(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "code string, year int")
    right = spark.createDataFrame([("a", 1, "x"), ("b", None, "y"), ("a", 3, "z")], "code string, year int, name string")
    assert rows(lookup_using(left, right, ["code", "year"]), "code", "year", "name") == [
        ("a", 1, "x"), ("a", 2, None), ("b", None, None)]


def test_inspections_of_hand_made_extracts(spark, tmp_path):
    for name, table in golden_raw(spark).items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    assert jobs.inspect_product_count(spark, folder).first().row_count == 6
    assert [(r.col_name, r.data_type) for r in jobs.inspect_product_schema(spark, folder).collect()] == [
        ("market_cd", "string"), ("prd_pack_id", "string"), ("product_name", "string"), ("strength", "string"),
        ("brand_id", "bigint"), ("brand_name", "string"), ("prod_mnf", "string")]
    assert [tuple(r) for r in jobs.inspect_geo_nodes(spark, folder, 5).collect()] == [
        ("D1", "DIST", "Harbor", "R1"), ("D2", "DIST", "Ridge", "R9"), ("US", "NATION", "Country", None),
        ("R1", "REGN", "East", "US"), ("T1", "TERR", "Harbor North", "D1")]
    # T3's region and T4's district were never sent; T5 has no parent.
    assert [tuple(r) for r in jobs.inspect_territories(spark, folder, 4).collect()] == [
        ("US", "R1", "D1", "T1", "Harbor North", "Harbor", "East", "Country"),
        ("US", "R1", "D1", "T2", "Harbor South", "Harbor", "East", "Country"),
        (None, "R9", "D2", "T3", "Ridge One", "Ridge", None, None), (None, None, "D9", "T4", "Lost", None, None, None)]
