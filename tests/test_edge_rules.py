"""Cleaning, reshaping and ranking rules on hand-made rows (all values made up)."""

import pytest
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, sum_dollars
from rxmart.operators.dedup import first_row_per_key
from rxmart.operators.ranking import rank_in_group, rank_in_large_group, top_k
from rxmart.plans import conform, reports
from tests.fixtures import golden_raw, schema, wide_row


def test_padded_root_marker_survives(spark):
    geo = spark.createDataFrame([("D1", "DIST", "x", " - "), ("N", "NATION", "n", "-")], schema("geo_hierarchy"))
    got = {r.geo_code: r.parent_geo_code for r in conform.sl_geo_hierarchy(geo).collect()}
    assert got == {"D1": "-", "N": None}


def test_level_rule_tests_raw_value(spark):
    geo = spark.createDataFrame([("T1", "TERR", "a", "D1"), ("T2", " TERR", "b", "D1"), ("T3", "ZONE", "c", "D1"),
                                 ("T4", "terr", "d", "D1"), ("T5", None, "e", "D1")], schema("geo_hierarchy"))
    assert [r.geo_code for r in conform.sl_geo_hierarchy(geo).collect()] == ["T1"]


def test_repeated_district_doubles_its_territories(spark):
    geo = spark.createDataFrame([("D1", "DIST", "x", "R1"), ("D1", "DIST", "x", "R1"), ("T1", "TERR", "t", "D1")],
                                schema("geo_hierarchy"))
    assert conform.sl_geo_hierarchy_resolved(conform.sl_geo_hierarchy(geo)).count() == 2


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_first_address_wins_under_any_partitioning(spark, parts):
    rows = [("P1", "9 Z St", None, "b", "s", "1"), ("P1", "1 A St", None, "z", "s", "2"),
            ("P1", "1 A St", "x", "a", "s", "3"), ("p1 ", "1 A St", None, "y", "s", "4")]
    df = spark.createDataFrame(rows, schema("prescriber_address")).repartition(parts)
    got = conform.sl_prescriber_address(df).collect()
    assert len(got) == 1 and tuple(got[0]) == ("P1", "1 A St", "x", "A", "S", "00003")


def test_dedup_sorts_nulls_last(spark):
    df = spark.createDataFrame([("k", None, "a"), ("k", "b", None), ("k", "b", "c")], "k string, x string, y string")
    assert tuple(first_row_per_key(df, ["k"]).collect()[0]) == ("k", "b", "c")


def test_zip_padding_and_cutting(spark):
    z = spark.createDataFrame([("123456789", "t"), ("2134-1234", "t"), (" ", "t"), ("501", "t")], schema("zip_to_terr"))
    assert sorted(r.zip_code for r in conform.sl_zip_to_terr(z).collect()) == ["00000", "00501", "12345", "2134-"]


def test_all_space_key_and_tabs_survive(spark):
    p = spark.createDataFrame([("  ", "a", "b", None, "x"), ("P9\t", "ß", "zoë", None, "im")], schema("prescriber"))
    got = {r.prescriber_id: r for r in conform.sl_prescriber(p).collect()}
    assert set(got) == {"", "P9\t"}
    assert got["P9\t"].specialty == "IM" and got["P9\t"].last_name == "Zoë"


def test_pack_ids_compare_as_text(spark):
    prod = spark.createDataFrame([("M1", "007", "a", "1MG", 1, "A", "X"), ("M1", "7", "b", "1MG", 1, "A", "X")],
                                 schema("product_master"))
    mkt = spark.createDataFrame([], schema("market_definition"))
    assert conform.sl_product_master(prod, conform.sl_market_definition(mkt)).count() == 2


def test_sales_columns_taken_by_name(spark):
    raw = golden_raw(spark)["rx_sales"]
    moved = raw.select(*raw.columns[2:], "psbr_id", "prod_id")
    a = sorted(tuple(r) for r in conform.sl_sales(raw).collect() if r.prescriber_id)
    b = sorted(tuple(r) for r in conform.sl_sales(moved).collect() if r.prescriber_id)
    assert a == b


def test_every_cell_lands_in_its_month_and_column(spark):
    cells = {}
    value = 1
    for m in range(1, 13):
        for k in ("NRX", "RRX", "TRX"):
            for metric in ("UNIT", "VOL", "DOLLAR"):
                cells[f"MONTH_{m}_{k}_{metric}"] = float(value) if metric == "DOLLAR" else value
                value += 1
    df = spark.createDataFrame([wide_row("P1", "1", {}, cells)], schema("rx_sales"))
    long = {r.month_num: r for r in conform.sl_sales(df).collect()}
    assert sorted(long) == list(range(1, 13))
    for m, r in long.items():
        base = (m - 1) * 9
        assert [r[c] for c in conform.SALES_MEASURES] == [base + i + 1 for i in range(9)]


def test_text_measures_truncate_and_bad_text_fails(spark):
    names = [c for c in schema("rx_sales").fieldNames()]
    text_schema = ", ".join(f"`{n}` string" for n in names)
    row = [None] * len(names)
    row[0], row[1] = "P1", "1"
    row[names.index("MONTH_1_TRX_UNIT")] = "12.9"
    df = spark.createDataFrame([tuple(row)], text_schema)
    got = [r.t_rx_unit for r in conform.sl_sales(df).collect() if r.month_num == 1]
    assert got == [12]
    row[names.index("MONTH_1_TRX_DOLLAR")] = "x"
    bad = spark.createDataFrame([tuple(row)], text_schema)
    with pytest.raises(Exception):
        conform.sl_sales(bad).collect()


def _share_case(spark, units):
    sales = spark.createDataFrame(
        [("P1", pid, 1, None, None, None, None, None, None, u, u, float(u)) for pid, u in units],
        "prescriber_id string, product_id string, month_num int, n_rx_unit int, n_rx_vol int, n_rx_dollar double, "
        "r_rx_unit int, r_rx_vol int, r_rx_dollar double, t_rx_unit int, t_rx_vol int, t_rx_dollar double")
    products = spark.createDataFrame([(pid, "M1", "MKT", "n", "X") for pid, _ in units],
                                     "prd_pack_id string, market_code string, market_name string, "
                                     "product_name string, prod_mnf string")
    return {r.product_id: r for r in reports.g_market_share(sales, products).collect()}


def test_share_rounding_divides_first(spark):
    got = _share_case(spark, [("a", 23), ("b", 137)])
    assert got["a"].market_share_pct == 14.37
    got = _share_case(spark, [("a", 1), ("b", 31)])
    assert got["a"].market_share_pct == 3.13


def test_zero_market_total_gives_null_share(spark):
    got = _share_case(spark, [("a", 0), ("b", 0)])
    assert got["a"].market_share_pct is None and got["a"].market_trx_unit == 0


def test_top_ten_cut_uses_tie_keys(spark):
    rows = [(f"D{i:02d}", f"n{i}", "M", 100, 1, 1.0) for i in range(11)]
    df = spark.createDataFrame(rows, "district_code string, district_name string, prod_mnf string, "
                                     "total_trx_unit bigint, total_trx_vol bigint, total_trx_dollar double")
    got = [r.district_code for r in top_k(df, reports.district_order(), 10).collect()]
    assert got == [f"D{i:02d}" for i in range(10)]


def test_five_physicians_per_city_with_ties(spark):
    sales = spark.createDataFrame(
        [(f"P{i}", "1", 1, 10 if i < 4 else 5, 50.0 if i % 2 else 40.0) for i in range(6)],
        "prescriber_id string, product_id string, month_num int, t_rx_unit int, t_rx_dollar double")
    addresses = spark.createDataFrame([(f"P{i}", "City", "ST") for i in range(6)],
                                      "prescriber_id string, city string, state string")
    profiles = spark.createDataFrame([], "prescriber_id string, first_name string, last_name string, "
                                         "preferred_name string, specialty string")
    got = [(r.prescriber_id, r.rank_in_city) for r in
           reports.report_top_physicians(reports.g_top5_physicians_by_city(sales, profiles, addresses)).collect()]
    assert got == [("P1", 1), ("P3", 2), ("P5", 3), ("P0", 4), ("P2", 5)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dollar_totals_do_not_depend_on_partitioning(spark, parts):
    amounts = [0.1, 0.2, 0.3, 1e6 + 0.01, 19.99, 0.07] * 50
    sales = spark.createDataFrame([("P1", "1", 1, 1, a) for a in amounts],
                                  "prescriber_id string, product_id string, month_num int, t_rx_unit int, "
                                  "t_rx_dollar double").repartition(parts)
    total = sales.groupBy("product_id").agg(dollars_to_double(sum_dollars("t_rx_dollar")).alias("d")).collect()[0].d
    assert total == round(sum(round(a * 100) for a in amounts) / 100, 2)


def test_large_groups_are_numbered_across_ranges(spark):
    """Equals row_number, also with null keys, ties and a group that holds most rows."""
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        df = spark.range(5000).selectExpr(
            "case when id % 10 < 7 then 'hot' when id % 10 = 7 then null else concat('k', id % 13) end as k",
            "nullif(cast(pmod(hash(id), 40) as int), 3) as v", "id")
        order = [F.desc("v"), F.col("id")]
        got = rank_in_large_group(df, ["k"], order, "n")
        assert got.columns == ["k", "v", "id", "n"]
        assert got.exceptAll(rank_in_group(df, ["k"], order, "n").withColumn("n", F.col("n").cast("long"))).isEmpty()
        assert got.count() == 5000 and rank_in_large_group(df.limit(0), ["k"], order, "n").isEmpty()
    finally:
        spark.conf.set(coalesce, before)
