"""Invariants over the regular tables and properties of the physical plans."""

import pytest
from pyspark.sql import functions as F

from rxmart import jobs
from rxmart.plans import analytics, reports
from rxmart.plans.layers import Conformed
from rxmart.sources.extracts import load_extract


@pytest.fixture(scope="module")
def c(spark, sf_small):
    return Conformed.from_extracts(spark, sf_small)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_twelve_rows_per_valid_sales_row(spark, sf_small, c):
    raw = load_extract(spark, sf_small, "rx_sales")
    valid = raw.where(F.col("psbr_id").isNotNull() & F.col("prod_id").isNotNull()).count()
    assert c.sales.count() == 12 * valid
    per_month = {r.month_num: r["count"] for r in c.sales.groupBy("month_num").count().collect()}
    assert per_month == {m: valid for m in range(1, 13)}


def test_market_share_keeps_every_sale_once(c):
    share = reports.g_market_share(c.sales, c.products).agg(
        F.sum("product_trx_unit").alias("u"), F.sum(F.col("product_trx_dollar").cast("decimal(20,2)")).alias("d"))
    base = c.sales.agg(F.sum("t_rx_unit").alias("u"), F.sum(F.col("t_rx_dollar").cast("decimal(20,2)")).alias("d"))
    assert tuple(share.collect()[0]) == tuple(base.collect()[0])


def test_shares_of_a_named_market_add_to_100(c):
    share = reports.g_market_share(c.sales, c.products).where(
        F.col("market_name").isNotNull() & (F.col("market_trx_unit") > 0))
    sums = share.groupBy("market_code").agg(
        F.sum(F.col("product_trx_unit") / F.col("market_trx_unit") * 100).alias("s")).collect()
    assert sums and all(abs(r.s - 100) < 1e-6 for r in sums)


def test_ranks_run_from_one_to_five(c):
    top = reports.g_top5_physicians_by_city(c.sales, c.prescribers, c.addresses)
    per_city = top.groupBy("city", "state").agg(F.collect_list("rank_in_city").alias("r")).collect()
    assert all(sorted(r.r) == list(range(1, len(r.r) + 1)) and len(r.r) <= 5 for r in per_city)


def test_results_survive_repartitioning(c):
    def key(r):
        return tuple(str(x) for x in r)

    a = sorted((tuple(r) for r in reports.g_market_share(c.sales, c.products).collect()), key=key)
    b = sorted((tuple(r) for r in reports.g_market_share(c.sales.repartition(7), c.products.repartition(3)).collect()),
               key=key)
    assert a == b


def test_unpivot_scans_sales_once_and_prunes_measures(c):
    plan = plan_text(reports.product_totals(c.sales))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan
    assert "MONTH_1_NRX_UNIT" not in plan and "MONTH_1_TRX_UNIT" in plan


def test_filters_reach_the_scan(c):
    plan = plan_text(c.sales)
    assert "PushedFilters: [IsNotNull(psbr_id), IsNotNull(prod_id)]" in plan


@pytest.mark.parametrize("name", ["g_market_share", "g_brand_sales_trend_qtr", "g_product_sales_by_specialty",
                                  "g_top_10_districts_by_sales", "g_top5_physicians_by_city", "brand_market_share",
                                  "geo_rollup_sales", "data_quality_summary", "report_reconciliation"])
def test_no_python_and_no_cartesian_product(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    df.write.format("noop").mode("overwrite").save()
    plan = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_top_k_and_per_group_limit_operators(c):
    top10 = reports.g_top_10_districts_by_sales(c.sales, c.products, c.addresses, c.zip_terr, c.geo_resolved)
    assert "TakeOrderedAndProject" in plan_text(top10)
    top5 = reports.g_top5_physicians_by_city(c.sales, c.prescribers, c.addresses)
    assert "WindowGroupLimit" in plan_text(top5)


def test_brand_months_add_up_to_quarters(c):
    months = analytics.brand_monthly_trend(c.sales, c.products).withColumn(
        "quarter", F.concat(F.lit("Q"), (F.floor((F.col("month_num") - 1) / 3) + 1).cast("string")))
    summed = months.groupBy("brand_name", "prod_mnf", "quarter").agg(F.sum("trx_unit").alias("u"))
    quarters = reports.g_brand_sales_trend_qtr(c.sales, c.products)
    j = summed.join(quarters, ["brand_name", "quarter"], "full")
    assert j.where(~F.col("u").eqNullSafe(F.col("trx_unit"))).count() == 0


@pytest.mark.parametrize("name", ["g_market_share", "g_brand_sales_trend_qtr", "g_product_sales_by_specialty",
                                  "g_top_10_districts_by_sales", "g_top5_physicians_by_city", "brand_market_share",
                                  "manufacturer_market_share", "market_share_by_quarter", "market_share_monthly",
                                  "district_sales_all", "geo_rollup_sales", "territory_sales",
                                  "prescriber_annual_totals", "sales_month_coverage", "market_concentration"])
def test_sales_are_scanned_once(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    df.collect()
    plan = plan_text(df)
    final = plan[:plan.find("Initial Plan")] if "Initial Plan" in plan else plan
    scans = [line for line in final.splitlines() if "FileScan parquet" in line and "MONTH_" in line]
    assert len(scans) == 1, f"{name} scans the sales {len(scans)} times"
