"""Patterns in prescribers' months: changes of the leading brand, unusual months, and brands written together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.plans.reports import pack_attributes, prescriber_pack_totals
from rxmart.session import checkpoint_root

MONTHS = range(1, 13)


def monthly_units(sales: DataFrame) -> DataFrame:
    """TRX units per prescriber and pack, with the months side by side (``m1`` to ``m12``).

    Months are summed before the only shuffle, which moves one row per pair and task.
    """
    return sales.groupBy("prescriber_id", "product_id").agg(*(
        F.sum(F.when(F.col("month_num") == m, F.col("t_rx_unit"))).alias(f"m{m}") for m in MONTHS))


def leading_brands(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per market and prescriber the ``leaders``: of each month, in order, the brand with the most TRX units.

    Months without a positive sum, or with several brands at the top, are left out.
    """
    market = ["market_code", "market_name"]
    packs = pack_attributes(products.dropna(subset=[*market, "brand_name"]), *market, "brand_name")
    brands = monthly_units(sales).join(packs, "product_id").groupBy(*market, "prescriber_id", "brand_name").agg(
        *(F.sum(f"m{m}").alias(f"m{m}") for m in MONTHS))
    units = F.array(*(f"m{m}" for m in MONTHS))
    listed = brands.select(*market, "prescriber_id", F.struct("brand_name", units.alias("units")).alias("brand")).groupBy(
        *market, "prescriber_id").agg(F.collect_list("brand").alias("brands"))
    month = """filter(transform(sequence(1, 12), m -> struct(m as month_num, array_max(transform(brands, b -> b.units[m - 1])) as most)), m -> m.most > 0)"""
    first = f"transform({month}, m -> struct(m.month_num, filter(brands, b -> b.units[m.month_num - 1] = m.most).brand_name as top))"
    return listed.selectExpr(*market, "prescriber_id", f"transform(filter({first}, m -> size(m.top) = 1), "
                             "m -> struct(m.month_num, m.top[0] as brand)) as leaders")


def brand_switching(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Months in which a prescriber's leading brand in a market is not the leader before.

    ``last_month`` is the last month that ``from_brand`` led before, and ``back_month`` the first
    in which it leads again. Months without a leader are passed over. A prescriber has at most
    twelve leaders in a market, which are compared within their row.
    """
    switches = """transform(filter(sequence(1, size(leaders) - 1), i -> leaders[i].brand <> leaders[i - 1].brand), i -> struct(
        leaders[i].month_num as month_num, leaders[i - 1].brand as from_brand, leaders[i - 1].month_num as last_month,
        leaders[i].brand as to_brand, array_min(filter(leaders, l -> l.month_num > leaders[i].month_num
        and l.brand = leaders[i - 1].brand).month_num) as back_month))"""
    return leading_brands(sales, products).where("size(leaders) > 1").selectExpr(
        "market_code", "market_name", "prescriber_id", f"inline({switches})")


def _median(values: str) -> str:
    """SQL for the median of a sorted array that is not empty."""
    return f"(element_at({values}, cast((size({values}) + 1) div 2 as int)) + element_at({values}, cast(size({values}) div 2 + 1 as int))) / 2D"


def unusual_sales_months(sales: DataFrame, least_months: int = 6, times: float = 5, units: float = 5) -> DataFrame:
    """Months whose TRX units lie far from the median of their prescriber and pack.

    Far is more than ``units`` and more than ``times`` the median distance of all the pair's
    months. Pairs with fewer than ``least_months`` months are left out.
    """
    listed = ", ".join(f"struct({m} as month_num, m{m} as trx_unit)" for m in MONTHS)
    pairs = (monthly_units(sales).selectExpr("prescriber_id", "product_id", f"filter(array({listed}), m -> m.trx_unit is not null) months")
             .where(F.size("months") >= least_months)
             .withColumn("sorted", F.expr("array_sort(months.trx_unit)"))
             .withColumn("median_unit", F.expr(_median("sorted")))
             .withColumn("sorted", F.expr("array_sort(transform(sorted, v -> abs(v - median_unit)))"))
             .withColumn("spread_unit", F.expr(_median("sorted"))))
    distance = F.abs(F.col("trx_unit") - F.col("median_unit"))
    return pairs.select("prescriber_id", "product_id", F.inline("months"), "median_unit", "spread_unit").where(
        (distance > times * F.col("spread_unit")) & (distance > units))


def brand_bundles(sales: DataFrame, products: DataFrame, percent: int = 1, least_brands: int = 3) -> DataFrame:
    """Sets of at least ``least_brands`` brands that ``percent`` of all prescribers with a brand write together.

    The sets are mined with a pattern tree per brand (FP-growth), so only sets
    that are frequent are ever built. Counts are exact.
    """
    checkpoint_root(sales.sparkSession)
    brands = pack_attributes(products.dropna(subset=["brand_name"]), "brand_name")
    written = (prescriber_pack_totals(sales, ("t_rx_unit",)).join(brands, "product_id").groupBy("prescriber_id", "brand_name")
               .agg(F.sum("t_rx_unit").alias("units")).where("units > 0")
               .groupBy("prescriber_id").agg(F.collect_set("brand_name").alias("items"))).checkpoint()
    prescribers = written.count()
    # The support is a rounded fraction: ask for slightly less, then compare whole numbers.
    found = FPGrowth(itemsCol="items", minSupport=percent / 100 * (1 - 1e-9)).fit(written).freqItemsets
    return found.where((F.size("items") >= least_brands) & (100 * F.col("freq") >= percent * prescribers)).select(
        F.array_sort("items").alias("brands"), F.size("items").alias("brand_count"), F.col("freq").alias("prescriber_count"))
