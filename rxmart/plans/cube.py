"""Sales and prescriber numbers with every subtotal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, exact_dollars, month_to_quarter
from rxmart.operators.joins import lookup_using
from rxmart.plans.reports import pack_attributes

DIMENSIONS = ("market_code", "prod_mnf", "specialty", "quarter")
# Values of the quarter; NULL is that of months outside the year.
QUARTERS = ("Q1", "Q2", "Q3", "Q4", None)
SUMMED = [f"{name}_{i}" for i in range(len(QUARTERS)) for name in ("unit", "cents", "sold")]
MOST = [f"most_{i}" for i in range(len(QUARTERS))]


def quarters_side_by_side(sales: DataFrame) -> DataFrame:
    """One row per prescriber and pack; of every quarter the sums, the number of rows and the largest month."""
    aggregates = []
    for i, name in enumerate(QUARTERS):
        own = F.col("quarter").eqNullSafe(F.lit(name))
        aggregates += [F.sum(F.when(own, F.col("t_rx_unit"))).alias(f"unit_{i}"), F.sum(F.when(own, F.col("cents"))).alias(f"cents_{i}"),
                       F.count(F.when(own, 1)).alias(f"sold_{i}"), F.max(F.when(own, F.col("t_rx_unit"))).alias(f"most_{i}")]
    return sales.select("prescriber_id", "product_id", "t_rx_unit", exact_dollars("t_rx_dollar").alias("cents"),
                        month_to_quarter("month_num").alias("quarter")).groupBy("prescriber_id", "product_id").agg(*aggregates)


def sales_cube(sales: DataFrame, products: DataFrame, prescribers: DataFrame) -> DataFrame:
    """TRX units, dollars and distinct prescribers for every combination of the four dimensions.

    ``grouped_by`` names the dimensions of a row, which tells a subtotal from an
    unknown (NULL) value. Each prescriber is first reduced to one row per subtotal of market and
    manufacturer, in one partition, so that distinct prescribers are counted without moving them again. Specialties
    can then be added up, as a prescriber has only one, and quarters are kept side by side until few rows are left.
    """
    packs = lookup_using(quarters_side_by_side(sales), pack_attributes(products, "market_code", "prod_mnf"), "product_id")
    rows = lookup_using(packs.repartition("prescriber_id"), prescribers.select("prescriber_id", "specialty"), "prescriber_id")
    person = (rows.withColumn("subtotal", F.explode(F.expr("sequence(0, 3)")))
              .withColumns({"market_code": F.when(F.col("subtotal") % 2 == 0, F.col("market_code")),
                            "prod_mnf": F.when(F.col("subtotal") < 2, F.col("prod_mnf"))})
              .groupBy("prescriber_id", "specialty", "subtotal", "market_code", "prod_mnf")
              .agg(*(F.sum(c).alias(c) for c in SUMMED), *(F.max(c).alias(c) for c in MOST)))

    def active(most: str) -> Column:
        return F.count(F.when(F.col(most) > 0, F.col("prescriber_id")))

    counted = (person.withColumn("most", F.greatest(*MOST)).groupBy("subtotal", "market_code", "prod_mnf", "specialty")
               .agg(*(F.sum(c).alias(c) for c in SUMMED), *(active(c).alias(c) for c in MOST), active("most").alias("most")))
    quarters = [f"struct({'null' if name is None else repr(name)} as quarter, true as by_quarter, unit_{i} as unit, cents_{i} as cents, "
                f"sold_{i} as sold, most_{i} as prescribers)" for i, name in enumerate(QUARTERS)]
    units, cents, sold = (f"aggregate(filter(array({', '.join(f'{name}_{i}' for i in range(len(QUARTERS)))}), v -> v is not null), "
                          "cast(null as bigint), (a, v) -> coalesce(a, 0L) + v)" for name in ("unit", "cents", "sold"))
    whole = f"struct(null as quarter, false as by_quarter, {units} as unit, {cents} as cents, {sold} as sold, most as prescribers)"
    listed = counted.selectExpr("subtotal", "market_code", "prod_mnf", "specialty", f"inline(array({', '.join([*quarters, whole])}))").where("sold > 0")
    both = listed.withColumn("by_specialty", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "specialty", F.when(F.col("by_specialty"), F.col("specialty")))
    kept = (F.col("subtotal") % 2 == 0, F.col("subtotal") < 2, F.col("by_specialty"), F.col("by_quarter"))
    names = F.concat_ws(",", *(F.when(used, F.lit(c)) for c, used in zip(DIMENSIONS, kept)))
    return both.groupBy(names.alias("grouped_by"), *DIMENSIONS).agg(
        F.sum("unit").alias("trx_unit"), dollars_to_double(F.sum("cents")).alias("trx_dollar"),
        F.sum("prescribers").alias("prescriber_count"))
