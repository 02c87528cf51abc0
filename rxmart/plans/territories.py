"""Sales apportioned to territories, and panels of prescribers that stand for a territory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double
from rxmart.operators.ranking import top_n_per_group
from rxmart.plans.reports import prescriber_territories, trx_sums

MEASURES = ("trx_unit", "trx_vol", "trx_dollar")


def even_part(total: Column, place: Column, parts: Column) -> Column:
    """Part number ``place`` (from 1) of a whole number divided evenly: the first parts take what is left over."""
    size = F.abs(total)
    return F.signum(total).cast("long") * (F.floor(size / parts) + (place <= size % parts).cast("long"))


def apportioned_territory_sales(sales: DataFrame, addresses: DataFrame, zip_terr: DataFrame) -> DataFrame:
    """Yearly TRX totals per territory, with the sales of shared ZIPs divided among their territories.

    Whole units and cents are divided, so all rows together add up exactly to the sales that reach a territory.
    """
    totals = ["unit", "vol", "cents"]
    per_zip = (sales.groupBy("prescriber_id").agg(*trx_sums(*totals))
               .join(addresses.select("prescriber_id", "zip_code"), "prescriber_id")
               .groupBy("zip_code").agg(*(F.sum(c).alias(c) for c in totals)))
    shared = Window.partitionBy("zip_code")
    places = zip_terr.select("zip_code", "territory_code", F.row_number().over(shared.orderBy("territory_code")).alias("place"),
                             F.count("*").over(shared).alias("parts"))
    rows = per_zip.join(places, "zip_code").groupBy("territory_code").agg(*(
        F.sum(even_part(F.col(c), F.col("place"), F.col("parts"))).alias(c) for c in totals))
    return rows.select("territory_code", F.col("unit").alias("trx_unit"), F.col("vol").alias("trx_vol"),
                       dollars_to_double("cents").alias("trx_dollar"))


def prescriber_panel(sales: DataFrame, addresses: DataFrame, zip_terr: DataFrame, size: int = 50, seed: int = 1) -> DataFrame:
    """Draw ``size`` prescribers per territory, heavier ones more likely, with the units that each stands for.

    Priority sampling: a prescriber's priority is its units divided by a random number
    in (0, 1] that follows from the seed and the ids. The highest priorities are drawn,
    and each stands for its own units or the first priority left out, whichever is more,
    which makes the sum unbiased. Tasks keep only their own highest priorities before the shuffle.
    """
    units = sales.groupBy("prescriber_id").agg(F.sum("t_rx_unit").alias("trx_unit")).where("trx_unit > 0")
    members = prescriber_territories(addresses, zip_terr).join(units, "prescriber_id")
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "territory_code", "prescriber_id"), 11) + 1) / F.lit(float(1 << 53))
    drawn = top_n_per_group(members.withColumn("priority", F.col("trx_unit") / chance), ["territory_code"],
                            [F.desc("priority"), F.asc("prescriber_id")], size + 1, "place")
    left_out = F.max(F.when(F.col("place") == size + 1, F.col("priority"))).over(Window.partitionBy("territory_code"))
    return drawn.withColumn("left_out", left_out).where(F.col("place") <= size).select(
        "territory_code", "prescriber_id", "trx_unit",
        F.greatest(F.col("trx_unit").cast("double"), F.coalesce("left_out", F.lit(0.0))).alias("est_trx_unit"))
