"""The five sales reports ("gold" tables) and their manufacturer slices.

Sales are summed at the grain of the next join before joining (per pack, per
prescriber, per prescriber and pack), so joins see one row per key rather than
twelve monthly rows, and the hot packs and prescribers are combined map-side.
Money stays exact whole cents through every partial sum and becomes a double
only in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, month_to_quarter, percent_of, sum_dollars
from rxmart.operators.joins import lookup_on, lookup_required, lookup_using
from rxmart.operators.ranking import top_k, top_n_per_group

TRX = ("t_rx_unit", "t_rx_vol", "t_rx_dollar")


def trx_sums(unit: str, vol: str | None, dollar: str) -> list:
    """Sums of the TRX units, volume and dollars of long sales rows (dollars as
    exact cents). Re-aggregate their results with plain sums (:func:`resum`)."""
    aggs = [F.sum("t_rx_unit").alias(unit)]
    if vol:
        aggs.append(F.sum("t_rx_vol").alias(vol))
    aggs.append(sum_dollars("t_rx_dollar").alias(dollar))
    return aggs


def resum(unit: str, vol: str | None, dollar: str) -> list:
    """Re-aggregate partial sums produced by :func:`trx_sums` (same names)."""
    aggs = [F.sum(unit).alias(unit)]
    if vol:
        aggs.append(F.sum(vol).alias(vol))
    aggs.append(F.sum(dollar).alias(dollar))
    return aggs


def pack_attributes(products: DataFrame, *cols: str) -> DataFrame:
    """Product attributes keyed by ``product_id`` for joining to sales."""
    return products.select(F.col("prd_pack_id").alias("product_id"), *cols)


# ---------------------------------------------------------------- market share

def product_totals(sales: DataFrame) -> DataFrame:
    """Yearly TRX sums per pack (dollars exact)."""
    return sales.groupBy("product_id").agg(
        *trx_sums("product_trx_unit", "product_trx_vol", "product_trx_dollar"))


def with_market_totals(rows: DataFrame, measures: dict[str, str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Add totals per (market_code, market_name[, keys]) to per-pack rows; NULL where
    the code or name is NULL.

    A window over the per-pack rows keeps this a single branch over the sales, so
    the sales are scanned and unpivoted once. Its largest partition is the packs
    of one market: bounded by the product dimension, never by the sales volume.
    """
    market = Window.partitionBy("market_code", "market_name", *keys)
    known = F.col("market_code").isNotNull() & F.col("market_name").isNotNull()
    return rows.select("*", *[F.when(known, F.sum(src).over(market)).alias(out) for out, src in measures.items()])


def market_share_from_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Attach pack attributes and market totals to per-pack totals and compute shares.

    Market totals sum every pack with the same market code and name; a pack
    whose code or name is NULL gets NULL totals and shares.
    """
    attrs = products.select("prd_pack_id", "market_code", "market_name", "product_name", "prod_mnf")
    rows = lookup_on(totals, attrs, "product_id", "prd_pack_id")
    rows = with_market_totals(rows, {"market_trx_unit": "product_trx_unit", "market_trx_vol": "product_trx_vol",
                                     "market_trx_dollar": "product_trx_dollar"})
    out = rows.select(
        "market_code", "market_name", "product_id", "product_name", "prod_mnf",
        "product_trx_unit", "product_trx_vol",
        dollars_to_double("product_trx_dollar").alias("product_trx_dollar"),
        "market_trx_unit", "market_trx_vol",
        dollars_to_double("market_trx_dollar").alias("market_trx_dollar"),
    )
    return out.select(
        "*",
        percent_of("product_trx_unit", "market_trx_unit").alias("market_share_pct"),
        percent_of("product_trx_vol", "market_trx_vol").alias("market_share_vol"),
        percent_of("product_trx_dollar", "market_trx_dollar").alias("market_share_dollar"),
    )


def g_market_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold pack's yearly TRX units, volume and dollars, its market's totals
    and its percentage shares. Unknown packs keep NULL attributes and shares."""
    return market_share_from_totals(product_totals(sales), products)


# ---------------------------------------------------------------- brand trend

def g_brand_sales_trend_qtr(sales: DataFrame, products: DataFrame) -> DataFrame:
    """TRX sums per brand, calendar quarter and manufacturer (NULL manufacturer its own group).

    Sales are first summed per pack and quarter, so the brand join sees four
    rows per pack.
    """
    per_pack = (sales.withColumn("quarter", month_to_quarter("month_num"))
                .where(F.col("quarter").isNotNull())
                .groupBy("product_id", "quarter").agg(*trx_sums("trx_unit", "trx_vol", "trx_dollar")))
    brands = pack_attributes(products, "brand_name", "prod_mnf")
    return (lookup_required(per_pack, brands, "product_id", "brand_name")
            .groupBy("brand_name", "quarter", "prod_mnf").agg(*resum("trx_unit", "trx_vol", "trx_dollar"))
            .withColumn("trx_dollar", dollars_to_double("trx_dollar")))


# ---------------------------------------------------------------- specialty

def prescriber_pack_totals(sales: DataFrame, measures: tuple[str, ...] = TRX) -> DataFrame:
    """Yearly sums per (prescriber, pack): the grain most reports join at."""
    aggs = []
    for m in measures:
        aggs.append(sum_dollars(m).alias(m) if m.endswith("_dollar") else F.sum(m).alias(m))
    return sales.groupBy("prescriber_id", "product_id").agg(*aggs)


def g_product_sales_by_specialty(sales: DataFrame, prescribers: DataFrame, products: DataFrame) -> DataFrame:
    """TRX sums per pack and prescriber specialty with the pack's market, brand and manufacturer.

    Only prescribers with a specialty and packs with a name count. Sales are
    summed per (pack, specialty) before the product attributes are attached.
    """
    specialty = prescribers.select("prescriber_id", "specialty")
    return specialty_sales(lookup_required(prescriber_pack_totals(sales), specialty, "prescriber_id", "specialty"), products)


def specialty_sales(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """The specialty report from totals (dollars exact) that have a ``product_id`` and a ``specialty``."""
    per_spec = (pairs.groupBy("product_id", "specialty")
                .agg(F.sum("t_rx_unit").alias("total_trx_unit"), F.sum("t_rx_vol").alias("total_trx_vol"),
                     F.sum("t_rx_dollar").alias("total_trx_dollar")))
    named = pack_attributes(products, "market_code", "market_name", "brand_name", "prod_mnf", "product_name")
    return (lookup_required(per_spec, named, "product_id", "product_name")
            .select("market_code", "market_name", "brand_name", "prod_mnf", "product_id", "product_name",
                    "specialty", "total_trx_unit", "total_trx_vol",
                    dollars_to_double("total_trx_dollar").alias("total_trx_dollar")))


# ---------------------------------------------------------------- districts

def prescriber_territories(addresses: DataFrame, zip_terr: DataFrame) -> DataFrame:
    """(prescriber_id, territory_code) for every territory of the prescriber's ZIP."""
    return addresses.select("prescriber_id", "zip_code").join(zip_terr, "zip_code").select(
        "prescriber_id", "territory_code")


def prescriber_districts(addresses: DataFrame, zip_terr: DataFrame, geo_resolved: DataFrame) -> DataFrame:
    """Route each prescriber to every district reached through its ZIP's territories.

    One row per (prescriber, ZIP territory, matching territory row), so a ZIP
    with two territories credits both and a repeated territory row counts twice.
    Rows without a district code are dropped. Built from dimensions only, before
    the sales are joined once.
    """
    terr = geo_resolved.where(F.col("district_code").isNotNull()).select(
        "territory_code", "district_code", "district_name")
    return prescriber_territories(addresses, zip_terr).join(terr, "territory_code").select(
        "prescriber_id", "district_code", "district_name")


def district_attr_sales(sales: DataFrame, products: DataFrame, addresses: DataFrame, zip_terr: DataFrame,
                        geo_resolved: DataFrame, attr: str) -> DataFrame:
    """TRX sums per (district_code, district_name, pack attribute), fan-out counted.

    Yearly sums per (prescriber, pack) get the pack attribute (NULL for unknown
    packs) and meet the prescriber-to-district routes once; a hot pack or
    prescriber is reduced to one row per pair before any join.
    """
    per_pair = lookup_using(prescriber_pack_totals(sales), pack_attributes(products, attr), "product_id")
    return district_sums(per_pair.join(prescriber_districts(addresses, zip_terr, geo_resolved), "prescriber_id"), attr)


def district_sums(routed: DataFrame, attr: str) -> DataFrame:
    """TRX sums per district and pack attribute of totals (dollars exact) that have both."""
    return (routed.groupBy("district_code", "district_name", attr)
            .agg(F.sum("t_rx_unit").alias("total_trx_unit"), F.sum("t_rx_vol").alias("total_trx_vol"),
                 dollars_to_double(F.sum("t_rx_dollar")).alias("total_trx_dollar")))


def district_sales_all(sales: DataFrame, products: DataFrame, addresses: DataFrame, zip_terr: DataFrame,
                       geo_resolved: DataFrame) -> DataFrame:
    """TRX sums for every (district, manufacturer) pair reached."""
    return district_attr_sales(sales, products, addresses, zip_terr, geo_resolved, "prod_mnf")


def district_order() -> list:
    """Most units first; ties to the smaller district code, manufacturer, name (NULLs last)."""
    return [F.col("total_trx_unit").desc_nulls_last(), F.col("district_code").asc_nulls_last(),
            F.col("prod_mnf").asc_nulls_last(), F.col("district_name").asc_nulls_last()]


def g_top_10_districts_by_sales(sales: DataFrame, products: DataFrame, addresses: DataFrame,
                                zip_terr: DataFrame, geo_resolved: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (district, manufacturer) pairs with the most TRX units."""
    return top_k(district_sales_all(sales, products, addresses, zip_terr, geo_resolved), district_order(), k)


# ---------------------------------------------------------------- physicians

def g_top5_physicians_by_city(sales: DataFrame, prescribers: DataFrame, addresses: DataFrame,
                              n: int = 5) -> DataFrame:
    """In each (city, state) the ``n`` prescribers with the most TRX dollars.

    Ranked by dollars descending (NULL last), ties to the smaller id; profile
    columns are NULL for prescribers without a profile.
    """
    per = sales.groupBy("prescriber_id").agg(sum_dollars("t_rx_dollar").alias("dollars"),
                                             F.sum("t_rx_unit").alias("total_trx_unit"))
    located = lookup_required(per, addresses.select("prescriber_id", "city", "state"), "prescriber_id", "city")
    profile = prescribers.select("prescriber_id", "first_name", "last_name", "preferred_name", "specialty")
    rows = lookup_using(located, profile, "prescriber_id")
    ranked = top_n_per_group(rows, ["city", "state"],
                             [F.col("dollars").desc_nulls_last(), F.col("prescriber_id").asc_nulls_last()],
                             n, "rank_in_city")
    return ranked.select("city", "state", "prescriber_id", "first_name", "last_name", "preferred_name",
                         "specialty", dollars_to_double("dollars").alias("total_trx_dollar"),
                         "total_trx_unit", "rank_in_city")


# ---------------------------------------------------------------- manufacturer slices

def _slice(df: DataFrame, manufacturer: str | None) -> DataFrame:
    return df if manufacturer is None else df.where(F.col("prod_mnf") == F.lit(manufacturer))


def report_market_share(g_share: DataFrame, manufacturer: str | None = None) -> DataFrame:
    """Market share rows of one manufacturer; shares still against whole markets."""
    return _slice(g_share, manufacturer)


def report_brand_trend(g_trend: DataFrame, manufacturer: str | None = None) -> DataFrame:
    """Quarterly brand trend, optionally for one manufacturer, by brand and quarter."""
    return _slice(g_trend, manufacturer).orderBy(F.col("brand_name").asc_nulls_first(),
                                                 F.col("quarter").asc_nulls_first())


def report_specialty_sales(g_specialty: DataFrame, manufacturer: str | None = None) -> DataFrame:
    """Pack sales by specialty, optionally for one manufacturer, largest units first."""
    return _slice(g_specialty, manufacturer).orderBy(F.col("total_trx_unit").desc_nulls_last())


def report_top_districts(g_top_districts: DataFrame, manufacturer: str | None = None) -> DataFrame:
    """Rows of the stored top-ten district list that belong to the manufacturer
    (filtered after the cut, so 0 to 10 rows)."""
    return _slice(g_top_districts, manufacturer)


def report_top_physicians(g_top5: DataFrame) -> DataFrame:
    """All top prescribers per city, by city, state (NULL first) and rank."""
    return g_top5.orderBy(F.col("city").asc_nulls_first(), F.col("state").asc_nulls_first(),
                          F.col("rank_in_city").asc())
