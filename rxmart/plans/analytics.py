"""Further sales analytics over the conformed tables: shares by brand and
manufacturer, quarterly and monthly trends, specialty mix, prescriber totals,
reach and market concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, month_to_quarter, percent_of, sum_dollars
from rxmart.operators.joins import lookup_required, lookup_using
from rxmart.operators.ranking import rank_in_large_group, top_n_per_group
from rxmart.plans.reports import (
    pack_attributes,
    prescriber_pack_totals,
    product_totals,
    trx_sums,
    with_market_totals,
)


def _known_market() -> F.Column:
    return F.col("market_code").isNotNull() & F.col("market_name").isNotNull()


def sold_pack_rows(sales: DataFrame, products: DataFrame, *attrs: str) -> DataFrame:
    """Per-pack yearly totals with market code, name and the given pack attributes."""
    cols = ["market_code", "market_name", *[a for a in attrs if a not in ("market_code", "market_name")]]
    return lookup_using(product_totals(sales), pack_attributes(products, *cols), "product_id")


def _group_share(sales: DataFrame, products: DataFrame, attr: str, prefix: str, with_vol: bool) -> DataFrame:
    """Sums per (market, attr) with the whole-market totals and shares.

    One aggregation per (market, attr) keeps the NULL-attr group too; a window
    over those few rows per market gives the market totals (which include packs
    whose ``attr`` is NULL), and only then are NULL-attr groups dropped. Sales
    are scanned and aggregated once.
    """
    packs = sold_pack_rows(sales, products, attr).where(_known_market())
    measures = [("unit", "product_trx_unit"), ("dollar", "product_trx_dollar")]
    if with_vol:
        measures.insert(1, ("vol", "product_trx_vol"))
    groups = packs.groupBy("market_code", "market_name", attr).agg(
        *[F.sum(src).alias(f"{prefix}_trx_{m}") for m, src in measures])
    market = Window.partitionBy("market_code", "market_name")

    def out(c, m):
        return dollars_to_double(c) if m == "dollar" else c

    rows = groups.select(
        "market_code", "market_name", attr,
        *[out(F.col(f"{prefix}_trx_{m}"), m).alias(f"{prefix}_trx_{m}") for m, _ in measures],
        *[out(F.sum(f"{prefix}_trx_{m}").over(market), m).alias(f"market_trx_{m}") for m, _ in measures],
    ).where(F.col(attr).isNotNull())
    return rows.select("*", *[percent_of(f"{prefix}_trx_{m}", f"market_trx_{m}").alias(f"share_{m}_pct")
                              for m, _ in measures])


def brand_market_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each brand's yearly TRX sums and percentage share of its market."""
    return _group_share(sales, products, "brand_name", "brand", with_vol=True)


def manufacturer_market_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each manufacturer's yearly TRX units and dollars and share within each market."""
    return _group_share(sales, products, "prod_mnf", "mnf", with_vol=False)


def market_share_by_quarter(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold pack's TRX units and dollars per quarter, with quarterly market totals and shares."""
    per = (sales.withColumn("quarter", month_to_quarter("month_num")).where(F.col("quarter").isNotNull())
           .groupBy("product_id", "quarter")
           .agg(F.sum("t_rx_unit").alias("product_trx_unit"), sum_dollars("t_rx_dollar").alias("dollars")))
    rows = lookup_using(per, pack_attributes(products, "market_code", "market_name", "prod_mnf"), "product_id")
    rows = with_market_totals(rows, {"market_trx_unit": "product_trx_unit", "market_dollars": "dollars"},
                              ("quarter",))
    out = rows.select(
        "product_id", "quarter", "market_code", "market_name", "prod_mnf", "product_trx_unit",
        dollars_to_double("dollars").alias("product_trx_dollar"), "market_trx_unit",
        dollars_to_double("market_dollars").alias("market_trx_dollar"))
    return out.select("*", percent_of("product_trx_unit", "market_trx_unit").alias("share_unit_pct"),
                      percent_of("product_trx_dollar", "market_trx_dollar").alias("share_dollar_pct"))


def market_share_monthly(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sold pack's TRX units and dollars per month, with the month's market totals
    and shares, to show share shifts within the year."""
    per = sales.groupBy("product_id", "month_num").agg(
        F.sum("t_rx_unit").alias("product_trx_unit"), sum_dollars("t_rx_dollar").alias("dollars"))
    rows = lookup_using(per, pack_attributes(products, "market_code", "market_name", "prod_mnf"), "product_id")
    rows = with_market_totals(rows, {"market_trx_unit": "product_trx_unit", "market_dollars": "dollars"},
                              ("month_num",))
    out = rows.select(
        "product_id", "month_num", "market_code", "market_name", "prod_mnf", "product_trx_unit",
        dollars_to_double("dollars").alias("product_trx_dollar"), "market_trx_unit",
        dollars_to_double("market_dollars").alias("market_trx_dollar"))
    return out.select("*", percent_of("product_trx_unit", "market_trx_unit").alias("share_unit_pct"),
                      percent_of("product_trx_dollar", "market_trx_dollar").alias("share_dollar_pct"))



def _two_shares(old: DataFrame, new: DataFrame, names: tuple[str, str], *attrs: str) -> DataFrame:
    """Packs of either of two market share reports: units, dollars and share of each under its own prefix."""
    sides = [report.select("product_id", *(F.col(a).alias(f"{name}_{a}") for a in attrs),
                           F.col("product_trx_unit").alias(f"{name}_trx_unit"), F.col("product_trx_dollar").alias(f"{name}_trx_dollar"),
                           F.col("market_share_pct").alias(f"{name}_share_pct")) for name, report in zip(names, (old, new))]
    return sides[0].join(sides[1], "product_id", "full")


def market_share_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each pack's TRX units, dollars and market share before and after a correction."""
    return _two_shares(old, new, ("old", "new")).select(
        "product_id", "old_trx_unit", "new_trx_unit", "old_trx_dollar", "new_trx_dollar", "old_share_pct", "new_share_pct")


def year_over_year_market_share(last: DataFrame, this: DataFrame) -> DataFrame:
    """Each pack's TRX units and market share in two yearly reports; a launched or withdrawn pack has one year only."""
    attrs = ("market_code", "market_name", "prod_mnf")
    return _two_shares(last, this, ("last", "this"), *attrs).select(
        "product_id", *(F.coalesce(f"this_{a}", f"last_{a}").alias(a) for a in attrs), "last_trx_unit", "this_trx_unit",
        percent_of(F.col("this_trx_unit") - F.col("last_trx_unit"), "last_trx_unit").alias("unit_growth_pct"),
        "last_share_pct", "this_share_pct", F.round(F.col("this_share_pct") - F.col("last_share_pct"), 2).alias("share_change_pts"))


def brand_monthly_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """TRX sums per brand, month and manufacturer (NULL manufacturer its own group)."""
    per = sales.groupBy("product_id", "month_num").agg(*trx_sums("trx_unit", "trx_vol", "trx_dollar"))
    brands = pack_attributes(products, "brand_name", "prod_mnf")
    return (lookup_required(per, brands, "product_id", "brand_name")
            .groupBy("brand_name", "month_num", "prod_mnf")
            .agg(F.sum("trx_unit").alias("trx_unit"), F.sum("trx_vol").alias("trx_vol"),
                 dollars_to_double(F.sum("trx_dollar")).alias("trx_dollar")))


def brand_qoq_growth(g_trend: DataFrame) -> DataFrame:
    """Quarter-over-quarter change of each brand's TRX units and dollars.

    The previous quarter is looked up by quarter number (a one-quarter range
    frame), so a missing quarter gives NULL rather than an older one.
    """
    qn = F.substring("quarter", 2, 1).cast("int")
    w = Window.partitionBy("brand_name", "prod_mnf").orderBy(qn).rangeBetween(-1, -1)
    prev = g_trend.select("brand_name", "prod_mnf", "quarter", "trx_unit", "trx_dollar",
                          F.max("trx_unit").over(w).alias("prev_trx_unit"),
                          F.max("trx_dollar").over(w).alias("prev_trx_dollar"))
    return prev.select(
        "brand_name", "prod_mnf", "quarter", "trx_unit", "prev_trx_unit",
        percent_of(F.col("trx_unit") - F.col("prev_trx_unit"), "prev_trx_unit").alias("unit_growth_pct"),
        "trx_dollar", "prev_trx_dollar",
        percent_of(F.col("trx_dollar") - F.col("prev_trx_dollar"), "prev_trx_dollar").alias("dollar_growth_pct"))


def specialty_share_of_product(g_specialty: DataFrame) -> DataFrame:
    """Each specialty's percentage of a pack's TRX units."""
    w = Window.partitionBy("product_id")
    rows = g_specialty.select("product_id", "specialty", "total_trx_unit",
                              F.sum("total_trx_unit").over(w).alias("product_trx_unit"))
    return rows.select("*", percent_of("total_trx_unit", "product_trx_unit").alias("share_unit_pct"))


def new_vs_refill_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """New versus refill prescriptions per brand and manufacturer, with the new share."""
    per = sales.groupBy("product_id").agg(F.sum("n_rx_unit").alias("nrx_unit"), F.sum("r_rx_unit").alias("rrx_unit"),
                                          F.sum("t_rx_unit").alias("trx_unit"))
    brands = pack_attributes(products, "brand_name", "prod_mnf")
    rows = (lookup_required(per, brands, "product_id", "brand_name").groupBy("brand_name", "prod_mnf")
            .agg(F.sum("nrx_unit").alias("nrx_unit"), F.sum("rrx_unit").alias("rrx_unit"),
                 F.sum("trx_unit").alias("trx_unit")))
    return rows.select("*", percent_of("nrx_unit", F.col("nrx_unit") + F.col("rrx_unit")).alias("new_share_pct"))


def prescriber_annual_totals(sales: DataFrame, prescribers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per prescriber with sales: profile, location, pack count and yearly totals."""
    pairs = prescriber_pack_totals(sales, ("n_rx_unit", "r_rx_unit", "t_rx_unit", "t_rx_vol", "t_rx_dollar"))
    per = pairs.groupBy("prescriber_id").agg(
        F.count("*").alias("product_count"),
        F.sum("n_rx_unit").alias("total_nrx_unit"), F.sum("r_rx_unit").alias("total_rrx_unit"),
        F.sum("t_rx_unit").alias("total_trx_unit"), F.sum("t_rx_vol").alias("total_trx_vol"),
        dollars_to_double(F.sum("t_rx_dollar")).alias("total_trx_dollar"))
    profiled = lookup_using(per, prescribers.select("prescriber_id", "first_name", "last_name", "specialty"),
                            "prescriber_id")
    return (lookup_using(profiled, addresses.select("prescriber_id", "city", "state"), "prescriber_id")
            .select("prescriber_id", "first_name", "last_name", "specialty", "city", "state", "product_count",
                    "total_nrx_unit", "total_rrx_unit", "total_trx_unit", "total_trx_vol", "total_trx_dollar"))


def product_monthly_sales(sales: DataFrame) -> DataFrame:
    """All nine measures summed per pack and month."""
    measures = [f"{k}_rx_{m}" for k in "nrt" for m in ("unit", "vol", "dollar")]
    return sales.groupBy("product_id", "month_num").agg(
        *[dollars_to_double(sum_dollars(m)).alias(m) if m.endswith("dollar") else F.sum(m).alias(m)
          for m in measures])


def prescriber_product_reach(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Exact number of prescribers per pack whose yearly TRX units are positive."""
    writers = (sales.groupBy("product_id", "prescriber_id").agg(F.sum("t_rx_unit").alias("units"))
               .where(F.col("units") > 0))
    counts = writers.groupBy("product_id").agg(F.count("*").alias("prescriber_count"))
    return (lookup_using(counts, pack_attributes(products, "market_code", "brand_name", "prod_mnf"), "product_id")
            .select("product_id", "market_code", "brand_name", "prod_mnf", "prescriber_count"))


def market_concentration(g_share: DataFrame) -> DataFrame:
    """Pack count, sum of squared unit shares (HHI) and the leading pack of each market."""
    rows = g_share.where(_known_market() & F.col("market_trx_unit").isNotNull() & (F.col("market_trx_unit") != 0))
    share = F.coalesce(F.col("product_trx_unit"), F.lit(0)).cast("double") / F.col("market_trx_unit") * 100.0
    # The leading pack: largest units (NULL units last), ties to the smaller id.
    lead = F.min(F.struct(F.col("product_trx_unit").isNull().alias("n"), (-F.col("product_trx_unit")).alias("u"),
                          F.col("product_id").alias("id"), F.col("market_share_pct").alias("pct")))
    out = rows.groupBy("market_code", "market_name").agg(
        F.count("*").alias("product_count"), F.sum(share * share).alias("hhi"), lead.alias("lead"))
    return out.select("market_code", "market_name", "product_count", "hhi",
                      F.col("lead.id").alias("top_product_id"), F.col("lead.pct").alias("top_share_pct"))


def top_physicians_by_specialty(sales: DataFrame, prescribers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` prescribers with the most yearly TRX dollars in each specialty."""
    per = sales.groupBy("prescriber_id").agg(sum_dollars("t_rx_dollar").alias("dollars"),
                                             F.sum("t_rx_unit").alias("total_trx_unit"))
    rows = lookup_required(per, prescribers.select("prescriber_id", "specialty", "first_name", "last_name"),
                           "prescriber_id", "specialty")
    ranked = top_n_per_group(rows, ["specialty"],
                             [F.col("dollars").desc_nulls_last(), F.col("prescriber_id").asc_nulls_last()],
                             n, "rank_in_specialty")
    return ranked.select("specialty", "prescriber_id", "first_name", "last_name",
                         dollars_to_double("dollars").alias("total_trx_dollar"), "total_trx_unit",
                         "rank_in_specialty")


def top_physicians_by_city_manufacturer(sales: DataFrame, prescribers: DataFrame, addresses: DataFrame,
                                        products: DataFrame, manufacturer: str, n: int = 5) -> DataFrame:
    """In each (city, state), the ``n`` prescribers with the most TRX dollars on one
    manufacturer's packs."""
    packs = products.where(F.col("prod_mnf") == F.lit(manufacturer)).select(F.col("prd_pack_id").alias("product_id"))
    per = (sales.join(packs, "product_id")
           .groupBy("prescriber_id").agg(sum_dollars("t_rx_dollar").alias("dollars"),
                                         F.sum("t_rx_unit").alias("total_trx_unit"),
                                         F.sum("t_rx_vol").alias("total_trx_vol")))
    located = lookup_required(per, addresses.select("prescriber_id", "city", "state"), "prescriber_id", "city")
    rows = lookup_using(located, prescribers.select("prescriber_id", "first_name", "last_name", "specialty"),
                        "prescriber_id")
    ranked = top_n_per_group(rows, ["city", "state"],
                             [F.col("dollars").desc_nulls_last(), F.col("prescriber_id").asc_nulls_last()],
                             n, "rank_in_city")
    return ranked.select("city", "state", "prescriber_id", "first_name", "last_name", "specialty",
                         dollars_to_double("dollars").alias("total_trx_dollar"), "total_trx_unit",
                         "total_trx_vol", "rank_in_city")


def city_sales_summary(sales: DataFrame, addresses: DataFrame) -> DataFrame:
    """Yearly TRX units and dollars and prescribers with sales, per (city, state)."""
    per = sales.groupBy("prescriber_id").agg(F.sum("t_rx_unit").alias("units"), sum_dollars("t_rx_dollar").alias("dollars"))
    located = lookup_required(per, addresses.select("prescriber_id", "city", "state"), "prescriber_id", "city")
    return (located.groupBy("city", "state")
            .agg(F.count("*").alias("prescriber_count"), F.sum("units").alias("total_trx_unit"),
                 dollars_to_double(F.sum("dollars")).alias("total_trx_dollar")))


def approx_prescriber_reach(sales: DataFrame, products: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct prescribers per (brand, manufacturer) with positive TRX units.

    Each pack gets one mergeable sketch, combined map-side; only the sketches are
    joined to the brands, so a pack with many sales is one row there. With
    ``2^log_size`` registers the relative standard error is about ``0.83 / 2^(log_size / 2)``.
    """
    brands = pack_attributes(products, "brand_name", "prod_mnf")
    per_pack = sales.where(F.col("t_rx_unit") > 0).groupBy("product_id").agg(
        F.hll_sketch_agg("prescriber_id", log_size).alias("reach"))
    rows = lookup_required(per_pack, brands, "product_id", "brand_name")
    return rows.groupBy("brand_name", "prod_mnf").agg(
        F.hll_sketch_estimate(F.hll_union_agg("reach")).cast("double").alias("reach_estimate"))


def _market_units(sales: DataFrame, products: DataFrame, *attrs: str) -> DataFrame:
    """Positive yearly TRX units per market, prescriber and the given pack attributes (none of them NULL)."""
    keys = ["market_code", "market_name", *attrs]
    packs = pack_attributes(products.dropna(subset=keys), *keys)
    return (prescriber_pack_totals(sales, ("t_rx_unit",)).join(packs, "product_id")
            .groupBy(*keys, "prescriber_id").agg(F.sum("t_rx_unit").alias("trx_unit")).where("trx_unit > 0"))


def brand_coprescribing(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For every two brands of a market, how many prescribers write both, and each of them.

    Prescribers with the same set of brands are counted together before the set
    is paired, so the pairs grow with the brands, not with the prescribers.
    """
    market = ["market_code", "market_name"]
    sets = (_market_units(sales, products, "brand_name").groupBy(*market, "prescriber_id")
            .agg(F.array_sort(F.collect_set("brand_name")).alias("brands"))
            .groupBy(*market, "brands").agg(F.count("*").alias("n")))
    # Each brand is paired with itself too: that is the number of its prescribers.
    pairs = F.expr("""flatten(transform(brands, (a, i) ->
        transform(slice(brands, i + 1, size(brands)), b -> struct(a as brand_a, b as brand_b))))""")
    counts = (sets.select(*market, "n", F.explode(pairs).alias("pair")).select(*market, "n", "pair.*")
              .groupBy(*market, "brand_a", "brand_b").agg(F.sum("n").alias("both_count")))
    own = F.max(F.when(F.col("brand_a") == F.col("brand_b"), F.col("both_count")))
    return counts.select("*", own.over(Window.partitionBy(*market, "brand_a")).alias("a_count"),
                         own.over(Window.partitionBy(*market, "brand_b")).alias("b_count")).where("brand_a <> brand_b")


def prescriber_deciles(sales: DataFrame, products: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Rank every market's prescribers by yearly TRX units and give them volume deciles (10: the heaviest).

    Prescribers are ranked in ranges of a market, and running totals are built over its
    distinct volumes, so no task orders a whole market or all prescribers of a common volume.
    """
    market = ["market_code", "market_name"]
    ranked = rank_in_large_group(_market_units(sales, products), market, [F.desc("trx_unit"), F.col("prescriber_id")], "rank")
    volumes = ranked.groupBy(*market, "trx_unit").agg(F.count("*").alias("n"))
    heavier = Window.partitionBy(*market).orderBy(F.desc("trx_unit")).rowsBetween(Window.unboundedPreceding, -1)
    volumes = volumes.select(
        *market, "trx_unit", F.coalesce(F.sum("n").over(heavier), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.col("n") * F.col("trx_unit")).over(heavier), F.lit(0)).alias("ahead"),
        F.sum(F.col("n") * F.col("trx_unit")).over(Window.partitionBy(*market)).alias("total"))
    ranked = ranked.join(volumes, [*market, "trx_unit"])
    return lookup_using(ranked, prescribers.select("prescriber_id", "specialty"), "prescriber_id").select(
        *market, "prescriber_id", "specialty", "trx_unit", F.col("rank").cast("int").alias("rank_in_market"),
        F.expr("cast(10 - (10 * (ahead + (rank - before - 1) * trx_unit)) div total as int)").alias("decile"))


def sales_yearly_pairs(sales: DataFrame) -> DataFrame:
    """Yearly NRX, RRX and TRX totals per prescriber and pack."""
    measures = [f"{kind}_rx_{metric}" for kind in "nrt" for metric in ("unit", "vol", "dollar")]
    totals = prescriber_pack_totals(sales, tuple(measures))
    return totals.select("prescriber_id", "product_id", *(
        dollars_to_double(m).alias(m) if m.endswith("_dollar") else m for m in measures))


def approx_prescriber_dollar_quantiles(sales: DataFrame, prescribers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of yearly TRX dollars per specialty.

    Percentiles use mergeable sketches (``percentile_approx``); the rank error
    is at most group size / ``accuracy``.
    """
    per = sales.groupBy("prescriber_id").agg(sum_dollars("t_rx_dollar").alias("dollars")).where(
        F.col("dollars").isNotNull())
    rows = lookup_required(per, prescribers.select("prescriber_id", "specialty"), "prescriber_id", "specialty")
    q = F.percentile_approx(dollars_to_double("dollars"), [0.5, 0.9], accuracy)
    return rows.groupBy("specialty").agg(F.count("*").alias("prescriber_count"), q.alias("q")).select(
        "specialty", "prescriber_count", F.col("q")[0].alias("p50_trx_dollar"), F.col("q")[1].alias("p90_trx_dollar"))


__all__ = [
    "approx_prescriber_dollar_quantiles", "approx_prescriber_reach", "brand_coprescribing", "brand_market_share", "brand_monthly_trend",
    "brand_qoq_growth", "city_sales_summary", "manufacturer_market_share",
    "market_concentration", "market_share_by_quarter", "market_share_changes", "new_vs_refill_mix", "prescriber_annual_totals",
    "prescriber_deciles", "prescriber_product_reach", "product_monthly_sales", "sales_yearly_pairs", "specialty_share_of_product",
    "top_physicians_by_city_manufacturer", "top_physicians_by_specialty", "year_over_year_market_share",
]
