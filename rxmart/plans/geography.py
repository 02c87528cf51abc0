"""Sales through the territory hierarchy, and checks of the hierarchy itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, sum_dollars
from rxmart.operators.hierarchy import ancestor_paths
from rxmart.operators.ranking import top_n_per_group
from rxmart.plans.reports import district_attr_sales, prescriber_territories

LEVELS = ("TERR", "DIST", "REGN", "NATION")


def district_brand_sales(sales, products, addresses, zip_terr, geo_resolved) -> DataFrame:
    """TRX sums for every (district, brand) reached; NULL brand its own group."""
    return district_attr_sales(sales, products, addresses, zip_terr, geo_resolved, "brand_name")


def manufacturer_top_districts(district_all: DataFrame, n: int = 10) -> DataFrame:
    """For every manufacturer, its own ``n`` districts with the most TRX units."""
    ranked = top_n_per_group(
        district_all.where(F.col("prod_mnf").isNotNull()), ["prod_mnf"],
        [F.col("total_trx_unit").desc_nulls_last(), F.col("district_code").asc_nulls_last(),
         F.col("district_name").asc_nulls_last()], n, "rank_in_mnf")
    return ranked.select("prod_mnf", "rank_in_mnf", "district_code", "district_name", "total_trx_unit",
                         "total_trx_vol", "total_trx_dollar")


def _prescriber_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("prescriber_id").agg(F.sum("t_rx_unit").alias("units"), F.sum("t_rx_vol").alias("vol"),
                                              sum_dollars("t_rx_dollar").alias("dollars"))


def territory_sales(sales: DataFrame, addresses: DataFrame, zip_terr: DataFrame) -> DataFrame:
    """TRX sums and prescribers credited per territory reached through prescriber ZIPs.

    A ZIP with several territories credits each in full. A prescriber has one
    address and the bridge holds distinct (ZIP, territory) pairs, so each
    (territory, prescriber) pair occurs once and counting rows counts prescribers.
    """
    rows = _prescriber_totals(sales).join(prescriber_territories(addresses, zip_terr), "prescriber_id")
    return rows.groupBy("territory_code").agg(
        F.count("*").alias("prescriber_count"), F.sum("units").alias("total_trx_unit"),
        F.sum("vol").alias("total_trx_vol"), dollars_to_double(F.sum("dollars")).alias("total_trx_dollar"))


def geo_rollup_sales(sales: DataFrame, addresses: DataFrame, zip_terr: DataFrame,
                     geo_resolved: DataFrame) -> DataFrame:
    """TRX totals rolled up per territory, district, region and nation.

    Sales are summed per territory code first; each resolved territory row then
    credits its four level codes, so fan-out from shared ZIPs and repeated nodes
    counts as in the district report.
    """
    per_terr = (_prescriber_totals(sales).join(prescriber_territories(addresses, zip_terr), "prescriber_id")
                .groupBy("territory_code").agg(F.sum("units").alias("units"), F.sum("vol").alias("vol"),
                                                F.sum("dollars").alias("dollars")))
    routed = per_terr.join(geo_resolved, "territory_code")
    levels = F.explode(F.array(
        *[F.struct(F.lit(level).alias("geo_level"), F.col(f"{prefix}_code").alias("geo_code"),
                   F.col(f"{prefix}_name").alias("geo_name"))
          for level, prefix in zip(LEVELS, ("territory", "district", "region", "nation"))]))
    credited = routed.select(levels.alias("lv"), "units", "vol", "dollars").select("lv.*", "units", "vol", "dollars")
    return (credited.where(F.col("geo_code").isNotNull()).groupBy("geo_level", "geo_code")
            .agg(F.min("geo_name").alias("geo_name"), F.sum("units").alias("total_trx_unit"),
                 F.sum("vol").alias("total_trx_vol"), dollars_to_double(F.sum("dollars")).alias("total_trx_dollar")))


def geo_hierarchy_orphans(geo_resolved: DataFrame, geo: DataFrame) -> DataFrame:
    """Resolved territories whose chain to a nation breaks, with the level where it breaks."""
    def codes(level: str, name: str) -> DataFrame:
        return geo.where(F.col("geo_level") == level).select(F.col("geo_code").alias(name)).distinct() \
            .withColumn(f"has_{name}", F.lit(True))

    rows = (geo_resolved
            .join(codes("DIST", "district_code"), "district_code", "left")
            .join(codes("REGN", "region_code"), "region_code", "left")
            .join(codes("NATION", "nation_code"), "nation_code", "left"))
    broken = (F.when(F.col("has_district_code").isNull(), F.lit("DIST"))
              .when(F.col("has_region_code").isNull(), F.lit("REGN"))
              .when(F.col("has_nation_code").isNull(), F.lit("NATION")))
    return (rows.select("territory_code", "territory_name", "district_code", "region_code", "nation_code",
                        broken.alias("broken_at")).where(F.col("broken_at").isNotNull()))


def zip_multi_territory(zip_terr: DataFrame) -> DataFrame:
    """ZIPs mapped to two or more territories, with the sorted territory codes."""
    return (zip_terr.groupBy("zip_code")
            .agg(F.count("*").alias("territory_count"), F.array_sort(F.collect_list("territory_code")).alias("territories"))
            .where(F.col("territory_count") >= 2))


def geo_ancestor_paths(geo: DataFrame) -> DataFrame:
    """For every geography node, its path up the parent codes, whatever the depth.

    A node is a distinct code; its parent is the smallest non-NULL parent code
    among its rows and its level the smallest level.
    """
    nodes = geo.groupBy("geo_code").agg(F.min("parent_geo_code").alias("parent"), F.min("geo_level").alias("geo_level"))
    paths = ancestor_paths(nodes.select(F.col("geo_code").alias("code"), "parent"))
    return (paths.join(nodes.select(F.col("geo_code").alias("code"), "geo_level"), "code")
            .select(F.col("code").alias("geo_code"), "geo_level", "path", F.col("depth").cast("int").alias("depth"),
                    "root_code", "broken"))


def unmapped_address_zips(sales: DataFrame, addresses: DataFrame, zip_terr: DataFrame) -> DataFrame:
    """Address ZIPs that map to no territory, with the prescribers and yearly TRX
    sales that therefore reach no territory or district report."""
    lost = (addresses.select("prescriber_id", "zip_code")
            .join(zip_terr.select("zip_code").distinct(), "zip_code", "left_anti"))
    per = _prescriber_totals(sales)
    return (lost.join(per, "prescriber_id", "left").groupBy("zip_code")
            .agg(F.count("*").alias("prescriber_count"), F.sum("units").alias("total_trx_unit"),
                 dollars_to_double(F.sum("dollars")).alias("total_trx_dollar")))


def territories_without_sales(sales: DataFrame, addresses: DataFrame, zip_terr: DataFrame,
                              geo_resolved: DataFrame) -> DataFrame:
    """Distinct territories of the resolved geography that no routed sales reach,
    with their district. Months without TRX units are no sales."""
    reached = (sales.where("t_rx_unit is not null").select("prescriber_id").distinct()
               .join(prescriber_territories(addresses, zip_terr), "prescriber_id")
               .select("territory_code").distinct())
    return (geo_resolved.select("territory_code", "territory_name", "district_code").distinct()
            .join(reached, "territory_code", "left_anti"))
