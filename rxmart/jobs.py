"""Job entry points: one function per job, each taking (spark, data_dir).

``data_dir`` is the folder holding the seven raw extracts as
``<extract>.parquet``. Jobs that store tables write them into the namespace
given by ``namespace`` under the session's warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.plans import analytics, cube, geography, patterns, quality, refresh, reports, territories
from rxmart.plans.layers import Conformed
from rxmart.sources.extracts import BRONZE_TABLES, load_bronze_input
from rxmart.sources.tables import TableStore

# Manufacturer whose portfolio the standard report slices show.
DEFAULT_MANUFACTURER = "ORVANEX_PHARMA"
DEFAULT_NAMESPACE = "rxmart"


def _c(spark: SparkSession, data_dir: str) -> Conformed:
    return Conformed.from_extracts(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {extract: load_bronze_input(spark, data_dir, extract) for extract in BRONZE_TABLES}


# ---------------------------------------------------------------- bronze

def _store_bronze(spark: SparkSession, data_dir: str, extract: str, namespace: str) -> DataFrame:
    name = BRONZE_TABLES[extract]
    return TableStore(spark, namespace).write(load_bronze_input(spark, data_dir, extract), name,
                                              refresh.BRONZE_COMMENTS[name],
                                              refresh.FIRST_PART if name == "bs_sales" else None)


def bs_geo_hierarchy(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the raw geography extract as bronze table ``bs_geo_hierarchy``."""
    return _store_bronze(spark, data_dir, "geo_hierarchy", namespace)


def bs_market_definition(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the raw market extract as bronze table ``bs_market_definition``."""
    return _store_bronze(spark, data_dir, "market_definition", namespace)


def bs_prescriber_address(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the raw address extract as bronze table ``bs_prescriber_address``."""
    return _store_bronze(spark, data_dir, "prescriber_address", namespace)


def bs_prescriber(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the raw prescriber extract as bronze table ``bs_prescriber``."""
    return _store_bronze(spark, data_dir, "prescriber", namespace)


def bs_product_master(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the raw product extract as bronze table ``bs_product_master``."""
    return _store_bronze(spark, data_dir, "product_master", namespace)


def bs_sales(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the raw wide sales extract as bronze table ``bs_sales``."""
    return _store_bronze(spark, data_dir, "rx_sales", namespace)


def bs_zip_to_terr(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the raw ZIP bridge extract as bronze table ``bs_zip_to_terr``."""
    return _store_bronze(spark, data_dir, "zip_to_terr", namespace)


# ---------------------------------------------------------------- conformed

def sl_geo_hierarchy(spark, data_dir):
    """Cleaned geography nodes: valid codes and levels, normalised codes and names, root marker as NULL."""
    return _c(spark, data_dir).geo


def sl_geo_hierarchy_resolved(spark, data_dir):
    """One row per territory with its district, region and nation codes and names."""
    return _c(spark, data_dir).geo_resolved


def sl_market_definition(spark, data_dir):
    """Cleaned markets, one row per market code."""
    return _c(spark, data_dir).markets


def sl_prescriber(spark, data_dir):
    """Cleaned prescriber profiles, one per prescriber id."""
    return _c(spark, data_dir).prescribers


def sl_prescriber_address(spark, data_dir):
    """Cleaned practice addresses with five-character ZIPs, one per prescriber id."""
    return _c(spark, data_dir).addresses


def sl_zip_to_terr(spark, data_dir):
    """Distinct (five-character ZIP, territory) pairs."""
    return _c(spark, data_dir).zip_terr


def sl_product_master(spark, data_dir):
    """Cleaned product packs, one per pack id, with the market name where known."""
    return _c(spark, data_dir).products


def sl_sales(spark, data_dir):
    """Wide yearly sales as one row per prescriber, pack and month with nine typed measures."""
    return _c(spark, data_dir).sales


# ---------------------------------------------------------------- reports

def g_market_share(spark, data_dir):
    """Each sold pack's yearly TRX sums, its market's totals and its percentage shares."""
    c = _c(spark, data_dir)
    return reports.g_market_share(c.sales, c.products)


def g_brand_sales_trend_qtr(spark, data_dir):
    """TRX sums per brand, calendar quarter and manufacturer."""
    c = _c(spark, data_dir)
    return reports.g_brand_sales_trend_qtr(c.sales, c.products)


def g_product_sales_by_specialty(spark, data_dir):
    """TRX sums per pack and prescriber specialty with the pack's market, brand and manufacturer."""
    c = _c(spark, data_dir)
    return reports.g_product_sales_by_specialty(c.sales, c.prescribers, c.products)


def g_top_10_districts_by_sales(spark, data_dir):
    """The ten district and manufacturer pairs with the most TRX units."""
    c = _c(spark, data_dir)
    return reports.g_top_10_districts_by_sales(c.sales, c.products, c.addresses, c.zip_terr, c.geo_resolved)


def g_top5_physicians_by_city(spark, data_dir):
    """In each city and state, the five prescribers with the most TRX dollars."""
    c = _c(spark, data_dir)
    return reports.g_top5_physicians_by_city(c.sales, c.prescribers, c.addresses)


def report_market_share(spark, data_dir, manufacturer=DEFAULT_MANUFACTURER):
    """One manufacturer's market share rows; shares stay measured against whole markets."""
    return reports.report_market_share(g_market_share(spark, data_dir), manufacturer)


def report_brand_trend(spark, data_dir, manufacturer=DEFAULT_MANUFACTURER):
    """One manufacturer's quarterly brand trend, by brand and quarter."""
    return reports.report_brand_trend(g_brand_sales_trend_qtr(spark, data_dir), manufacturer)


def report_specialty_sales(spark, data_dir, manufacturer=DEFAULT_MANUFACTURER):
    """One manufacturer's pack sales by specialty, largest units first."""
    return reports.report_specialty_sales(g_product_sales_by_specialty(spark, data_dir), manufacturer)


def report_top_districts(spark, data_dir, manufacturer=DEFAULT_MANUFACTURER):
    """Rows of the top-ten district list that belong to one manufacturer."""
    return reports.report_top_districts(g_top_10_districts_by_sales(spark, data_dir), manufacturer)


def report_top_physicians(spark, data_dir):
    """All top prescribers per city, by city, state and rank."""
    return reports.report_top_physicians(g_top5_physicians_by_city(spark, data_dir))


# ---------------------------------------------------------------- inspection

def inspect_product_count(spark, data_dir):
    """Rows of the raw product master as loaded."""
    return load_bronze_input(spark, data_dir, "product_master").agg(F.count("*").alias("row_count"))


def inspect_product_schema(spark, data_dir):
    """Column names and SQL types of the raw product master, in table order."""
    return spark.sql("DESCRIBE QUERY SELECT * FROM {raw}", raw=load_bronze_input(spark, data_dir, "product_master"))


def inspect_geo_nodes(spark, data_dir, k=10):
    """First ``k`` cleaned geography nodes by level, then code, name and parent (NULLs last)."""
    return _c(spark, data_dir).geo.orderBy(*[F.col(c).asc_nulls_last() for c in
                                             ("geo_level", "geo_code", "geo_name", "parent_geo_code")]).limit(k)


def inspect_territories(spark, data_dir, k=20):
    """First ``k`` resolved territories by territory code, then the other columns (NULLs last)."""
    df = _c(spark, data_dir).geo_resolved
    order = ["territory_code"] + [c for c in df.columns if c != "territory_code"]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(k)


def inspect_markets(spark, data_dir):
    """Every cleaned market definition."""
    return _c(spark, data_dir).markets


# ---------------------------------------------------------------- analytics

def brand_market_share(spark, data_dir):
    """Each brand's yearly TRX sums and percentage share of its market."""
    c = _c(spark, data_dir)
    return analytics.brand_market_share(c.sales, c.products)


def manufacturer_market_share(spark, data_dir):
    """Each manufacturer's yearly TRX units and dollars and share within each market."""
    c = _c(spark, data_dir)
    return analytics.manufacturer_market_share(c.sales, c.products)


def market_share_by_quarter(spark, data_dir):
    """Each sold pack's quarterly TRX units and dollars with quarterly market totals and shares."""
    c = _c(spark, data_dir)
    return analytics.market_share_by_quarter(c.sales, c.products)


def market_share_monthly(spark, data_dir):
    """Each sold pack's monthly TRX units and dollars with monthly market totals and shares."""
    c = _c(spark, data_dir)
    return analytics.market_share_monthly(c.sales, c.products)


def brand_monthly_trend(spark, data_dir):
    """TRX sums per brand, month and manufacturer."""
    c = _c(spark, data_dir)
    return analytics.brand_monthly_trend(c.sales, c.products)


def brand_qoq_growth(spark, data_dir):
    """Quarter-over-quarter change of each brand's TRX units and dollars."""
    return analytics.brand_qoq_growth(g_brand_sales_trend_qtr(spark, data_dir))


def district_sales_all(spark, data_dir):
    """TRX sums for every district and manufacturer pair reached through prescriber ZIPs."""
    c = _c(spark, data_dir)
    return reports.district_sales_all(c.sales, c.products, c.addresses, c.zip_terr, c.geo_resolved)


def manufacturer_top_districts(spark, data_dir):
    """For every manufacturer, its own ten districts with the most TRX units."""
    return geography.manufacturer_top_districts(district_sales_all(spark, data_dir))


def district_brand_sales(spark, data_dir):
    """TRX sums for every district and brand."""
    c = _c(spark, data_dir)
    return geography.district_brand_sales(c.sales, c.products, c.addresses, c.zip_terr, c.geo_resolved)


def territory_sales(spark, data_dir):
    """TRX sums and prescribers credited per territory reached through prescriber ZIPs."""
    c = _c(spark, data_dir)
    return geography.territory_sales(c.sales, c.addresses, c.zip_terr)


def geo_rollup_sales(spark, data_dir):
    """TRX totals rolled up per territory, district, region and nation."""
    c = _c(spark, data_dir)
    return geography.geo_rollup_sales(c.sales, c.addresses, c.zip_terr, c.geo_resolved)


def city_sales_summary(spark, data_dir):
    """Yearly TRX units, dollars and prescribers with sales per city and state."""
    c = _c(spark, data_dir)
    return analytics.city_sales_summary(c.sales, c.addresses)


def top_physicians_by_city_manufacturer(spark, data_dir, manufacturer=DEFAULT_MANUFACTURER):
    """Per city and state, the five prescribers with the most TRX dollars on one manufacturer's packs."""
    c = _c(spark, data_dir)
    return analytics.top_physicians_by_city_manufacturer(c.sales, c.prescribers, c.addresses, c.products,
                                                         manufacturer)


def top_physicians_by_specialty(spark, data_dir):
    """The five prescribers with the most yearly TRX dollars in each specialty."""
    c = _c(spark, data_dir)
    return analytics.top_physicians_by_specialty(c.sales, c.prescribers)


def specialty_share_of_product(spark, data_dir):
    """Each specialty's percentage of a pack's TRX units."""
    return analytics.specialty_share_of_product(g_product_sales_by_specialty(spark, data_dir))


def new_vs_refill_mix(spark, data_dir):
    """New versus refill prescriptions per brand and manufacturer, with the new share."""
    c = _c(spark, data_dir)
    return analytics.new_vs_refill_mix(c.sales, c.products)


def prescriber_annual_totals(spark, data_dir):
    """One row per prescriber with sales: profile, location, pack count and yearly totals."""
    c = _c(spark, data_dir)
    return analytics.prescriber_annual_totals(c.sales, c.prescribers, c.addresses)


def product_monthly_sales(spark, data_dir):
    """All nine measures summed per pack and month."""
    return analytics.product_monthly_sales(_c(spark, data_dir).sales)


def prescriber_product_reach(spark, data_dir):
    """Exact number of prescribers with positive yearly TRX units per pack."""
    c = _c(spark, data_dir)
    return analytics.prescriber_product_reach(c.sales, c.products)


def market_concentration(spark, data_dir):
    """Pack count, sum of squared unit shares and leading pack per market."""
    return analytics.market_concentration(g_market_share(spark, data_dir))


def brand_coprescribing(spark, data_dir):
    """For every two brands of a market, the prescribers who write both and each."""
    c = _c(spark, data_dir)
    return analytics.brand_coprescribing(c.sales, c.products)


def prescriber_deciles(spark, data_dir):
    """Every market's prescribers by yearly TRX units, with rank and volume decile."""
    c = _c(spark, data_dir)
    return analytics.prescriber_deciles(c.sales, c.products, c.prescribers)


def approx_prescriber_reach(spark, data_dir):
    """Estimated distinct prescribers per brand and manufacturer (HyperLogLog)."""
    c = _c(spark, data_dir)
    return analytics.approx_prescriber_reach(c.sales, c.products)


def approx_prescriber_dollar_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of prescribers' yearly TRX dollars per specialty."""
    c = _c(spark, data_dir)
    return analytics.approx_prescriber_dollar_quantiles(c.sales, c.prescribers)


def geo_ancestor_paths(spark, data_dir):
    """Every geography node's path up the parent codes, whatever the depth."""
    return geography.geo_ancestor_paths(_c(spark, data_dir).geo)


def brand_switching(spark, data_dir):
    """Prescribers whose leading brand in a market changes, with the brands and a later return."""
    c = _c(spark, data_dir)
    return patterns.brand_switching(c.sales, c.products)


def sales_cube(spark, data_dir):
    """Sales and prescribers by market, manufacturer, specialty and quarter, with every subtotal."""
    c = _c(spark, data_dir)
    return cube.sales_cube(c.sales, c.products, c.prescribers)


def brand_bundles(spark, data_dir):
    """Sets of three or more brands that at least one in a hundred prescribers write together."""
    c = _c(spark, data_dir)
    return patterns.brand_bundles(c.sales, c.products)


def apportioned_territory_sales(spark, data_dir):
    """Yearly sales per territory, with those of shared ZIPs divided among their territories."""
    c = _c(spark, data_dir)
    return territories.apportioned_territory_sales(c.sales, c.addresses, c.zip_terr)


def unusual_sales_months(spark, data_dir):
    """Months far from the usual level of their prescriber and pack."""
    return patterns.unusual_sales_months(_c(spark, data_dir).sales)


def prescriber_panel(spark, data_dir, size=50, seed=1):
    """A weighted random panel of prescribers per territory, with the units that each stands for."""
    c = _c(spark, data_dir)
    return territories.prescriber_panel(c.sales, c.addresses, c.zip_terr, size, seed)


# ---------------------------------------------------------------- data quality

def trx_consistency_check(spark, data_dir):
    """Sales months whose TRX units differ from NRX plus RRX units."""
    return quality.trx_consistency_check(_c(spark, data_dir).sales)


def sales_orphan_products(spark, data_dir):
    """Packs in sales that match no pack of the product master, with their volume."""
    c = _c(spark, data_dir)
    return quality.sales_orphan_products(c.sales, c.products)


def sales_orphan_prescribers(spark, data_dir):
    """Prescribers with sales but no profile or no address, with their yearly TRX dollars."""
    c = _c(spark, data_dir)
    return quality.sales_orphan_prescribers(c.sales, c.prescribers, c.addresses)


def duplicate_key_audit(spark, data_dir):
    """Keys that arrive more than once in the dimension extracts, with their distinct versions."""
    return quality.duplicate_key_audit(_raw(spark, data_dir))


def geo_hierarchy_orphans(spark, data_dir):
    """Territories whose chain to a nation breaks, with the level of the break."""
    c = _c(spark, data_dir)
    return geography.geo_hierarchy_orphans(c.geo_resolved, c.geo)


def zip_multi_territory(spark, data_dir):
    """ZIPs mapped to two or more territories."""
    return geography.zip_multi_territory(_c(spark, data_dir).zip_terr)


def unmapped_address_zips(spark, data_dir):
    """Address ZIPs with no territory and the sales that therefore reach no territory."""
    c = _c(spark, data_dir)
    return geography.unmapped_address_zips(c.sales, c.addresses, c.zip_terr)


def territories_without_sales(spark, data_dir):
    """Territories that no routed sales reach."""
    c = _c(spark, data_dir)
    return geography.territories_without_sales(c.sales, c.addresses, c.zip_terr, c.geo_resolved)


def data_quality_summary(spark, data_dir):
    """Rows read, rejected, removed as duplicates and kept per conformed table."""
    return quality.data_quality_summary(_raw(spark, data_dir))


def quarantine_rejected_rows(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store every rejected raw row in table ``quarantine_rejected_rows`` and return it."""
    rows = quality.quarantine_rejected_rows(_raw(spark, data_dir))
    return TableStore(spark, namespace).write(rows, "quarantine_rejected_rows",
                                              "Raw rows rejected by the conformed tables' rules")


def sales_month_coverage(spark, data_dir):
    """Prescriber and pack pairs by the number of months with TRX units."""
    return quality.sales_month_coverage(_c(spark, data_dir).sales)


def report_reconciliation(spark, data_dir):
    """Each report's TRX totals against the conformed sales they are built from."""
    c = _c(spark, data_dir)
    return refresh.reconcile_reports(c.sales, refresh.gold_tables(c))


# ---------------------------------------------------------------- storage and refresh

def write_table(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the conformed markets as table ``sl_market_definition`` with a description,
    store them again over it, and read the table back by its qualified name."""
    store, markets = TableStore(spark, namespace), _c(spark, data_dir).markets
    for _ in range(2):
        store.write(markets, "sl_market_definition", "Conformed market definitions")
    return store.read("sl_market_definition")


def ingest_bronze(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the seven raw extracts as bronze tables; one row per table with its row count."""
    return refresh.row_counts(refresh.store_bronze(TableStore(spark, namespace), _raw(spark, data_dir)), "bronze")


def build_conformed(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the extracts as bronze tables and build the conformed tables from them; one row per conformed table."""
    store = TableStore(spark, namespace)
    return refresh.row_counts(refresh.store_conformed(store, refresh.store_bronze(store, _raw(spark, data_dir))), "silver")


def build_reports(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store the extracts and conformed tables and build the reports from them; one row per report."""
    return refresh.row_counts(refresh.refresh_tables(TableStore(spark, namespace), _raw(spark, data_dir))["gold"], "gold")


def refresh_all(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Full refresh of the twenty tables; one row per table with its stored row count."""
    return refresh.refresh_all(TableStore(spark, namespace), _raw(spark, data_dir))


def sales_yearly_pairs(spark, data_dir, namespace=DEFAULT_NAMESPACE):
    """Store one row per prescriber and pack with all yearly totals, and build four reports from that table."""
    c, store = _c(spark, data_dir), TableStore(spark, namespace)
    pairs = store.write(analytics.sales_yearly_pairs(c.sales), "sales_yearly_pairs", "Yearly sales per prescriber and pack")
    refresh.store_all(store, refresh.pair_reports(pairs, c), refresh.GOLD_COMMENTS | {"prescriber_annual_totals": "Yearly totals per prescriber"})
    return pairs


def stored_report_views(spark, data_dir, manufacturer=DEFAULT_MANUFACTURER, namespace="rxmart_views"):
    """Refresh all tables, then serve the nine analysis views from the stored reports alone."""
    store = TableStore(spark, namespace)
    refresh.refresh_tables(store, _raw(spark, data_dir))
    return refresh.stored_report_views(store, manufacturer)
