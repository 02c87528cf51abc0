"""Layered refresh: raw extracts -> bronze -> silver (conformed) -> gold (reports).

Each layer is stored as named tables and the next layer is built from the
versions just written, which also cuts the lineage between layers. A finished
store replaces a table at once, so a refresh that runs again, beside another or
after a stop leaves each table with the rows of one clean run.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, exact_dollars, sum_dollars
from rxmart.functions.text import clean_code, clean_id
from rxmart.operators.joins import lookup_required, lookup_using
from rxmart.operators.ranking import top_k
from rxmart.plans import conform, reports
from rxmart.plans.analytics import prescriber_annual_totals
from rxmart.plans.layers import Conformed
from rxmart.plans.quality import report_reconciliation
from rxmart.plans.totals import TOTALS, add_delivery, by_quarter, current_totals, pack_totals, store_pack_totals, totals_by_pack
from rxmart.sources.extracts import BRONZE_TABLES, load_bronze_input, normalize_headers
from rxmart.sources.tables import TableStore

BRONZE_COMMENTS = {
    "bs_geo_hierarchy": "Raw sales-force geography nodes",
    "bs_market_definition": "Raw therapeutic market definitions",
    "bs_prescriber_address": "Raw prescriber practice addresses",
    "bs_prescriber": "Raw prescriber profiles",
    "bs_product_master": "Raw product packs",
    "bs_sales": "Raw wide monthly sales",
    "bs_zip_to_terr": "Raw ZIP-to-territory pairs",
}
SILVER_COMMENTS = {
    "sl_geo_hierarchy": "Conformed geography nodes",
    "sl_geo_hierarchy_resolved": "One row per territory with district, region and nation",
    "sl_market_definition": "Conformed market definitions",
    "sl_prescriber": "Conformed prescriber profiles, one per prescriber",
    "sl_prescriber_address": "Conformed practice addresses, one per prescriber",
    "sl_zip_to_terr": "Distinct ZIP and territory pairs",
    "sl_product_master": "Conformed product packs with market names",
    "sl_sales": "Long monthly sales: one row per prescriber, pack and month",
}
GOLD_COMMENTS = {
    "g_market_share": "Yearly TRX market share per pack",
    "g_brand_sales_trend_qtr": "Brand-level TRX trend per calendar quarter",
    "g_product_sales_by_specialty": "Pack TRX sales by prescriber specialty",
    "g_top_10_districts_by_sales": "Top 10 district and manufacturer pairs by TRX units",
    "g_top5_physicians_by_city": "Top 5 prescribers per city by TRX dollars",
}


# Tables of one layer that do not depend on each other are stored by concurrent
# Spark jobs, so small dimension tables do not leave the cluster idle.
PARALLEL_STORES = 4
# The part of the sales tables that a full refresh stores; later batches are other parts.
FIRST_PART = "refresh"


def store_all(store: TableStore, tables: dict[str, DataFrame], comments: dict[str, str],
              parts: tuple[str, ...] = (), parallel: int = PARALLEL_STORES) -> dict[str, DataFrame]:
    """Store independent tables, up to ``parallel`` at once, and return the versions written.

    Tables named in ``parts`` are stored as a first part that batches can join.
    """
    def write(name: str) -> DataFrame:
        return store.write(tables[name], name, comments[name], FIRST_PART if name in parts else None)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        return dict(zip(tables, pool.map(write, tables)))


def row_counts(tables: dict[str, DataFrame], layer: str) -> DataFrame:
    """(table_name, layer, row_count) of stored tables, computed by Spark."""
    parts = [df.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def raw_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The seven raw extracts of a folder, by extract name."""
    return {extract: load_bronze_input(spark, data_dir, extract) for extract in BRONZE_TABLES}


def store_bronze(store: TableStore, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store raw extracts (by extract name) as bronze tables; every raw row is kept."""
    return store_all(store, {name: normalize_headers(raw[extract]) for extract, name in BRONZE_TABLES.items()},
                     BRONZE_COMMENTS, ("bs_sales",))


def store_conformed(store: TableStore, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build and store the eight conformed tables from bronze tables, in dependency order: the
    resolved geography and the product master are built from the stored geography and markets."""
    first = store_all(store, {
        "sl_geo_hierarchy": conform.sl_geo_hierarchy(bronze["bs_geo_hierarchy"]),
        "sl_market_definition": conform.sl_market_definition(bronze["bs_market_definition"]),
        "sl_sales": conform.sl_sales(bronze["bs_sales"], whole=True),
        "sl_prescriber": conform.sl_prescriber(bronze["bs_prescriber"]),
        "sl_prescriber_address": conform.sl_prescriber_address(bronze["bs_prescriber_address"]),
        "sl_zip_to_terr": conform.sl_zip_to_terr(bronze["bs_zip_to_terr"]),
    }, SILVER_COMMENTS, ("sl_sales",))
    return first | store_all(store, {
        "sl_geo_hierarchy_resolved": conform.sl_geo_hierarchy_resolved(first["sl_geo_hierarchy"]),
        "sl_product_master": conform.sl_product_master(bronze["bs_product_master"], first["sl_market_definition"]),
    }, SILVER_COMMENTS)


def store_reports(store: TableStore, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build and store the five reports, with descriptions, from conformed tables."""
    return store_all(store, gold_tables(conformed_from(silver)), GOLD_COMMENTS)


def store_reports_from_totals(store: TableStore, totals: DataFrame) -> dict[str, DataFrame]:
    """Build and store the five reports from totals per prescriber and pack and the other stored conformed tables."""
    silver = {name: store.read(name) for name in SILVER_COMMENTS if name != "sl_sales"}
    return store_all(store, total_reports(conformed_from(silver | {"sl_sales": totals})), GOLD_COMMENTS)


def update_reports(store: TableStore, wide: tuple[DataFrame, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Bring the five stored reports up to date with the stored conformed tables.

    Of the sales, only parts that are new since the last time are read; the rest comes from stored totals
    (see :func:`current_totals`, also for ``wide``).
    """
    return store_reports_from_totals(store, current_totals(store, wide))


def rolling_reports(store: TableStore, delivery: DataFrame, number: int) -> dict[str, DataFrame]:
    """Add a delivery of conformed sales and store the five reports over the latest twelve deliveries.

    Calling it again, also after a stop at any point, gives the same reports. Sales are summed where they are
    stored, by prescriber; the sums are then stored by pack once, and the reports on packs read them there.
    """
    sales = add_delivery(store, delivery, number)
    c = conformed_from({name: store.read(name) for name in SILVER_COMMENTS if name != "sl_sales"} | {"sl_sales": sales})
    table = store_pack_totals(store, sales, c.prescribers, reports.prescriber_districts(c.addresses, c.zip_terr, c.geo_resolved))
    packs = pack_totals(store, table)
    exact = packs.withColumn("t_rx_dollar", exact_dollars("t_rx_dollar"))
    routed = lookup_using(exact, reports.pack_attributes(c.products, "prod_mnf"), "product_id").selectExpr("*", "inline(districts)")
    gold = store_all(store, {
        "g_market_share": reports.g_market_share(packs, c.products),
        "g_brand_sales_trend_qtr": reports.g_brand_sales_trend_qtr(by_quarter(packs, ("product_id",)), c.products),
        "g_product_sales_by_specialty": reports.specialty_sales(exact.where("specialty is not null"), c.products),
        "g_top_10_districts_by_sales": top_k(reports.district_sums(routed, "prod_mnf"), reports.district_order(), 10),
        "g_top5_physicians_by_city": reports.g_top5_physicians_by_city(sales, c.prescribers, c.addresses),
    }, GOLD_COMMENTS)
    store.forget(table)
    return gold


def refresh_tables(store: TableStore, raw: dict[str, DataFrame]) -> dict[str, dict[str, DataFrame]]:
    """Full refresh from raw extracts: the twenty tables just written, by layer and name."""
    bronze = store_bronze(store, raw)
    silver = store_conformed(store, bronze)
    return {"bronze": bronze, "silver": silver, "gold": update_reports(store, (silver["sl_sales"], bronze["bs_sales"]))}


def refresh_all(store: TableStore, raw: dict[str, DataFrame]) -> DataFrame:
    """Full refresh; one row per stored table with its row count."""
    return reduce(DataFrame.unionByName, [row_counts(tables, layer) for layer, tables in refresh_tables(store, raw).items()])


def conformed_from(silver: dict[str, DataFrame]) -> Conformed:
    """Conformed tables by table name, for building reports."""
    return Conformed.from_tables({
        "geo": silver["sl_geo_hierarchy"], "geo_resolved": silver["sl_geo_hierarchy_resolved"],
        "markets": silver["sl_market_definition"], "products": silver["sl_product_master"],
        "prescribers": silver["sl_prescriber"], "addresses": silver["sl_prescriber_address"],
        "zip_terr": silver["sl_zip_to_terr"], "sales": silver["sl_sales"],
    })


def gold_tables(c: Conformed) -> dict[str, DataFrame]:
    """The five reports over a set of conformed tables."""
    return {
        "g_market_share": reports.g_market_share(c.sales, c.products),
        "g_brand_sales_trend_qtr": reports.g_brand_sales_trend_qtr(c.sales, c.products),
        "g_product_sales_by_specialty": reports.g_product_sales_by_specialty(c.sales, c.prescribers, c.products),
        "g_top_10_districts_by_sales": reports.g_top_10_districts_by_sales(
            c.sales, c.products, c.addresses, c.zip_terr, c.geo_resolved),
        "g_top5_physicians_by_city": reports.g_top5_physicians_by_city(c.sales, c.prescribers, c.addresses),
    }


def total_reports(c: Conformed) -> dict[str, DataFrame]:
    """The same reports if the sales of ``c`` are stored totals per prescriber and pack.

    These are summed already, so each is looked up and counted as it is, without being grouped by pair again.
    """
    pairs = c.sales.select("prescriber_id", "product_id", "t_rx_unit", "t_rx_vol", exact_dollars("t_rx_dollar").alias("t_rx_dollar"))
    made = lookup_using(pairs, reports.pack_attributes(c.products, "prod_mnf"), "product_id").drop("product_id")
    routed = made.join(reports.prescriber_districts(c.addresses, c.zip_terr, c.geo_resolved), "prescriber_id")
    known = lookup_required(pairs, c.prescribers.select("prescriber_id", "specialty"), "prescriber_id", "specialty")
    return {
        "g_market_share": reports.g_market_share(c.sales, c.products),
        "g_brand_sales_trend_qtr": reports.g_brand_sales_trend_qtr(by_quarter(totals_by_pack(c.sales), ("product_id",)), c.products),
        "g_product_sales_by_specialty": reports.specialty_sales(known, c.products),
        "g_top_10_districts_by_sales": top_k(reports.district_sums(routed, "prod_mnf"), reports.district_order(), 10),
        "g_top5_physicians_by_city": reports.g_top5_physicians_by_city(c.sales, c.prescribers, c.addresses),
    }


def pair_reports(pairs: DataFrame, c: Conformed) -> dict[str, DataFrame]:
    """The reports that need no months, from yearly totals per prescriber and pack instead of sales."""
    return {
        "g_product_sales_by_specialty": reports.g_product_sales_by_specialty(pairs, c.prescribers, c.products),
        "g_top_10_districts_by_sales": reports.g_top_10_districts_by_sales(pairs, c.products, c.addresses, c.zip_terr, c.geo_resolved),
        "g_top5_physicians_by_city": reports.g_top5_physicians_by_city(pairs, c.prescribers, c.addresses),
        "prescriber_annual_totals": prescriber_annual_totals(pairs, c.prescribers, c.addresses),
    }


def rows_digest(df: DataFrame) -> str:
    """A text that is equal for equal rows in any order; repeated rows count, and so do the places of NULLs."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    row = F.xxhash64(*columns, *(c.isNull() for c in columns))
    halves = df.select(row.bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"), F.shiftrightunsigned(row, 32).alias("high"))
    return str((df.dtypes, *halves.agg(F.count("*"), F.sum("low"), F.sum("high")).first()))


def _loaded(store: TableStore, rows: str) -> str:
    """A short text for a batch's rows and the stored tables that they led to."""
    names = ["bs_sales", *SILVER_COMMENTS, *GOLD_COMMENTS]
    return hashlib.sha256("\n".join([rows, *map(store.version, names)]).encode()).hexdigest()


def append_sales_batch(store: TableStore, batch: DataFrame, batch_id: str) -> dict[str, DataFrame]:
    """Add a wide sales extract to refreshed tables, update all five reports and return them.

    The batch is a part of its own in ``bs_sales`` and ``sl_sales``. Only the batch
    is conformed, and sending it again, also after a stop at any point, replaces
    its part, so it never counts twice. Reports read the batch and the totals of earlier sales.
    If the same rows arrive again and no table has changed since, they are only compared, and nothing is stored.
    """
    rows, key = normalize_headers(batch), f"loaded {batch_id}"
    digest = rows_digest(rows)
    if store.note(TOTALS, key) == _loaded(store, digest):
        return {name: store.read(name) for name in GOLD_COMMENTS}
    bronze = store.write_part(rows, "bs_sales", batch_id)
    store.write_part(conform.sl_sales(bronze, whole=True), "sl_sales", batch_id)
    gold = update_reports(store)
    store.set_note(TOTALS, key, _loaded(store, digest))
    return gold


def correct_sales(store: TableStore, correction: DataFrame, batch_id: str) -> dict[str, DataFrame]:
    """Apply a wide sales extract that corrects refreshed tables, update all five reports and return them.

    For every prescriber and pack that it names, its rows take the place of all
    earlier ones in ``bs_sales`` and ``sl_sales``; other pairs keep theirs. Only the wide
    rows are searched, and the monthly ones are built from what is left. Applying it again changes nothing. A batch that is sent again later brings its own
    rows back, so send the correction again after it.
    """
    store.replace_keys(normalize_headers(correction), "bs_sales", batch_id, [clean_code("psbr_id"), clean_id("prod_id")],
                       {"sl_sales": partial(conform.sl_sales, whole=True)})
    return update_reports(store)


REPORT_TOTAL_COLUMNS = {
    "g_market_share": ("product_trx_unit", "product_trx_dollar"),
    "g_brand_sales_trend_qtr": ("trx_unit", "trx_dollar"),
    "g_product_sales_by_specialty": ("total_trx_unit", "total_trx_dollar"),
    "g_top_10_districts_by_sales": ("total_trx_unit", "total_trx_dollar"),
    "g_top5_physicians_by_city": ("total_trx_unit", "total_trx_dollar"),
}


def reconcile_reports(sales: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Each report's TRX totals against the conformed sales (see quality.report_reconciliation)."""
    return report_reconciliation(sales, {name: (gold[name], *cols) for name, cols in REPORT_TOTAL_COLUMNS.items()})


def reconcile_stored(store: TableStore) -> DataFrame:
    """Reconcile the stored reports with the stored conformed sales; each table is read once."""
    return reconcile_reports(store.read("sl_sales"), {name: store.read(name) for name in REPORT_TOTAL_COLUMNS})


def dollar_totals(tables: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Refreshed tables with their row counts and TRX dollars (NULL where a table has none)."""
    columns = {"sl_sales": "t_rx_dollar"} | {name: dollars for name, (_, dollars) in REPORT_TOTAL_COLUMNS.items()}
    rows = [df.agg(F.count("*").alias("row_count"), (
        dollars_to_double(sum_dollars(columns[name])) if name in columns else F.lit(None).cast("double")).alias("trx_dollar"))
        .select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count", "trx_dollar")
        for layer, named in tables.items() for name, df in named.items()]
    return reduce(DataFrame.unionByName, rows)


# The analysis views that stored reports serve, each for all or one manufacturer and in its own order.
REPORT_VIEWS = {
    "g_market_share": reports.report_market_share, "g_brand_sales_trend_qtr": reports.report_brand_trend,
    "g_product_sales_by_specialty": reports.report_specialty_sales,
    "g_top_10_districts_by_sales": reports.report_top_districts, "g_top5_physicians_by_city": reports.report_top_physicians,
}


def stored_view(store: TableStore, name: str, manufacturer: str | None = None) -> DataFrame:
    """One analysis view from its stored report; no sales are read."""
    return REPORT_VIEWS[name](store.read(name), *([] if manufacturer is None else [manufacturer]))


def combined_reports(named: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table: ``report_name`` and every column of any of them, NULL where a report lacks it."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [df.select(F.lit(name).alias("report_name"), "*") for name, df in named.items()])


def stored_report_views(store: TableStore, manufacturer: str) -> DataFrame:
    """The nine analysis views in one table: every stored report whole, and four of them for one manufacturer."""
    whole = combined_reports({name: stored_view(store, name) for name in REPORT_VIEWS})
    own = combined_reports({name: stored_view(store, name, manufacturer) for name in REPORT_VIEWS
                            if name != "g_top5_physicians_by_city"})
    views = whole.withColumn("manufacturer", F.lit(None).cast("string")).unionByName(
        own.withColumn("manufacturer", F.lit(manufacturer)), allowMissingColumns=True)
    return views.select("report_name", "manufacturer", *[c for c in whole.columns if c != "report_name"])
