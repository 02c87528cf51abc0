"""Conformed ("silver") tables built from the raw extracts.

Each function takes the raw (bronze) DataFrames and returns the cleaned table.
Required-column rules test the raw values; normalisation trims outer spaces
only and upper-cases with full Unicode mapping; keys come from
:func:`first_row_per_key`, which keeps the row that sorts first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions.text import (
    clean_code,
    clean_id,
    clean_name,
    clean_text,
    clean_zip,
    root_marker_to_null,
)
from rxmart.operators.dedup import first_row_per_key
from rxmart.operators.hierarchy import flatten_levels
from rxmart.operators.unpivot import unpivot_all_periods, unpivot_periods
from rxmart.sources.extracts import KINDS, METRICS, MONTHS, measure_column

# Geography levels accepted, tested on the raw value before normalisation.
GEO_LEVELS = ("TERR", "DIST", "REGN", "NATION")
# The sales-force hierarchy from the leaf up: level value and output column prefix.
HIERARCHY_LEVELS = (("TERR", "territory"), ("DIST", "district"), ("REGN", "region"), ("NATION", "nation"))

# Long sales measures: n/r/t (new, refill, total) x unit, vol, dollar.
SALES_MEASURES = [f"{k[0].lower()}_rx_{metric.lower()}" for k in KINDS for metric, _ in METRICS]
SALES_TYPES = {f"{k[0].lower()}_rx_{metric.lower()}": typ for k in KINDS for metric, typ in METRICS}


# ---------------------------------------------------------------- geography

def geo_hierarchy_rules(bs_geo: DataFrame) -> DataFrame:
    """Raw geography rows that pass the required-column and level rules."""
    return bs_geo.where(F.col("geo_code").isNotNull() & F.col("geo_level").isin(*GEO_LEVELS))


def sl_geo_hierarchy(bs_geo: DataFrame) -> DataFrame:
    """Clean geography nodes; one output row per kept row, repeats kept."""
    return geo_hierarchy_rules(bs_geo).select(
        clean_code("geo_code").alias("geo_code"),
        clean_code("geo_level").alias("geo_level"),
        clean_text("geo_name").alias("geo_name"),
        root_marker_to_null("parent_id").alias("parent_geo_code"),
    )


def sl_geo_hierarchy_resolved(sl_geo: DataFrame) -> DataFrame:
    """One row per territory with its district, region and nation codes and names.

    Each ancestor code comes from the child's parent pointer, so a code with no
    matching node keeps its code with a NULL name; a code present k times at the
    next level yields k rows; orphans and rootless territories stay.
    """
    flat = flatten_levels(sl_geo, HIERARCHY_LEVELS)
    return flat.select("nation_code", "region_code", "district_code", "territory_code",
                       "territory_name", "district_name", "region_name", "nation_name")


# ---------------------------------------------------------------- markets and products

def market_definition_rules(bs_market: DataFrame) -> DataFrame:
    return bs_market.where(F.col("MKT_CD").isNotNull() & F.col("MKT_NM").isNotNull())


def market_definition_candidates(bs_market: DataFrame) -> DataFrame:
    """Cleaned market rows that pass the rules, before one row per code is kept."""
    return market_definition_rules(bs_market).select(
        clean_code("MKT_CD").alias("market_code"), clean_code("MKT_NM").alias("market_name"))


def sl_market_definition(bs_market: DataFrame) -> DataFrame:
    """One market per cleaned code; the name that sorts first wins."""
    return first_row_per_key(market_definition_candidates(bs_market), ["market_code"])


def product_master_rules(bs_product: DataFrame) -> DataFrame:
    return bs_product.where(F.col("prd_pack_id").isNotNull())


def product_master_candidates(bs_product: DataFrame) -> DataFrame:
    """Cleaned product rows that pass the rules, before one row per pack is kept."""
    return product_master_rules(bs_product).select(
        clean_code("market_cd").alias("market_code"),
        clean_id("prd_pack_id").alias("prd_pack_id"),
        clean_text("product_name").alias("product_name"),
        clean_text("strength").alias("strength"),
        clean_id("brand_id").alias("brand_id"),
        clean_code("brand_name").alias("brand_name"),
        clean_code("prod_mnf").alias("prod_mnf"),
    )


def sl_product_master(bs_product: DataFrame, sl_market: DataFrame) -> DataFrame:
    """One row per pack id (compared as text) with the market name where known."""
    packs = first_row_per_key(product_master_candidates(bs_product), ["prd_pack_id"])
    return (packs.join(sl_market, "market_code", "left")
            .select("market_code", "prd_pack_id", "product_name", "strength", "brand_id",
                    "brand_name", "prod_mnf", "market_name"))


# ---------------------------------------------------------------- prescribers

def prescriber_rules(bs_prescriber: DataFrame) -> DataFrame:
    return bs_prescriber.where(F.col("prescriber_id").isNotNull())


def prescriber_candidates(bs_prescriber: DataFrame) -> DataFrame:
    return prescriber_rules(bs_prescriber).select(
        clean_code("prescriber_id").alias("prescriber_id"),
        clean_name("first_name").alias("first_name"),
        clean_name("last_name").alias("last_name"),
        clean_name("preffered_name").alias("preferred_name"),
        clean_code("person_specialty").alias("specialty"),
    )


def sl_prescriber(bs_prescriber: DataFrame) -> DataFrame:
    """One profile per cleaned prescriber id."""
    return first_row_per_key(prescriber_candidates(bs_prescriber), ["prescriber_id"])


def prescriber_address_rules(bs_address: DataFrame) -> DataFrame:
    return bs_address.where(F.col("person_code").isNotNull() & F.col("zip_code").isNotNull())


def prescriber_address_candidates(bs_address: DataFrame) -> DataFrame:
    return prescriber_address_rules(bs_address).select(
        clean_code("person_code").alias("prescriber_id"),
        clean_text("address_1").alias("address_1"),
        clean_text("address_2").alias("address_2"),
        clean_name("city").alias("city"),
        clean_code("state").alias("state"),
        clean_zip("zip_code").alias("zip_code"),
    )


def sl_prescriber_address(bs_address: DataFrame) -> DataFrame:
    """One practice address per prescriber; ids and ZIPs are required first."""
    return first_row_per_key(prescriber_address_candidates(bs_address), ["prescriber_id"])


# ---------------------------------------------------------------- ZIP bridge

def zip_to_terr_rules(bs_zip: DataFrame) -> DataFrame:
    return bs_zip.where(F.col("zip_code").isNotNull() & F.col("territory_id").isNotNull())


def zip_to_terr_candidates(bs_zip: DataFrame) -> DataFrame:
    return zip_to_terr_rules(bs_zip).select(clean_zip("zip_code").alias("zip_code"),
                                           clean_code("territory_id").alias("territory_code"))


def sl_zip_to_terr(bs_zip: DataFrame) -> DataFrame:
    """Distinct (ZIP, territory) pairs; a ZIP may keep several territories."""
    return zip_to_terr_candidates(bs_zip).distinct()


# ---------------------------------------------------------------- sales

def sales_rules(bs_sales: DataFrame) -> DataFrame:
    return bs_sales.where(F.col("psbr_id").isNotNull() & F.col("prod_id").isNotNull())


def _measure_expr(name: str, source_type: str, typ: str) -> str:
    """SQL text for one measure cast to its declared type (a plain reference when it
    already has it). Text cells go through double so that '12.9' truncates to 12."""
    q = f"`{name}`"
    if source_type == typ:
        return q
    if typ == "int" and source_type == "string":
        return f"CAST(CAST({q} AS double) AS int) AS {q}"
    return f"CAST({q} AS {typ}) AS {q}"


def typed_sales(bs_sales: DataFrame) -> DataFrame:
    """Wide yearly sales with both keys: clean ids, and every measure in its declared type."""
    source_types = dict(bs_sales.dtypes)
    measures = [(measure_column(m, k, metric), typ) for m in MONTHS for k in KINDS for metric, typ in METRICS]
    typed = sales_rules(bs_sales).select(
        clean_code("psbr_id").alias("prescriber_id"), clean_id("prod_id").alias("product_id"),
        *[name for name, _ in measures])
    if any(source_types[name] != typ for name, typ in measures):
        typed = typed.selectExpr("prescriber_id", "product_id",
                                 *[_measure_expr(name, source_types[name], typ) for name, typ in measures])
    return typed


def sl_sales(bs_sales: DataFrame, whole: bool = False) -> DataFrame:
    """Wide yearly sales to one row per prescriber, pack and month.

    Columns are taken by name. Every input row with both keys yields exactly
    12 rows, NULL cells stay NULL, and nothing is aggregated or deduplicated.
    The unpivot is one ``Expand`` over a single scan, before any shuffle. With ``whole``
    it is faster for readers of all measures, and slower for readers of a few.
    """
    periods = {str(m): [measure_column(m, k, metric) for k in KINDS for metric, _ in METRICS]
               for m in MONTHS}
    long = (unpivot_all_periods if whole else unpivot_periods)(typed_sales(bs_sales), ["prescriber_id", "product_id"], periods, SALES_MEASURES, "month_num")
    return long.select("prescriber_id", "product_id", F.col("month_num").cast("int").alias("month_num"),
                       *SALES_MEASURES)
