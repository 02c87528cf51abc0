"""Data-quality views: rule outcomes per table, rejected rows, repeated keys,
orphans, TRX consistency, month coverage and report reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, exact_dollars, sum_dollars
from rxmart.functions.text import clean_code, clean_id, clean_zip
from rxmart.plans import conform


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


# Per conformed table: its raw extract, the rejection reasons in rule order
# (reason, condition on raw columns) and the cleaned key that makes a row unique
# (None where rows are not deduplicated).
def _rules() -> dict[str, tuple[str, list[tuple[str, Column]], list[Column] | None]]:
    c = F.col
    return {
        "sl_geo_hierarchy": ("geo_hierarchy", [
            ("null_code", c("geo_code").isNull()),
            ("bad_level", ~c("geo_level").isin(*conform.GEO_LEVELS) | c("geo_level").isNull())], None),
        "sl_market_definition": ("market_definition", [
            ("null_code", c("MKT_CD").isNull()), ("null_name", c("MKT_NM").isNull())], [clean_code("MKT_CD")]),
        "sl_prescriber": ("prescriber", [("null_id", c("prescriber_id").isNull())], [clean_code("prescriber_id")]),
        "sl_prescriber_address": ("prescriber_address", [
            ("null_id", c("person_code").isNull()), ("null_zip", c("zip_code").isNull())], [clean_code("person_code")]),
        "sl_zip_to_terr": ("zip_to_terr", [
            ("null_zip", c("zip_code").isNull()), ("null_territory", c("territory_id").isNull())],
            [clean_zip("zip_code"), clean_code("territory_id")]),
        "sl_product_master": ("product_master", [("null_id", c("prd_pack_id").isNull())], [clean_id("prd_pack_id")]),
        "sl_sales": ("rx_sales", [
            ("null_prescriber", c("psbr_id").isNull()), ("null_product", c("prod_id").isNull())], None),
    }


def _reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def data_quality_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows read, rejected, removed as duplicates and kept, per conformed table.

    One aggregation pass per raw table: the kept rows of a deduplicated table
    are the distinct cleaned keys among the rows that pass the rules.
    """
    parts = []
    for table, (extract, rules, key) in _rules().items():
        df = raw[extract]
        rejected = _reason(rules).isNotNull()
        aggs = [F.count("*").alias("input_rows"), F.sum(rejected.cast("long")).alias("rejected_rows")]
        if key is not None:
            aggs.append(F.count_distinct(*[F.when(~rejected, k) for k in key]).alias("kept"))
        counts = df.agg(*aggs)
        passed = F.col("input_rows") - F.coalesce(F.col("rejected_rows"), F.lit(0))
        if table == "sl_sales":
            kept, dup = passed * 12, F.lit(0).cast("long")
        elif key is None:
            kept, dup = passed, F.lit(0).cast("long")
        else:
            kept, dup = F.col("kept"), passed - F.col("kept")
        parts.append(counts.select(F.lit(table).alias("table_name"), "input_rows",
                                   F.coalesce(F.col("rejected_rows"), F.lit(0)).alias("rejected_rows"),
                                   dup.cast("long").alias("duplicate_rows"), kept.cast("long").alias("output_rows")))
    return _union(parts)


def quarantine_rejected_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row a conformed table rejects, with the table, the first failing
    rule and the raw row as JSON (NULL fields written as null)."""
    parts = []
    for table, (extract, rules, _) in _rules().items():
        # The plain conditions reach the scan, so only rejected rows are read in full.
        df = raw[extract].where(reduce(Column.__or__, [condition for _, condition in rules]))
        record = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
        parts.append(df.select(F.lit(table).alias("table_name"), _reason(rules).alias("reason"),
                               record.alias("raw_record")))
    return _union(parts)


def duplicate_key_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys that occur in two or more cleaned, rule-passing rows, with the number of
    rows and of distinct versions among them.

    Counted as two combining aggregations (per distinct row, then per key), so
    a key repeated many times is reduced map-side.
    """
    sources = [
        ("sl_market_definition", conform.market_definition_candidates(raw["market_definition"]), "market_code"),
        ("sl_prescriber", conform.prescriber_candidates(raw["prescriber"]), "prescriber_id"),
        ("sl_prescriber_address", conform.prescriber_address_candidates(raw["prescriber_address"]), "prescriber_id"),
        ("sl_product_master", conform.product_master_candidates(raw["product_master"]), "prd_pack_id"),
    ]
    parts = []
    for table, df, key in sources:
        versions = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
        per_key = versions.groupBy(key).agg(F.sum("n").alias("candidate_rows"),
                                            F.count("*").alias("distinct_versions"))
        parts.append(per_key.where(F.col("candidate_rows") >= 2).select(
            F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "candidate_rows", "distinct_versions"))
    return _union(parts)


def trx_consistency_check(sales: DataFrame) -> DataFrame:
    """Sales months whose TRX units differ from NRX plus RRX units (all three known)."""
    gap = F.col("t_rx_unit") - F.col("n_rx_unit") - F.col("r_rx_unit")
    return (sales.where(F.col("n_rx_unit").isNotNull() & F.col("r_rx_unit").isNotNull()
                        & F.col("t_rx_unit").isNotNull() & (gap != 0))
            .select("prescriber_id", "product_id", "month_num", "n_rx_unit", "r_rx_unit", "t_rx_unit",
                    gap.alias("unit_gap")))


def sales_orphan_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Packs in sales that match no pack id of the product master, with their volume."""
    pairs = sales.groupBy("product_id", "prescriber_id").agg(
        F.count("*").alias("n"), F.sum("t_rx_unit").alias("units"), sum_dollars("t_rx_dollar").alias("dollars"))
    orphans = pairs.join(products.select(F.col("prd_pack_id").alias("product_id")), "product_id", "left_anti")
    return orphans.groupBy("product_id").agg(
        (F.sum("n") / 12).cast("long").alias("sales_rows"), F.count("*").alias("prescriber_count"),
        F.sum("units").alias("total_trx_unit"), dollars_to_double(F.sum("dollars")).alias("total_trx_dollar"))


def sales_orphan_prescribers(sales: DataFrame, prescribers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Prescribers with sales but no profile or no address, with yearly TRX dollars."""
    per = sales.groupBy("prescriber_id").agg(sum_dollars("t_rx_dollar").alias("dollars"))
    rows = (per.join(prescribers.select("prescriber_id", F.lit(True).alias("has_profile")), "prescriber_id", "left")
            .join(addresses.select("prescriber_id", F.lit(True).alias("has_address")), "prescriber_id", "left"))
    return (rows.where(F.col("has_profile").isNull() | F.col("has_address").isNull())
            .select("prescriber_id", F.col("has_profile").isNull().alias("missing_profile"),
                    F.col("has_address").isNull().alias("missing_address"),
                    dollars_to_double("dollars").alias("total_trx_dollar")))


def sales_month_coverage(sales: DataFrame) -> DataFrame:
    """Number of (prescriber, pack) pairs with TRX units in 0, 1, ... 12 distinct months.

    Each pair ORs one bit per month with TRX units (a combining aggregate, so
    repeated rows and hot pairs reduce map-side); the months filled are the bits set.
    """
    bit = F.when(F.col("t_rx_unit").isNotNull(), F.expr("shiftleft(1, month_num)")).otherwise(F.lit(0))
    pairs = sales.groupBy("prescriber_id", "product_id").agg(F.bit_or(bit).alias("months"))
    return (pairs.groupBy(F.bit_count("months").cast("int").alias("months_filled"))
            .agg(F.count("*").alias("pair_count")))


def report_reconciliation(sales: DataFrame, reports: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Each report's TRX unit and dollar totals against those of the conformed sales.

    ``reports`` maps a report name to (DataFrame, unit column, dollar column).
    Every input is reduced to one row before the rows meet.
    """
    base_name = "__sales__"
    parts = [df.agg(F.sum(unit).alias("u"), F.sum(exact_dollars(dollar)).alias("d"))
             .select(F.lit(name).alias("report_name"), "u", "d")
             for name, (df, unit, dollar) in reports.items()]
    parts.append(sales.agg(F.sum("t_rx_unit").alias("u"), sum_dollars("t_rx_dollar").alias("d"))
                 .select(F.lit(base_name).alias("report_name"), "u", "d"))
    rows = _union(parts)
    everything = Window.partitionBy()
    base_u = F.max(F.when(F.col("report_name") == base_name, F.col("u"))).over(everything)
    base_d = F.max(F.when(F.col("report_name") == base_name, F.col("d"))).over(everything)
    out = rows.select("report_name", F.col("u").alias("report_trx_unit"), dollars_to_double("d").alias("report_trx_dollar"),
                      base_u.alias("base_trx_unit"), dollars_to_double(base_d).alias("base_trx_dollar"))
    return (out.where(F.col("report_name") != base_name)
            .withColumn("unit_gap", F.col("report_trx_unit") - F.col("base_trx_unit")))
