"""Totals per prescriber and pack, kept beside stored sales so that reports need not read the sales again.

A row has the TRX columns of conformed sales, summed over all months, and the same sums of each
quarter side by side. So reports that need no months give the same result over these totals as
over the sales, and read one row where the sales have twelve; :func:`by_quarter` serves the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double, exact_dollars
from rxmart.operators.joins import lookup_using
from rxmart.plans.conform import typed_sales
from rxmart.sources.extracts import measure_column
from rxmart.sources.tables import NUMBER, TableStore

TOTALS = "sales_pair_totals"
ROLLING = "rolling_sales"
# First months of the quarters; NULL stands for unknown months.
QUARTER_STARTS = (1, 4, 7, 10, None)
# What is summed of each quarter; ``sold`` counts its rows.
_SUMS = ("unit", "vol", "cents", "sold")


def pair_totals(sales: DataFrame) -> DataFrame:
    """TRX totals per prescriber and pack, of all months and of each quarter.

    Quarters are summed side by side, so the only shuffle moves one row per pair and task.
    """
    sums = []
    for i, month in enumerate(QUARTER_STARTS):
        own = F.col("quarter").eqNullSafe(F.lit(month))
        sums += [F.sum(F.when(own, F.col(c))).alias(f"{c}_{i}") for c in ("unit", "vol", "cents")] + [F.count(F.when(own, 1)).alias(f"sold_{i}")]
    quarter = (F.floor((F.col("month_num") - 1) / 3) * 3 + 1).cast("int").alias("quarter")
    pairs = sales.select("prescriber_id", "product_id", F.col("t_rx_unit").alias("unit"), F.col("t_rx_vol").alias("vol"),
                         exact_dollars("t_rx_dollar").alias("cents"), quarter).groupBy("prescriber_id", "product_id").agg(*sums)
    return pairs.select("prescriber_id", "product_id", *_years(), *pairs.columns[2:])


def wide_pair_totals(bs_sales: DataFrame) -> DataFrame:
    """The rows of :func:`pair_totals` from wide sales, whose months are added up within their row first.

    So one row per pair is grouped, where the conformed sales have twelve. No month is unknown here.
    """
    sums, wide = [], typed_sales(bs_sales)
    for i, month in enumerate(QUARTER_STARTS[:4]):
        for name, metric in (("unit", "UNIT"), ("vol", "VOL"), ("cents", "DOLLAR")):
            columns = [measure_column(m, "TRX", metric) for m in range(month, month + 3)]
            cells = [exact_dollars(c) if name == "cents" else F.col(c).cast("long") for c in columns]
            known = reduce(Column.__or__, [F.col(c).isNotNull() for c in columns])
            added = F.when(known, reduce(Column.__add__, [F.coalesce(cell, F.lit(0)) for cell in cells]))
            sums.append(F.sum(added).alias(f"{name}_{i}"))
    pairs = wide.groupBy("prescriber_id", "product_id").agg(*sums, (F.count("*") * 3).alias("sold"))
    pairs = pairs.selectExpr("*", *(f"{'0L' if name == 'sold' else 'cast(null as bigint)'} as {name}_4" for name in _SUMS),
                             *(f"sold as sold_{i}" for i in range(4)))
    return pairs.select("prescriber_id", "product_id", *_years(), *_sum_columns())


def _sum_columns() -> list[str]:
    return [f"{name}_{i}" for i in range(len(QUARTER_STARTS)) for name in _SUMS]


def totals_by_pack(totals: DataFrame) -> DataFrame:
    """Totals per pack, with the columns of :func:`pair_totals`."""
    packs = totals.groupBy("product_id").agg(*(F.sum(c).alias(c) for c in _sum_columns()))
    return packs.select("product_id", *_years(), *_sum_columns())


def _year(measure: str) -> Column:
    """The sum of a measure's quarters, NULL if all are."""
    quarters = [F.col(f"{measure}_{i}") for i in range(len(QUARTER_STARTS))]
    return F.when(F.coalesce(*quarters).isNotNull(), reduce(Column.__add__, [F.coalesce(q, F.lit(0)) for q in quarters]))


def _years() -> list[Column]:
    """The TRX columns of conformed sales, from the sums of the quarters."""
    return [_year("unit").alias("t_rx_unit"), _year("vol").alias("t_rx_vol"), dollars_to_double(_year("cents")).alias("t_rx_dollar")]


def by_quarter(totals: DataFrame, keys: tuple[str, ...] = ("prescriber_id", "product_id")) -> DataFrame:
    """One row per row of :func:`pair_totals` and quarter with sales; ``month_num`` is the quarter's first month."""
    listed = ", ".join(
        f"struct(cast({'null' if month is None else month} as int) as month_num, unit_{i} as t_rx_unit, "
        f"vol_{i} as t_rx_vol, cents_{i} as cents, sold_{i} as sold)" for i, month in enumerate(QUARTER_STARTS))
    return totals.selectExpr(*keys, f"inline(array({listed}))").where("sold > 0").select(
        *keys, "month_num", "t_rx_unit", "t_rx_vol", dollars_to_double("cents").alias("t_rx_dollar"))


def quarterly_totals(sales: DataFrame) -> DataFrame:
    """TRX totals of conformed sales per prescriber, pack and quarter."""
    return by_quarter(pair_totals(sales))


def current_totals(store: TableStore, wide: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The totals of ``sl_sales``, brought up to date by reading only the parts that are new or changed.

    Every part of the sales has a part of totals, named after the folder that it was summed from. ``wide`` can give the stored
    rows of one part and the wide sales that they were made from, which are quicker to sum.
    """
    folders = {path: part for part, path in store.parts("sl_sales").items()}
    known = store.parts(TOTALS)
    made = None if wide is None else store.folder(wide[0])
    new = {path: wide_pair_totals(wide[1]) if path.endswith(f"/{made}") else pair_totals(store.read_part("sl_sales", part))
           for path, part in folders.items() if path not in known}
    gone = set(known) - set(folders)
    if new or gone:
        store.write_parts(new, TOTALS, gone)
    return store.read(TOTALS)


def add_delivery(store: TableStore, sales: DataFrame, number: int, span: int = 12) -> DataFrame:
    """Add delivery ``number`` of conformed sales, and return the TRX columns of the latest ``span`` deliveries.

    A delivery is read once: one that is known already, or older than the span, is passed
    over. Its rows are kept in buckets of prescribers, so that later sums and lookups
    by prescriber, over any number of deliveries, move none of them.
    """
    known = store.numbers(ROLLING)
    latest = max(known | {number})
    columns = ["prescriber_id", "product_id", "month_num", "t_rx_unit", "t_rx_vol", "t_rx_dollar"]
    if number not in known and number > latest - span:
        store.add_number(sales.select(columns), ROLLING, number, "prescriber_id")
    for old in known:
        if old <= latest - span:
            store.drop_number(ROLLING, old)
    return store.read(ROLLING).where(F.col(NUMBER) > latest - span).select(columns)


def store_pack_totals(store: TableStore, sales: DataFrame, prescribers: DataFrame, districts: DataFrame) -> str:
    """Store totals per prescriber and pack in buckets of packs, and return the table's name.

    In place of the prescriber's id they have the ``specialty`` and all ``districts`` (one row of the given
    table each), so that reports on packs need neither look up prescribers nor shuffle the totals.
    """
    reached = districts.groupBy("prescriber_id").agg(F.collect_list(F.struct("district_code", "district_name")).alias("districts"))
    pairs = pair_totals(sales).drop("t_rx_unit", "t_rx_vol", "t_rx_dollar")
    placed = lookup_using(lookup_using(pairs, prescribers.select("prescriber_id", "specialty"), "prescriber_id"), reached, "prescriber_id")
    return store.write_buckets(placed.drop("prescriber_id"), "rolling_pack_totals", "product_id")[0]


def pack_totals(store: TableStore, table: str) -> DataFrame:
    """The rows of :func:`store_pack_totals` with the TRX columns of conformed sales."""
    return store.spark.table(table).select("*", *_years())
