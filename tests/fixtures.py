"""Small raw extracts built in the tests, with deliberately dirty rows:
padded and mixed-case codes, NULL keys, repeated keys, a dangling parent,
a rootless territory, a shared ZIP and an unknown pack. All values are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxmart.sources.extracts import EXTRACT_SCHEMAS, KINDS, METRICS, MONTHS, measure_column

GEO = [
    ("US", "NATION", "Country", "-"),
    ("r1 ", "REGN", " East ", "us"),
    ("D1", "DIST", "Harbor", "R1"),
    ("D2", "DIST", "Ridge", "R9"),
    ("t1", "TERR", "Harbor North", "d1"),
    ("T2", "TERR", "Harbor South", "D1"),
    ("T3", "TERR", "Ridge One", "D2"),
    ("T4", "TERR", "Lost", "D9"),
    ("T5", "TERR", "Rootless", "-"),
    ("T6", "terr", "Lowercase", "D1"),
    (None, "TERR", "No Code", "D1"),
]
MARKETS = [("m1", "cardio"), ("M1 ", "Cardio"), ("M2", "Neuro"), ("M3", None), (None, "Ghost")]
PRODUCTS = [
    ("m1", "101", "Alpha 10", "10MG", 1, "alpha", "acme"),
    ("M1", "101", "Alpha 10", "10MG", 1, "Alpha", "Acme"),
    ("M1", "102", "Beta 5", "5MG", 2, "Beta", "Zenith"),
    ("M2", "201", "Gamma 1", "1MG", 3, "Gamma", "Acme"),
    ("M3", "301", "Delta 2", "2MG", 4, None, "Zenith"),
    ("M1", None, "No Id", "5MG", 2, "Beta", "Zenith"),
]
PRESCRIBERS = [
    ("p1", "ANN", "o'BRIEN", "ann", "card"),
    ("P1", "Ann", "O'brien", "Ann", "CARD"),
    ("P2", "bo", "li-WONG", None, "neur"),
    ("P3", "cy", "diaz", "cy", None),
    ("P5", "di", "park", None, "card"),
    (None, "No", "Id", None, "CARD"),
]
ADDRESSES = [
    ("p1", "1 Main St", None, "SPRINGFIELD", "ma", "01101"),
    ("P2", "2 Oak Ave", "Suite 4", "springfield", "MA", "1102"),
    ("P3", "3 Elm Rd", None, "Springfield", "IL", "62701"),
    ("P4", "4 Main St", None, "Springfield", "MA", "1101"),
    ("P5", "5 Bay St", None, "Salem", "MA", None),
]
ZIPS = [("01101", "t1"), ("1101", "T1"), ("01102", "T2"), ("01102", "T3"), ("62701", "T4"), ("99999", None)]
# (prescriber, pack, {month: (TRX units, volume, dollars)})
SALES = [
    ("P1", "101", {1: (10, 100, 50.00), 4: (20, 200, 100.00)}),
    ("p2", "102", {3: (30, 150, 90.00), 12: (40, 200, 120.00)}),
    ("P3", "201", {7: (5, 5, 25.00)}),
    ("P4", "101", {1: (15, 150, 150.00)}),
    ("P5", "301", {2: (8, 16, 4.00)}),
    ("P1", "999", {6: (2, 2, 0.00)}),
    (None, "101", {1: (99, 99, 99.00)}),
]


def schema(extract: str) -> StructType:
    return StructType.fromDDL(EXTRACT_SCHEMAS[extract])


def wide_row(psbr, prod, trx: dict[int, tuple], other: dict | None = None) -> tuple:
    """A wide sales row with the given TRX cells (and optional other cells) filled."""
    cells = []
    for m in MONTHS:
        for k in KINDS:
            for i, (metric, _) in enumerate(METRICS):
                name = measure_column(m, k, metric)
                if other and name in other:
                    cells.append(other[name])
                elif k == "TRX" and m in trx:
                    v = trx[m][i]
                    cells.append(float(v) if metric == "DOLLAR" else int(v))
                else:
                    cells.append(None)
    return (psbr, prod, *cells)


def golden_raw(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "geo_hierarchy": spark.createDataFrame(GEO, schema("geo_hierarchy")),
        "market_definition": spark.createDataFrame(MARKETS, schema("market_definition")),
        "product_master": spark.createDataFrame(PRODUCTS, schema("product_master")),
        "prescriber": spark.createDataFrame(PRESCRIBERS, schema("prescriber")),
        "prescriber_address": spark.createDataFrame(ADDRESSES, schema("prescriber_address")),
        "zip_to_terr": spark.createDataFrame(ZIPS, schema("zip_to_terr")),
        "rx_sales": spark.createDataFrame([wide_row(*s) for s in SALES], schema("rx_sales")),
    }
