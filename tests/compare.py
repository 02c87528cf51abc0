"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

EXTRACTS = ("geo_hierarchy", "market_definition", "prescriber_address", "prescriber", "product_master",
            "rx_sales", "zip_to_terr")


def duck(data_dir: str, tables=EXTRACTS) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], label: str = "") -> None:
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} Spark rows vs {len(duck_rows)} DuckDB rows"
    left, right = sorted(spark_rows, key=_key), sorted(duck_rows, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)), f"{label}: row {i} differs:\n{a}\n{b}"
