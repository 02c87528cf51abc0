"""Multi-column unpivot of period columns into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_periods(df: DataFrame, ids: Sequence[str], periods: Mapping[str, Sequence[str]],
                    measures: Sequence[str], period_col: str) -> DataFrame:
    """Turn one row with a group of measure columns per period into one row per period.

    ``periods`` maps a period label to its source columns, in the order of
    ``measures``. Every input row yields one row per period, also when all its
    cells are NULL (``INCLUDE NULLS``). Spark plans this as a single ``Expand``
    over one scan, and unused measures are pruned from the scan. The period
    label comes out as a string.
    """
    spark = df.sparkSession
    labels = ", ".join(
        "(" + ", ".join(_q(c) for c in cols) + f") AS {_q(label)}" for label, cols in periods.items())
    select_ids = ", ".join(_q(c) for c in ids)
    value_cols = ", ".join(_q(m) for m in measures)
    query = (f"SELECT {select_ids}, {_q(period_col)}, {value_cols} FROM {{src}} "
             f"UNPIVOT INCLUDE NULLS (({value_cols}) FOR {_q(period_col)} IN ({labels}))")
    return spark.sql(query, src=df)


def unpivot_all_periods(df: DataFrame, ids: Sequence[str], periods: Mapping[str, Sequence[str]],
                        measures: Sequence[str], period_col: str) -> DataFrame:
    """The rows of :func:`unpivot_periods`, for readers that need every measure, such as stores of the whole table.

    Spark generates no code for an ``Expand`` over more than 100 columns. Here the periods of each measure
    become one array, from which every output row takes its value, so that all later steps run as generated code.
    """
    arrays = [f"array({', '.join(_q(cols[i]) for cols in periods.values())}) AS {_q(measure)}" for i, measure in enumerate(measures)]
    labels = ", ".join(f"'{label}'" for label in periods)
    rows = df.selectExpr(*map(_q, ids), *arrays).selectExpr("*", f"posexplode(array({labels})) AS (period_number, {_q(period_col)})")
    return rows.selectExpr(*map(_q, ids), _q(period_col), *(f"{_q(m)}[period_number] AS {_q(m)}" for m in measures))
