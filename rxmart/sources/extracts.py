"""The seven raw extracts: names, declared column types and loaders.

Extracts arrive as Parquet files named ``<extract>.parquet`` in one folder.
They are read with their declared schema (no inference pass), so identifiers,
codes and ZIPs stay text and ``007`` never turns into ``7``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONTHS = range(1, 13)
# Prescription kinds (new, refill, total) and the metrics recorded for each,
# in the column order of the wide sales extract.
KINDS = ("NRX", "RRX", "TRX")
METRICS = (("UNIT", "int"), ("VOL", "int"), ("DOLLAR", "double"))


def measure_column(month: int, kind: str, metric: str) -> str:
    """Wide sales column name, e.g. ``MONTH_3_TRX_DOLLAR``."""
    return f"MONTH_{month}_{kind}_{metric}"


_SALES_MEASURES = ", ".join(
    f"{measure_column(m, k, name)} {typ}" for m in MONTHS for k in KINDS for name, typ in METRICS)

EXTRACT_SCHEMAS: dict[str, str] = {
    "geo_hierarchy": "geo_code string, geo_level string, geo_name string, parent_id string",
    "market_definition": "MKT_CD string, MKT_NM string",
    "prescriber_address": ("person_code string, address_1 string, address_2 string, city string, "
                           "state string, zip_code string"),
    "prescriber": ("prescriber_id string, first_name string, last_name string, "
                   "preffered_name string, person_specialty string"),
    "product_master": ("market_cd string, prd_pack_id string, product_name string, strength string, "
                       "brand_id bigint, brand_name string, prod_mnf string"),
    "rx_sales": "psbr_id string, prod_id string, " + _SALES_MEASURES,
    "zip_to_terr": "zip_code string, territory_id string",
}

# Bronze table name for each extract.
BRONZE_TABLES: dict[str, str] = {
    "geo_hierarchy": "bs_geo_hierarchy",
    "market_definition": "bs_market_definition",
    "prescriber_address": "bs_prescriber_address",
    "prescriber": "bs_prescriber",
    "product_master": "bs_product_master",
    "rx_sales": "bs_sales",
    "zip_to_terr": "bs_zip_to_terr",
}


def normalize_header(name: str) -> str:
    """Strip outer spaces and turn each inner space into '_'; case is kept."""
    return name.strip(" ").replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header` in one projection."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def load_extract(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    """Read one raw extract with its declared column types."""
    schema = StructType.fromDDL(EXTRACT_SCHEMAS[extract])
    return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{extract}.parquet"))


def load_bronze_input(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    """An extract as the bronze layer stores it: every row kept, names normalised."""
    return normalize_headers(load_extract(spark, data_dir, extract))
