"""Access to the raw and conformed tables of one data set.

:class:`Conformed` builds each conformed table lazily from the raw extracts in
a folder, or reads it from a table store when the tables have been stored.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rxmart.plans import conform
from rxmart.sources.extracts import load_bronze_input


class Conformed:
    """Conformed tables derived from raw extract DataFrames."""

    def __init__(self, raw: dict[str, DataFrame]):
        self.raw = raw

    @classmethod
    def from_extracts(cls, spark: SparkSession, data_dir: str) -> Conformed:
        """Raw extracts read lazily from ``data_dir``; only those used are scanned."""
        return _LazyConformed(spark, data_dir)

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> Conformed:
        """Conformed tables given directly (for example as stored), keyed by attribute
        name: geo, geo_resolved, markets, products, prescribers, addresses, zip_terr, sales."""
        c = cls({})
        for attr, df in tables.items():
            if not isinstance(getattr(cls, attr, None), cached_property):
                raise KeyError(f"not a conformed table: {attr}")
            c.__dict__[attr] = df
        return c

    @cached_property
    def geo(self) -> DataFrame:
        return conform.sl_geo_hierarchy(self.raw["geo_hierarchy"])

    @cached_property
    def geo_resolved(self) -> DataFrame:
        return conform.sl_geo_hierarchy_resolved(self.geo)

    @cached_property
    def markets(self) -> DataFrame:
        return conform.sl_market_definition(self.raw["market_definition"])

    @cached_property
    def products(self) -> DataFrame:
        return conform.sl_product_master(self.raw["product_master"], self.markets)

    @cached_property
    def prescribers(self) -> DataFrame:
        return conform.sl_prescriber(self.raw["prescriber"])

    @cached_property
    def addresses(self) -> DataFrame:
        return conform.sl_prescriber_address(self.raw["prescriber_address"])

    @cached_property
    def zip_terr(self) -> DataFrame:
        return conform.sl_zip_to_terr(self.raw["zip_to_terr"])

    @cached_property
    def sales(self) -> DataFrame:
        return conform.sl_sales(self.raw["rx_sales"])


class _RawExtracts(dict):
    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self.spark, self.data_dir = spark, data_dir

    def __missing__(self, extract: str) -> DataFrame:
        df = load_bronze_input(self.spark, self.data_dir, extract)
        self[extract] = df
        return df


class _LazyConformed(Conformed):
    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(_RawExtracts(spark, data_dir))
