"""Delimited and JSON readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxmart.sources.extracts import EXTRACT_SCHEMAS, normalize_header, normalize_headers


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any quoted field of delimited text spans lines: some line then has an odd number of quotes."""
    return not spark.read.text(path).where("regexp_count(value, '\"') % 2 = 1").isEmpty()


def _delimited(spark: SparkSession, path: str, sep: str, line_breaks: bool | None) -> DataFrameReader:
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, path)
    return (spark.read.option("header", "true").option("sep", sep).option("multiLine", str(line_breaks).lower())
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("quote", '"').option("escape", '"').option("mode", "FAILFAST")
            # Only unquoted empty fields are NULL: no real value is a lone NUL character.
            .option("nullValue", "\u0000"))


def scan_delimited(spark: SparkSession, path: str, sep: str = "|", infer: bool = True,
                   line_breaks: bool | None = None) -> DataFrame:
    """Read headed delimited text, inferring types, with normalised column names.

    Inference costs an extra pass over the files; prefer
    :func:`scan_delimited_text` plus casts by name for known extracts, which
    also explains ``line_breaks``.
    """
    return normalize_headers(_delimited(spark, path, sep, line_breaks).option("inferSchema", str(infer).lower()).csv(path))


def scan_delimited_text(spark: SparkSession, path: str, sep: str = "|", schema: StructType | str | None = None,
                        line_breaks: bool | None = None) -> DataFrame:
    """Read headed delimited text with every column a string.

    An empty field reads as NULL and a quoted empty field (``""``) as the empty
    string. Fields may be quoted and hold the separator, quotes (doubled) or
    line breaks. Outer spaces are kept. When ``schema`` is given it must list
    the columns in file order.

    A large file is split over many tasks unless quoted fields hold line breaks;
    then each file is one task. Whether they do is looked up in a first parallel
    pass over the lines; state ``line_breaks`` to save that pass.
    """
    reader = _delimited(spark, path, sep, line_breaks)
    return (reader.schema(schema) if schema is not None else reader).csv(path)


# File names of the delimited feed.
TEXT_FILES = {
    "geo_hierarchy": "GeoHiery.txt", "market_definition": "MarketDefinition.txt",
    "prescriber_address": "PrescriberAddress.txt", "prescriber": "Prescriber.txt", "product_master": "ProductMaster.txt",
    "rx_sales": "Sales.txt", "zip_to_terr": "Zip_To_Terr.txt",
}


def load_text_extracts(spark: SparkSession, folder: str, line_breaks: bool | None = None) -> dict[str, DataFrame]:
    """The seven raw extracts from pipe-separated text, with normalised names and their declared types."""
    found = {}
    for extract, file in TEXT_FILES.items():
        text = normalize_headers(scan_delimited_text(spark, f"{folder}/{file}", line_breaks=line_breaks))
        found[extract] = text.select(*(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(EXTRACT_SCHEMAS[extract])))
    return found


def scan_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read one JSON object per line into the given columns; a malformed line fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON documents that span lines (each file one object or an array of objects); malformed ones fail the read."""
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)


def header_names(spark: SparkSession, path: str, sep: str = "|") -> list[str]:
    """Column names as written in the header of a delimited file, unchanged."""
    return spark.read.option("header", "true").option("sep", sep).option("inferSchema", "false").csv(path).columns


def header_report(spark: SparkSession, files: dict[str, str], sep: str = "|") -> DataFrame:
    """One row per (table_name, position) of each file's header: the header text
    as read and its normalised column name."""
    rows = [(table, pos, raw, normalize_header(raw))
            for table, path in files.items()
            for pos, raw in enumerate(header_names(spark, path, sep), start=1)]
    return spark.createDataFrame(rows, "table_name string, position int, raw_name string, name string")
