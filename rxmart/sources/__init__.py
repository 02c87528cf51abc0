"""Readers for the raw extracts and other file formats, and table storage."""

from rxmart.sources.extracts import (
    BRONZE_TABLES,
    EXTRACT_SCHEMAS,
    load_bronze_input,
    load_extract,
    measure_column,
    normalize_header,
    normalize_headers,
)
from rxmart.sources.files import (
    scan_delimited,
    scan_delimited_text,
    scan_json_lines,
    scan_json_multiline,
)
from rxmart.sources.tables import TableStore

__all__ = [
    "BRONZE_TABLES", "EXTRACT_SCHEMAS", "load_bronze_input", "load_extract", "measure_column",
    "normalize_header", "normalize_headers", "scan_delimited", "scan_delimited_text",
    "scan_json_lines", "scan_json_multiline", "TableStore",
]
