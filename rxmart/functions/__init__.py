"""Column expressions used across the jobs."""

from rxmart.functions.measures import (
    dollars_to_double,
    exact_dollars,
    month_to_quarter,
    percent_of,
    sum_dollars,
)
from rxmart.functions.text import (
    clean_code,
    clean_id,
    clean_name,
    clean_text,
    clean_zip,
    root_marker_to_null,
)

__all__ = [
    "clean_code", "clean_id", "clean_name", "clean_text", "clean_zip", "root_marker_to_null",
    "dollars_to_double", "exact_dollars", "month_to_quarter", "percent_of", "sum_dollars",
]
