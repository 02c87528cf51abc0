"""Text cleaning expressions for codes, names, ids and ZIPs.

Spark's ``trim`` removes only the space character (U+0020), so tabs and other
white space survive cleaning, and ``upper`` applies full Unicode case mapping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parent code that marks a root node in the geography extract.
ROOT_MARKER = "-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip outer spaces, keep case."""
    return F.trim(_col(c))


def clean_code(c: Column | str) -> Column:
    """Strip outer spaces and upper-case: codes, levels, states, specialties."""
    return F.upper(F.trim(_col(c)))


def clean_name(c: Column | str) -> Column:
    """Strip outer spaces, then upper-case the first letter of each space-separated word
    and lower-case the rest ("o'BRIEN" gives "O'brien")."""
    return F.initcap(F.trim(_col(c)))


def clean_id(c: Column | str) -> Column:
    """Identifier as trimmed text, case kept (pack ids, brand ids)."""
    return F.trim(_col(c).cast("string"))


def clean_zip(c: Column | str) -> Column:
    """Five-character ZIP: zero-padded on the left, or cut to the first five."""
    return F.lpad(F.trim(_col(c).cast("string")), 5, "0")


def root_marker_to_null(c: Column | str) -> Column:
    """NULL where the raw value is exactly the root marker, else the cleaned code.

    The test runs on the raw value, so a padded marker survives as '-'.
    """
    raw = _col(c)
    return F.when(raw == F.lit(ROOT_MARKER), F.lit(None).cast("string")).otherwise(clean_code(raw))
