"""Checks and rewrites of text fields as the sources send them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the series API writes it: optional sign, digits with at most one point,
# optional exponent; no blanks, thousands separators or words such as NaN.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date written YYYY-MM-DD.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# The API's marker for a missing value.
MISSING_MARKER = "."

# Suffix appended to an exchange ticker once the security is delisted.
DELISTED_SUFFIX = "_old"


def is_decimal_text(c: Column) -> Column:
    """True when ``c`` is decimal number text; NULL text gives NULL."""
    return c.rlike(DECIMAL_TEXT)


def is_iso_date_text(c: Column) -> Column:
    """True when ``c`` is a real calendar date written YYYY-MM-DD (9999-12-31 included)."""
    return c.rlike(ISO_DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def is_missing_marker(c: Column) -> Column:
    return c.eqNullSafe(F.lit(MISSING_MARKER))


def strip_delisted_suffix(c: Column) -> Column:
    """Remove one trailing delisted suffix; anything else stays as it is (case-sensitive)."""
    return F.when(c.endswith(DELISTED_SUFFIX),
                  F.substring(c, F.lit(1), F.length(c) - len(DELISTED_SUFFIX))).otherwise(c)


def normalized_status(c: Column) -> Column:
    """Run-log status with surrounding blanks removed and lower-cased."""
    return F.lower(F.trim(c))
