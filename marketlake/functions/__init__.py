"""Column expressions shared by the operators."""

from marketlake.functions.casts import guarded_cast, nan_to_null
from marketlake.functions.dates import date_bounds, month_start, year_range
from marketlake.functions.text import (
    DECIMAL_TEXT,
    ISO_DATE_TEXT,
    MISSING_MARKER,
    is_decimal_text,
    is_iso_date_text,
    is_missing_marker,
    normalized_status,
    strip_delisted_suffix,
)

__all__ = [
    "guarded_cast", "nan_to_null", "date_bounds", "month_start", "year_range",
    "DECIMAL_TEXT", "ISO_DATE_TEXT", "MISSING_MARKER", "is_decimal_text", "is_iso_date_text",
    "is_missing_marker", "normalized_status", "strip_delisted_suffix",
]
