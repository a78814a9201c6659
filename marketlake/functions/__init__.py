"""Column expressions: parsing, normalization, calendar parts and imputation.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from .calendar import calendar_columns, date_key, fact_id
from .parsing import (
    finite_or,
    is_finite,
    iso_utc_timestamp,
    json_number,
    normalize_symbol,
    NUMBER_PATTERN,
    TIMESTAMP_PATTERN,
)

__all__ = [
    "finite_or",
    "calendar_columns",
    "date_key",
    "fact_id",
    "is_finite",
    "iso_utc_timestamp",
    "json_number",
    "normalize_symbol",
    "NUMBER_PATTERN",
    "TIMESTAMP_PATTERN",
]
