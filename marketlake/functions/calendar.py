"""Calendar attributes and keys derived from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# fact_id is the digits of crypto_key followed by the eight digits of date_key.
FACT_ID_SHIFT = 100_000_000


def date_key(d: Column | str) -> Column:
    """A date (or a timestamp, taken in the session's UTC zone) as the integer yyyyMMdd."""
    d = F.col(d) if isinstance(d, str) else d
    day = F.to_date(d)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def fact_id(crypto_key: Column | str, date_key_col: Column | str) -> Column:
    """crypto_key digits followed by date_key digits, in 64-bit integers."""
    ck = F.col(crypto_key) if isinstance(crypto_key, str) else crypto_key
    dk = F.col(date_key_col) if isinstance(date_key_col, str) else date_key_col
    return ck.cast("long") * F.lit(FACT_ID_SHIFT) + dk.cast("long")


def calendar_columns(d: Column | str) -> list[Column]:
    """The ten date-dimension columns for a date.

    The week is the ISO-8601 week number while the year stays the calendar year, so
    2024-12-30 is year 2024, week 1. Month and day names are full English names.
    """
    d = F.col(d) if isinstance(d, str) else d
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]
