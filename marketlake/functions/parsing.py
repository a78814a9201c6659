"""Parsing raw provider text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON number notation (sign, digits with optional fraction or a bare fraction, optional
# exponent), Infinity or -Infinity. Anything else is not a number: NaN, n/a,
# "-", empty text, thousands separators and surrounding or inner blanks included.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|-?Infinity"

# ISO-8601 date-time with seconds, optional fraction and a mandatory zone: Z or +hh:mm / -hh:mm.
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"


def _full_match(pattern: str) -> str:
    # \z anchors at the very end; $ would also accept a trailing newline.
    return rf"^(?:{pattern})\z"


def json_number(c: Column | str) -> Column:
    """Raw text to double when it is a JSON number or an infinity, else NULL.

    The pattern check comes first because a bare cast also accepts text such as
    ``" 5"``, ``"1d"`` or ``"0x1p3"``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_full_match(NUMBER_PATTERN)), c.try_cast("double"))


def normalize_symbol(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, then upper-case. NULL stays NULL.

    ``trim`` only removes blanks; ``(?U)\\s`` covers tabs, newlines and the other Unicode
    white space characters.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+\z", ""))


def iso_utc_timestamp(c: Column | str) -> Column:
    """ISO-8601 text with a zone to the UTC instant it names; NULL when it is not one.

    Impossible dates or clock times (February 30, hour 24, second 60) fail the cast and
    become NULL as well.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_full_match(TIMESTAMP_PATTERN)), c.try_cast("timestamp"))


def is_finite(c: Column | str) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or(c: Column | str, fallback: Column) -> Column:
    """The value when finite, else the fallback."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(c), c).otherwise(fallback)
