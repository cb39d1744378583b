"""Locale-aware number parsing and PostgreSQL-compatible number rendering.

Three money spellings occur in the feeds and each has its own parser:

* ``comma_decimal``  -- strict: every comma becomes a point, nothing else; a
  thousands separator (``1.234,56``) is therefore rejected.
* ``grouped_money``  -- dots are thousands separators, the comma is decimal.
* ``lenient_money``  -- decides per value: both separators means dots group,
  a lone comma is decimal, otherwise the text is read as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# What a float parser accepts besides plain numbers: an exponent.
FLOAT_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(text: Column | str) -> Column:
    return _col(text).rlike(PLAIN_NUMBER)


def comma_as_point(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit(","), F.lit("."))


def comma_decimal(c: Column | str) -> Column:
    """Strict decimal-comma parse to double; '' and NULL give NULL, bad text gives NULL.

    Use :func:`comma_decimal_rejected` to find the values this parser refuses.
    """
    text = comma_as_point(c)
    return F.when(is_plain_number(text), F.trim(text).cast("double"))


def comma_decimal_rejected(c: Column | str) -> Column:
    """True for a non-empty value that the strict parser refuses."""
    c = _col(c)
    return c.isNotNull() & (c != "") & ~is_plain_number(comma_as_point(c))


def grouped_money(c: Column | str, data_type: str = "decimal(12,2)") -> Column:
    """'1.234,56' -> 1234.56: delete dots, read the comma as decimal point."""
    text = comma_as_point(F.replace(_col(c), F.lit("."), F.lit("")))
    return F.when(is_plain_number(text), F.trim(text).cast(data_type))


def lenient_money(c: Column | str) -> Column:
    """Bank 3 amounts: '1.234,56', '1234,56' and '1234.56' all read 1234.56; junk is NULL."""
    c = _col(c)
    has_dot = c.contains(".")
    has_comma = c.contains(",")
    text = (
        F.when(has_dot & has_comma, comma_as_point(F.replace(c, F.lit("."), F.lit(""))))
        .when(has_comma, comma_as_point(c))
        .otherwise(c)
    )
    return F.when(text.rlike(FLOAT_NUMBER), F.trim(text).cast("double"))


def shortest_decimal_text(c: Column | str) -> Column:
    """Render a double the way PostgreSQL prints it in text: 8 not 8.0, 150.5, 0.01.

    The value goes through decimal(38,18) (which keeps the shortest round-trip
    digits), then trailing zeros and a dangling point are removed.  Magnitudes
    from 1e20 fall back to Spark's own rendering.
    """
    c = _col(c)
    fixed = c.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), r"\.$", "")
    return F.when(c.isNull(), F.lit(None)).when(
        fixed.isNotNull(), F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
    ).otherwise(c.cast("string"))
