"""Lenient text-to-type conversion for landing tables.

API leaves are all text. Landing tables declare four types, and a value that
does not fit its type becomes NULL on its own instead of failing the column:

- bigint when the text is an integral number (``7``, ``7.0``, ``1e3``);
- double when the text is a plain number (``NaN`` and ``1d`` are not);
- date when the text is a real ``yyyy-M-d`` date (``2024-3-2`` is, ``2024-02-30`` is not);
- string unchanged.

Spark runs with ANSI casts on; every conversion here uses ``try_`` forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

# A plain decimal number, optionally signed, with optional exponent and surrounding spaces.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The common case: digits, perhaps followed by a point and zeros.
PLAIN_INTEGER = r"^\s*[+-]?[0-9]+([.]0*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_long(text: Column | str) -> Column:
    """bigint when the text is an integral number, else NULL.

    Whether a number is integral is read off its digits, so no rounding can
    make it so. With an exponent, the digits behind the point that are not
    trailing zeros must all move in front of it.
    """
    t = _col(text)
    fraction = F.regexp_extract(t, r"[.]([0-9]*)", 1)
    mantissa = F.regexp_replace(F.regexp_extract(t, r"^\s*[+-]?([0-9.]+)", 1), "[.]", "")
    exponent = F.coalesce(F.regexp_extract(t, r"[eE]([+-]?[0-9]+)", 1).try_cast("int"), F.lit(0))
    behind = F.length(fraction) - exponent - (F.length(mantissa) - F.length(F.rtrim(mantissa, F.lit("0"))))
    whole = t.try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(t.rlike(PLAIN_INTEGER), whole).when(
        t.rlike(NUMERIC_TEXT) & ((behind <= 0) | mantissa.rlike("^0*$")), whole
    )


def text_to_double(text: Column | str) -> Column:
    """double when the text is a plain number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(NUMERIC_TEXT), F.trim(t).try_cast("double"))


def text_to_date(text: Column | str) -> Column:
    """date when the text is a real ``yyyy-M-d`` date, else NULL."""
    return F.try_to_date(_col(text), "yyyy-M-d")


def lenient_cast(text: Column | str, data_type: DataType) -> Column:
    """Convert text to one of the four landing types, NULL where it does not fit."""
    if isinstance(data_type, LongType):
        return text_to_long(text)
    if isinstance(data_type, DoubleType):
        return text_to_double(text)
    if isinstance(data_type, DateType):
        return text_to_date(text)
    if isinstance(data_type, StringType):
        return _col(text).cast("string")
    raise ValueError(f"no lenient conversion to {data_type.simpleString()}")

