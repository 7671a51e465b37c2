"""Parsing of the text forms found in raw sales files.

Raw files are typed by hand and nothing is cleaned upstream, so every parser
turns an unreadable value into NULL and keeps the row; the ``try_`` functions
make this hold with ANSI mode on as well as off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a sale date in the raw files: two-digit day, two-digit month,
# four-digit year, separated by dots.
DATE_TEXT_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
DATE_TEXT_FORMAT = "dd.MM.yyyy"
# A plain integer field: optional minus sign and ASCII digits only.
PLAIN_INT_PATTERN = r"^-?[0-9]+$"
# A decimal number as typed: optional sign, digits with an optional fraction,
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year(text: Column | str) -> Column:
    """``dd.MM.yyyy`` text to a date; anything else, or an impossible day, is NULL.

    Unpadded (``3.1.2021``), ISO, blank-padded and impossible dates
    (``31.02.2022``) all give NULL.
    """
    t = _col(text)
    return F.when(
        t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, DATE_TEXT_FORMAT)
    )


def format_day_month_year(d) -> str:
    """The exact raw text a valid date has, for pushing date filters to the scan."""
    return d.strftime("%d.%m.%Y")


def parse_units(text: Column | str) -> Column:
    """Units text to int: blanks trimmed, whole numbers only (``'1.0'`` is 1).

    Empty, ``n/a``, ``NULL``, fractional and out-of-range values are NULL.
    """
    t = F.trim(_col(text))
    plain = F.when(t.rlike(PLAIN_INT_PATTERN), t.try_cast("int"))
    num = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))
    whole = (num == F.floor(num)) & num.between(_INT_MIN, _INT_MAX)
    # Most values are plain integers; the decimal reading runs only for the rest.
    return F.coalesce(plain, F.when(whole, num.cast("int")))


def parse_plain_int(text: Column | str, type_name: str = "bigint") -> Column:
    """A field that is a plain integer, as ``type_name``; else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INT_PATTERN), t.try_cast(type_name))


def parse_price_text(text: Column | str) -> Column:
    """A price field read as a decimal number rounded to cents, else NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(12,2)"))


def price_to_cents(price: Column | str) -> Column:
    """A 32-bit float price as ``decimal(12,2)``, rounded half away from zero.

    The float is widened exactly and rounded once, so money sums are exact
    from here on. Values too large for the type become NULL.
    """
    return _col(price).try_cast("decimal(12,2)")


def float_price_cents(price: Column | str) -> Column:
    """A 32-bit float price in whole cents (bigint), rounded half away from zero.

    Equal to ``price_to_cents`` times 100, computed with double arithmetic:
    a float times 100 is exact in a double, so rounding it is exact too.
    Prices of 10^10 or more, NaN and infinities are NULL, as the decimal
    type cannot hold them.
    """
    p = _col(price).cast("double")
    return F.when(F.abs(p) < 1e10, (F.signum(p) * F.floor(F.abs(p) * 100 + 0.5)).cast("bigint"))


def strip_trailing_cr(text: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    t = _col(text)
    return F.when(t.endswith("\r"), t.substr(F.lit(1), F.length(t) - 1)).otherwise(t)
