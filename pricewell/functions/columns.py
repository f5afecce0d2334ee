"""Column expressions used across the operators. All of them are built-in
Spark expressions, so they run inside whole-stage code generation."""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number after trimming: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent; or an infinity.
DECIMAL_NUMBER = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)$"


def trimmed(c: Column) -> Column:
    """The text without leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_number(c: Column) -> Column:
    """A text cell as a double, or NULL when it is NULL, NaN or not a number.

    Thousands separators make a cell unparseable ('1,234.50' is missing), while
    infinities, zero, negatives and exponents are numbers.
    """
    text = trimmed(c)
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value), value)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is NULL or zero."""
    return F.try_divide(num, den)


def simple_return(close: Column, base: Column) -> Column:
    """close / base - 1, NULL when the base close is missing or zero."""
    return F.try_divide(close, base) - F.lit(1.0)


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half away from zero at ``places`` decimals.

    Spark rounds the shortest decimal form of the double; NaN and infinities
    pass through unchanged.
    """
    return F.round(c, places)


@lru_cache(maxsize=1)
def _unicode_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit that is not ASCII, and its ASCII value.

    Built from the Unicode database by rule (category Nd), so that numbers
    written in any script's digits convert to the value Python's float() gives.
    """
    every = "".join(map(chr, range(0x80, sys.maxunicode + 1)))
    src = "".join(re.findall(r"\d", every))
    dst = "".join(str(unicodedata.decimal(ch)) for ch in src)
    return src, dst


def ascii_digits(c: Column) -> Column:
    """Rewrite every Unicode decimal digit to its ASCII digit."""
    src, dst = _unicode_digit_tables()
    return F.translate(c, src, dst)


def printed(value: Column, decimals: Column) -> Column:
    """A double printed to ``decimals`` places from its exact binary value."""
    return F.replace(F.call_function("format_number", value, decimals), F.lit(","), F.lit(""))
