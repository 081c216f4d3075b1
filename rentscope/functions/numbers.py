"""Parsing of messy numeric text into whole numbers, as Column expressions.

Two roundings exist on purpose: workbook cells are rounded half to even when they are ingested,
while text parsed later in the models rounds halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.text import _col, strip_whitespace

# A plain decimal: optional sign, digits, optional fraction (no exponent, no thousands marks).
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Exact decimal used while rounding: 20 integer digits cover every bigint.
_EXACT = "decimal(38,18)"


def scrub_cell(c: Column | str, null_tokens: tuple[str, ...] = ("", "-")) -> Column:
    """Remove every ``$`` and ``,``, strip outer whitespace, and turn the null tokens into NULL."""
    cleaned = strip_whitespace(F.translate(_col(c), "$,", ""))
    return F.when(~cleaned.isin(*null_tokens), cleaned)


def is_plain_decimal(c: Column | str) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL)


def whole_number_half_even(c: Column | str) -> Column:
    """A plain decimal rounded half to even (412.5 to 412, 413.5 to 414) as bigint, else NULL."""
    text = _col(c)
    exact = text.try_cast(_EXACT)
    return F.when(is_plain_decimal(text), F.bround(exact, 0).try_cast("bigint"))


def whole_number(c: Column | str) -> Column:
    """Text as a whole number with halves rounded away from zero (12.5 to 13, -12.5 to -13).

    Outer whitespace is ignored; anything that is not a plain decimal ('n.p.', '4+', '') is NULL.
    """
    text = strip_whitespace(_col(c).cast("string"))
    exact = text.try_cast(_EXACT)
    return F.when(is_plain_decimal(text), F.round(exact, 0).try_cast("bigint"))


def plain_decimal(c: Column | str) -> Column:
    """A number's text as its shortest decimal, without exponent: 1.0E-7 to 0.0000001, 100.0 to 100."""
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", i)

    digits, power = F.concat(part(2), F.regexp_replace(part(3), r"0+$", "")), part(4).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.when(F.length(digits) <= power + 1, F.rpad(digits, power + 1, F.lit("0"))).otherwise(
        F.concat(F.left(digits, power + 1), F.lit("."), F.substr(digits, power + 2)))
    short = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(F.contains(text, F.lit("E")), F.concat(part(1), F.when(power < 0, small).otherwise(large))).otherwise(short)
