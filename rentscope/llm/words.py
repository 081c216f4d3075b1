"""Word splitting with Spark's own functions, shared by the operators that run without Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every ASCII character that is neither a digit nor a lower-case letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The one character outside ASCII whose Unicode lower case is an ASCII letter by itself.
_KELVIN_SIGN = "\u212a"


def lower_ascii_letters(text: Column) -> Column:
    """``text`` in lower case, such that no other character turns into an ASCII letter.

    Letters outside ASCII are lowered too, which changes neither where words begin and end nor
    whether a word equals an ASCII one. Texts with a Kelvin sign take the slower exact path."""
    exact = F.translate(text, _UPPER, _UPPER.lower())
    return F.when(F.contains(text, F.lit(_KELVIN_SIGN)), exact).otherwise(F.lower(text))


def word_array(text: Column) -> Column:
    """Lower-case words of a text in order; a null or empty text has none."""
    return F.array_remove(F.split(lower_ascii_letters(F.coalesce(text, F.lit(""))), SEPARATORS), "")
