"""Dwelling labels such as ``Flat 2`` or ``All dwellings`` split into type, bedrooms and scope."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.numbers import whole_number
from rentscope.functions.text import _col, title_case

# Labels that are not "type bedrooms" pairs; compared in lower case after trimming.
SUBTOTAL_LABEL = "all dwellings"
WHOLE_LABELS = ("all dwellings", "other")


def dwelling_type(label: Column | str) -> Column:
    """Title case for the subtotal and ``Other``; else the text before the first single space,
    case kept."""
    t = F.trim(_col(label))
    return F.when(F.lower(t).isin(*WHOLE_LABELS), title_case(t)).otherwise(
        F.split_part(t, F.lit(" "), F.lit(1))
    )


def bedrooms(label: Column | str) -> Column:
    """The second space-separated part as a whole number; NULL for whole labels, ``4+`` or a
    missing part."""
    t = F.trim(_col(label))
    return F.when(~F.lower(t).isin(*WHOLE_LABELS), whole_number(F.split_part(t, F.lit(" "), F.lit(2))))


def dwelling_scope(label: Column | str) -> Column:
    """``All`` for the subtotal label, ``Detailed`` for anything else, NULL included."""
    t = F.lower(F.trim(_col(label)))
    return F.when(t == SUBTOTAL_LABEL, F.lit("All")).otherwise(F.lit("Detailed"))
