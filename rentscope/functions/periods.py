"""Quarter labels: wide column names such as ``mar_2021`` to ``2021-Q1`` and a start date."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.text import _col

# Month abbreviation of a quarter's last month, and the quarter number it stands for.
QUARTER_OF_MONTH = {"MAR": 1, "JUN": 2, "SEP": 3, "DEC": 4}

# How a wide period column is named: a month abbreviation, an underscore and a year.
PERIOD_COLUMN = re.compile(r"^[A-Za-z]{3}_[0-9]{4}$")


def quarter_number(period: Column | str) -> Column:
    month = F.upper(F.left(_col(period), F.lit(3)))
    expr = None
    for name, q in QUARTER_OF_MONTH.items():
        expr = F.when(month == name, F.lit(q)) if expr is None else expr.when(month == name, F.lit(q))
    return expr


def quarter_label(period: Column | str) -> Column:
    """``MAR_2021`` (any case) to ``2021-Q1``; an unknown month gives NULL."""
    return F.concat(F.right(_col(period), F.lit(4)), F.lit("-Q"), quarter_number(period).cast("string"))


def column_quarter(column: str) -> str | None:
    """The ``quarter_label`` of a period column's name, or None for any other name."""
    quarter = QUARTER_OF_MONTH.get(column[:3].upper())
    return f"{column[-4:]}-Q{quarter}" if quarter and PERIOD_COLUMN.match(column) else None


def quarter_start_date(period: Column | str) -> Column:
    """First day of the quarter: ``MAR_2021`` to 2021-01-01, ``DEC_2025`` to 2025-10-01."""
    year = F.right(_col(period), F.lit(4)).try_cast("int")
    q = quarter_number(period)
    return F.when(year.isNotNull() & q.isNotNull(), F.make_date(year, q * 3 - 2, F.lit(1)))


def label_year(quarter: Column | str) -> Column:
    """Year from the first four characters of a quarter label, as bigint."""
    return F.left(_col(quarter), F.lit(4)).try_cast("bigint")


def label_start_date(quarter: Column | str) -> Column:
    """First day of a ``YYYY-Qn`` quarter label."""
    year = F.left(_col(quarter), F.lit(4)).try_cast("int")
    q = F.right(_col(quarter), F.lit(1)).try_cast("int")
    return F.when(year.isNotNull() & q.between(1, 4), F.make_date(year, q * 3 - 2, F.lit(1)))


def quarter_index(quarter: Column | str, base_year: int = 2021) -> Column:
    """Quarters since Q1 of ``base_year``: 2021-Q1 is 0 and 2026-Q1 is 20."""
    year = F.left(_col(quarter), F.lit(4)).try_cast("int")
    q = F.right(_col(quarter), F.lit(1)).try_cast("int")
    return (year - base_year) * 4 + (q - 1)


def period_columns(columns: list[str], id_columns: tuple[str, ...] = ("suburb", "dwelling")) -> list[str]:
    """The wide table's period columns: every column except the id columns, in file order."""
    ids = {c.lower() for c in id_columns}
    return [c for c in columns if c.lower() not in ids]


def quarter_labels(first_year: int = 2021, last_year: int = 2026, last_quarter: int = 1) -> list[str]:
    """``YYYY-Qn`` labels in calendar order, from Q1 of ``first_year`` to ``last_quarter``."""
    return [f"{y}-Q{q}" for y in range(first_year, last_year + 1) for q in range(1, 5)
            if not (y == last_year and q > last_quarter)]
