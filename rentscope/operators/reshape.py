"""Wide-to-long reshaping that keeps NULL cells, so every series has all its periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_keep_nulls(
    df: DataFrame, ids: Sequence[str], values: Sequence[str], name_col: str, value_col: str
) -> DataFrame:
    """One row per (input row, value column); NULL cells are kept (SQL ``UNPIVOT`` would drop
    them by default). All value columns must share one type."""
    return df.unpivot(list(ids), list(values), name_col, value_col)


def series_partitions(*sheets: DataFrame, rows_each: int = 50_000) -> int:
    """How many partitions suit the largest of these wide sheets once it is unpivoted: few for a small
    one, and so many for a large one that each partition's long rows fit in a task's memory."""
    rows = max(sheet.count() for sheet in sheets)
    at_once = min(sheets[0].sparkSession.sparkContext.defaultParallelism, rows // 1_000)
    return max(2, at_once, rows // rows_each)


def unpivot_in_place(df: DataFrame, ids: Sequence[str], values: Mapping[str, Column], name_col: str, value_col: str) -> DataFrame:
    """``unpivot_keep_nulls`` that leaves rows where they are and lets Spark know it, so grouping by ``ids`` they are partitioned by moves none.

    ``values`` gives the name that each value column's rows get."""
    cells = F.array(*(F.struct(name.alias(name_col), F.col(f"`{c}`").alias(value_col)) for c, name in values.items()))
    return df.select(*ids, F.explode(cells).alias("_cell")).select(*ids, f"_cell.{name_col}", f"_cell.{value_col}")


def repeat_rows(df: DataFrame, copies: Column | str, drop: bool = True) -> DataFrame:
    """Emit each row ``copies`` times (a NULL or non-positive count gives one row)."""
    n = F.col(copies) if isinstance(copies, str) else copies
    out = df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest(F.coalesce(n, F.lit(1)), F.lit(1)))))
    out = out.drop("_copy")
    if drop and isinstance(copies, str):
        out = out.drop(copies)
    return out
