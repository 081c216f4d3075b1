"""Join operators used by the models.

Matches against a list are done with a pre-aggregated count per key instead of the list's raw
rows: the build side then has one row per key, and each input row carries how many copies the
join would have made. Copies are expanded once, at the end of a plan, or never when the consumer
only needs distinct rows. Spark chooses the join strategy from the sides' measured sizes
(broadcast while the side is under ``spark.sql.autoBroadcastJoinThreshold``, sort-merge beyond),
and adaptive execution splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: Column, name: str = "_key", count_name: str = "_copies") -> DataFrame:
    """Count of rows per non-NULL key value; one row per key."""
    return (df.select(key.alias(name)).where(F.col(name).isNotNull())
            .groupBy(name).agg(F.count(F.lit(1)).alias(count_name)))


def match_list(df: DataFrame, key: Column, listing: DataFrame, list_key: Column,
               copies_col: str = "_copies", how: str = "inner") -> DataFrame:
    """Keep (``inner``) or flag (``left``) rows whose key matches a list key. ``copies_col`` holds
    the number of list rows that match, which is how many rows a plain join would give."""
    counts = key_counts(listing, list_key, "_list_key", copies_col)
    joined = df.join(counts, key == F.col("_list_key"), how)
    return joined.drop("_list_key")


def null_safe_key_condition(left_cols: Sequence[str], right_cols: Sequence[str],
                            null_safe: Sequence[bool]) -> Column:
    """Equality over pairs of columns; NULL equals NULL where ``null_safe`` says so."""
    cond = None
    for lc, rc, ns in zip(left_cols, right_cols, null_safe, strict=True):
        term = F.col(lc).eqNullSafe(F.col(rc)) if ns else (F.col(lc) == F.col(rc))
        cond = term if cond is None else cond & term
    return cond
