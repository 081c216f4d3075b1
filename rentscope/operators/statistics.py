"""Exact statistics per group that hold little memory, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``n`` and ``median`` of the non-NULL values of each group of ``rows``.

    For an even number it is the mean of the middle two. A sketch first finds two bounds close around
    the middle. Only values between them are sorted, once each with their count; the rest are merely
    counted. So one large group is spread over all tasks until a small part of it is left."""
    rows = rows.select(key, value).where(F.col(value).isNotNull() & F.col(key).isNotNull())
    bounds = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, [0.499, 0.501], 10_000).alias("_b"))
    bounds = bounds.select(key, "n", F.get("_b", F.lit(0)).alias("_low"), F.get("_b", F.lit(1)).alias("_high"))
    # What lies below and above the bounds becomes one value each: a count, and the first value beyond.
    v = F.col(value)
    part = F.when(v < F.col("_low"), -1).when(v > F.col("_high"), 1).otherwise(0)
    near = (rows.join(bounds, key).withColumn("_part", part)
            .groupBy(key, "n", "_part", F.when(F.col("_part") == 0, v).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_count"), F.min(value).alias("_first")))
    upto = F.sum("_count").over(Window.partitionBy(key).orderBy("_part", "_v"))
    ranked = near.withColumn("_upto", upto).where("_part >= 0")
    lower = F.min(F.when(F.col("_upto") >= F.floor((F.col("n") + 1) / 2), F.col("_first")))
    upper = F.min(F.when(F.col("_upto") >= F.floor(F.col("n") / 2) + 1, F.col("_first")))
    return ranked.groupBy(key, "n").agg(((lower + upper) / 2).alias("median"))
