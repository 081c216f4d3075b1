"""Reproducible shuffle into shards: a Feistel permutation over global row numbers.

Rows are numbered in key order. A keyed permutation of ``0 .. n-1`` then scatters the numbers, and
the permuted number gives shard and slot by division. Anyone who knows a row's number, ``n`` and
the seed can compute where the row is, without looking anything up, and shard sizes differ by one
row at most whatever the keys look like.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.storage import TableStore

ROUNDS = 4


def _one_pass(number: Column, left: int, right: int, seed: int) -> Column:
    """The Feistel permutation of ``0 .. left*right-1``: each half is shifted by a hash of the other."""
    a, b = F.floor(number / right).cast("long"), number % F.lit(right)
    for i in range(ROUNDS):
        a = F.pmod(a + F.pmod(F.xxhash64(b, F.lit(seed + 2 * i)), F.lit(left)), F.lit(left))
        b = F.pmod(b + F.pmod(F.xxhash64(a, F.lit(seed + 2 * i + 1)), F.lit(right)), F.lit(right))
    return a * F.lit(right) + b


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` (a long from 0 to ``n - 1``) in a shuffle of ``n`` rows.

    The permuted range is a rectangle of slightly over ``n`` cells. A row that lands past the end
    walks on along its cycle. A cycle holds each of the ``spare`` cells once at most, so ``spare``
    steps always suffice, and only about ``spare`` rows of all take any."""
    left = max(1, math.isqrt(max(n - 1, 0)) + 1)
    right = max(1, -(-n // left))
    spare = left * right - n
    first = _one_pass(number, left, right, seed)
    if not spare:
        return first
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(spare)), first,
        lambda at, _: F.when(at < n, at).otherwise(_one_pass(at, left, right, seed)))
    return F.when(first < n, first).otherwise(walked)


def shard_and_slot(number: Column, n: int, shards: int, seed: int = 0) -> Column:
    """Struct of ``shard`` and ``slot`` of row ``number`` among ``n``; slots count from 0 gaplessly."""
    place = permuted(number, n, seed)
    return F.struct((place % shards).cast("int").alias("shard"),
                    F.floor(place / shards).cast("long").alias("slot"))


def numbered(rows: DataFrame, order_by: list[str], store: TableStore) -> tuple[DataFrame, int]:
    """``rows`` with their ``row_number`` (from 0, by ``order_by``, nulls first) and how many there are.

    Rows are range-partitioned and counted per partition, so no task sees them all. Pass few
    columns: the numbered rows are stored once so that a lost executor can't renumber them.
    Rows that tie are numbered in any order. ``_tie``, ``_part`` and ``_place`` are reserved names."""
    ordered = (rows.withColumn("_tie", F.monotonically_increasing_id())
               .repartitionByRange(*order_by, "_tie").sortWithinPartitions(*order_by, "_tie").drop("_tie"))
    store.overwrite(ordered.withColumns({
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}), "numbered")
    stored = store.read("numbered")
    sizes = sorted(stored.groupBy("_part").count().collect())  # one row per partition
    starts, n = [], 0
    for part, size in sizes:
        starts.append((part, n))
        n += size
    offsets = rows.sparkSession.createDataFrame(starts, "_part int, _start long")
    return (stored.join(F.broadcast(offsets), "_part")
            .withColumn("row_number", F.col("_start") + F.col("_place"))
            .drop("_part", "_place", "_start")), n


def assign_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0,
                  store: TableStore | None = None) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 to ``shards - 1``) and ``slot``.

    Shard sizes differ by one at most. Null and repeated keys are rows like any other, an empty
    table stays empty, and columns that already have one of the three names are replaced."""
    rows = rows.drop("row_number", "shard", "slot")
    numbers, n = numbered(rows, order_by, store or TableStore.scratch(rows.sparkSession, "shards"))
    if not n:
        return numbers.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    at = numbers.withColumn("_at", shard_and_slot(F.col("row_number"), n, shards, seed))
    return at.withColumns({"shard": F.col("_at.shard"), "slot": F.col("_at.slot")}).drop("_at")
