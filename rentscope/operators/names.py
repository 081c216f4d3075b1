"""Misspelt names: the listed names that take the fewest edits, without comparing all pairs.

When ``k`` edits turn one name into another, at least one of any ``k + 1`` pieces of the first stands
unchanged in the second, at most ``k`` places away. So names meet on equal pieces, and only those that
do are compared. A name has a fixed number of pieces, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def closest_names(names: DataFrame, listed: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each ``name`` of ``names`` that isn't in ``listed`` (name): its suggestions and their edits.

    An edit inserts, deletes or replaces one character. All listed names with the fewest edits are
    returned; a name without one within ``max_edits`` gives one row with NULL for both. Repeated names
    count once, and NULL is no name."""
    listed = listed.select("name").dropna().distinct()
    names = names.select("name").dropna().distinct().join(listed, "name", "left_anti")
    length = F.char_length("name")
    parts = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("_part")
    start = F.floor(F.col("_part") * F.col("_length") / (max_edits + 1)).cast("int")
    size = F.floor((F.col("_part") + 1) * F.col("_length") / (max_edits + 1)).cast("int") - start

    pieces = (listed.select(F.col("name").alias("suggestion"), length.alias("_length"), parts)
              .select("suggestion", "_length", "_part", F.substring("suggestion", start + 1, size).alias("_piece")))
    lengths = F.sequence(F.greatest(length - max_edits, F.lit(0)), length + max_edits)
    places = (names.select("name", F.explode(lengths).alias("_length"))
              .select("name", "_length", parts)
              .select("name", "_length", "_part", size.alias("_size"),
                      F.explode(F.sequence(start - max_edits, start + max_edits)).alias("_start"))
              .where((F.col("_start") >= 0) & (F.col("_start") + F.col("_size") <= length))
              .select("name", "_length", "_part", F.substring("name", F.col("_start") + 1, F.col("_size")).alias("_piece"))
              .distinct())
    pairs = places.join(pieces, ["_length", "_part", "_piece"]).select("name", "suggestion").distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "suggestion", max_edits)).where("edits >= 0")
    best = near.withColumn("_least", F.min("edits").over(Window.partitionBy("name"))).where("edits = _least").drop("_least")
    return names.join(best, "name", "left").select("name", "suggestion", "edits")
