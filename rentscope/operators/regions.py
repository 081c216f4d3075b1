"""Which region a point lies in, for regions bounded by any polygons, without comparing all pairs.

Each polygon is laid on a grid whose squares are at least as wide as the polygon, so it touches four of
them at most. Points look only at polygons in their own square, once for each width in use. Widths are
powers of two, so there are few, however many polygons there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _squares(low: Column, high: Column, side: Column) -> Column:
    return F.explode(F.sequence(F.floor(low / side), F.floor(high / side)))


def _inside(x: Column, y: Column, ring: Column) -> Column:
    """Whether a ray from the point to the east crosses the sides of ``ring`` an odd number of times."""
    ends = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    sides = F.zip_with(ring, ends, lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def crossed(s: Column) -> Column:
        at = s.a.x + (y - s.a.y) * F.try_divide(s.b.x - s.a.x, s.b.y - s.a.y)
        return ((s.a.y > y) != (s.b.y > y)) & (x < at)

    return F.size(F.filter(sides, crossed)) % 2 == 1


def points_in_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """``points`` (with longitude and latitude) once for each ``region`` that holds them.

    ``regions`` has ``region`` and ``ring``, its corners in order as ``array<struct<x, y>>`` (longitude,
    latitude); sides are straight in degrees. A region may have several rings, and regions may overlap.
    A point on a side that two regions share lies in one of them. Points outside all regions, or
    without coordinates, give no row."""
    x, y = F.transform("ring", lambda p: p.x), F.transform("ring", lambda p: p.y)
    boxes = regions.select("region", "ring", F.array_min(x).alias("_x0"), F.array_max(x).alias("_x1"),
                           F.array_min(y).alias("_y0"), F.array_max(y).alias("_y1"))
    widest = F.greatest(F.col("_x1") - F.col("_x0"), F.col("_y1") - F.col("_y0"), F.lit(1e-6))
    boxes = boxes.where("_x0 IS NOT NULL AND _y0 IS NOT NULL").withColumn("_side", F.pow(F.lit(2.0), F.ceil(F.log2(widest))))
    tiles = (boxes.withColumn("_tx", _squares(F.col("_x0"), F.col("_x1"), F.col("_side")))
             .withColumn("_ty", _squares(F.col("_y0"), F.col("_y1"), F.col("_side"))).select("region", "ring", "_side", "_tx", "_ty"))
    widths = [r["_side"] for r in boxes.select("_side").distinct().collect()]  # 30 at most between 1e-6 and 360 degrees
    if not widths:
        return points.limit(0).withColumn("region", F.lit(None).cast(regions.schema["region"].dataType))
    placed = (points.where("longitude IS NOT NULL AND latitude IS NOT NULL")
              .withColumn("_side", F.explode(F.array(*map(F.lit, widths))))
              .withColumns({"_tx": F.floor(F.col("longitude") / F.col("_side")), "_ty": F.floor(F.col("latitude") / F.col("_side"))}))
    held = (placed.join(tiles, ["_side", "_tx", "_ty"])
            .where(_inside(F.col("longitude"), F.col("latitude"), F.col("ring"))))
    return held.select(*points.columns, "region")
