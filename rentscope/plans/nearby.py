"""Nearest suburbs that are cheaper, found through grids instead of comparing all pairs.

Points lie on a sphere inside a grid of cubes. All points within one cube's side of a point are in its
own cube and the 26 around it, so a suburb that finds enough cheaper ones within that distance is
done. The others try again with larger cubes, up to one that spans the whole sphere.

A cheap suburb has few cheaper ones and would have to look far among many that are dearer. So suburbs
are put in bands by their number of cheaper ones, each twice as wide as the one before. A band's grid
holds only the cheapest suburbs, as many as its members can have cheaper ones, in cubes to match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.plans.analytics import AFFORDABILITY_RENTS_SQL, suburb_rents
from rentscope.plans.marts import SUBURB_DIM_SQL, housing_fact_frame, suburb_dim_frame
from rentscope.sources.raw import HousingSources
from rentscope.storage import computed_once

EARTH_KM = 6371.0
#: Bands with at most this many cheaper suburbs for each one wanted are compared without a grid.
WHOLE = 8


def distance_km(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    up, across = F.sin(F.radians(other_lat - lat) / 2), F.sin(F.radians(other_lon - lon) / 2)
    part = up * up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _with_bands(places: DataFrame, k: int) -> DataFrame:
    """``places`` with ``_band``, for the suburbs cheaper than it, and ``_from``, the first band whose grid holds it.

    The grid of band b has the cheapest suburbs, 2^b * k at most, and all of a rent or none."""
    rents = places.select("suburb", "rent").distinct().groupBy("rent").agg(F.count(F.lit(1)).alias("_n"))
    # One row per distinct rent, summed up in two steps so that no task takes them all.
    ranges = computed_once(rents.repartitionByRange("rent").withColumn("_part", F.spark_partition_id()))
    before = ranges.groupBy("_part").agg(F.sum("_n").alias("_sum"))
    before = before.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_before"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part").orderBy("rent"))
    counted = ranges.join(F.broadcast(before), "_part").select("rent", "_n", upto.alias("_upto"))

    def band(count: Column) -> Column:
        return F.greatest(F.ceil(F.log2(count / k)), F.lit(0)).cast("int")

    cheaper = F.col("_upto") - F.col("_n")
    return places.join(counted.select("rent", F.when(cheaper > 0, band(cheaper)).alias("_band"), band(F.col("_upto")).alias("_from")), "rent")


def nearest_cheaper(places: DataFrame, k: int = 5) -> DataFrame:
    """For each suburb of ``places`` (suburb, rent, longitude, latitude) the ``k`` nearest with a lower rent.

    A suburb may have several points; the shortest distance counts. Ties go to the smaller name.
    Suburbs without a rent or a point are left out on both sides."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    places = computed_once(places.dropna().distinct().withColumns(
        {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}))
    places = computed_once(_with_bands(places, k))
    # The middle nine tenths of the points show how densely they lie; a few far ones don't count.
    spans = places.agg(F.max("_band"), *(F.percentile_approx(f"_{a}", [0.05, 0.95]) for a in "xyz")).first()
    last_band, area = spans[0] or 0, sum((high - low) ** 2 for low, high in (s or (0, 0) for s in spans[1:]))
    first_side = F.when(F.pow(F.lit(2.0), "_band") <= WHOLE, 2.0).otherwise(
        F.greatest(F.sqrt(F.lit(2.0 * area) / F.pow(F.lit(2.0), "_band")), F.lit(1e-7)))
    others = places.withColumn("_band", F.explode(F.sequence("_from", F.greatest("_from", F.lit(last_band))))).select(
        "_band", "_x", "_y", "_z", F.col("suburb").alias("alternative"), F.col("rent").alias("alternative_rent"),
        F.col("longitude").alias("_lon"), F.col("latitude").alias("_lat"))
    open_ones, done, wider = places.where("_band IS NOT NULL").drop("_from"), [], 1
    while True:
        side = F.least(first_side * wider, F.lit(2.0))
        cube = {f"_c{a}": F.floor(F.col(f"_{a}") / side) for a in "xyz"}
        around = open_ones.withColumns(cube)
        for c in cube:
            around = around.withColumn(c, F.explode(F.array(*(F.col(c) + i for i in (-1, 0, 1)))))
        pairs = (around.drop("_x", "_y", "_z").join(others.withColumns(cube).drop("_x", "_y", "_z"), ["_band", *cube])
                 .where("alternative_rent < rent").groupBy("_band", "suburb", "alternative", "rent", "alternative_rent")
                 .agg(F.min(distance_km(F.col("longitude"), F.col("latitude"), F.col("_lon"), F.col("_lat"))).alias("distance_km")))
        # What lies further than a side may have nearer rivals outside these cubes, unless they span the sphere.
        pairs = pairs.where((side >= 2) | (F.col("distance_km") < 2 * EARTH_KM * F.asin(side / 2) * (1 - 1e-9)))
        rank = F.row_number().over(Window.partitionBy("suburb").orderBy("distance_km", "alternative"))
        found = computed_once(pairs.withColumn("near_rank", rank).where(F.col("near_rank") <= k).withColumn("_last", side >= 2))
        full = found.where((F.col("near_rank") == k) | F.col("_last")).select("suburb").distinct()
        done.append(found.join(full, "suburb", "left_semi"))
        open_ones = computed_once(open_ones.where(side < 2).join(full, "suburb", "left_anti"))
        if open_ones.isEmpty():
            break
        wider *= 4
    return reduce(DataFrame.unionByName, done).select(
        "suburb", F.col("near_rank").cast("int").alias("near_rank"), "alternative", "distance_km", "rent", "alternative_rent")


def nearest_cheaper_suburbs(spark: SparkSession, data_dir: str, quarter: str = "2026-Q1", k: int = 5) -> DataFrame:
    """For each suburb the nearest ones with a lower overall median rent in a quarter."""
    sources = HousingSources.load(spark, data_dir)
    fact = housing_fact_frame(sources.only_quarters(lambda q: q == quarter), distinct=True)
    return nearest_cheaper(suburb_rents(fact, quarter).join(suburb_dim_frame(sources), "suburb"), k)


# Reference SQL (DuckDB, over the raw tables as views): all pairs.
NEAREST_CHEAPER_SUBURBS_SQL = f"""
WITH r AS ({AFFORDABILITY_RENTS_SQL}),
p AS (SELECT r.suburb, rent, longitude, latitude FROM r JOIN ({SUBURB_DIM_SQL}) d ON d.suburb = r.suburb
      WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
pairs AS (
    SELECT a.suburb, b.suburb AS alternative, a.rent, b.rent AS alternative_rent,
           min(2 * 6371 * asin(sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude))
               * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM p a JOIN p b ON b.rent < a.rent GROUP BY ALL
)
SELECT suburb, CAST(near_rank AS INTEGER) AS near_rank, alternative, distance_km, rent, alternative_rent
FROM (SELECT *, row_number() OVER (PARTITION BY suburb ORDER BY distance_km, alternative) AS near_rank FROM pairs)
WHERE near_rank <= 5
"""
