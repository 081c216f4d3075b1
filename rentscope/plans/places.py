"""Questions about places: rents per region, yields of bought homes, and names that a sheet misspells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import match_key
from rentscope.operators.names import closest_names
from rentscope.operators.regions import points_in_regions
from rentscope.operators.statistics import exact_median
from rentscope.plans.analytics import mean_of_distinct
from rentscope.plans.audits import dropped_rent_rows
from rentscope.plans.staging import clean_sheet_suburb, stage_suburbs
from rentscope.sources.raw import read_source


def region_rents(fact: DataFrame, suburbs: DataFrame, regions: DataFrame) -> DataFrame:
    """Overall rent, bonds and demand per region and quarter, from the suburbs that lie in the region.

    ``fact`` holds distinct housing fact rows, ``suburbs`` their points (suburb, longitude, latitude) and
    ``regions`` the boundaries as ``points_in_regions`` takes them. A suburb counts once in each region
    that holds one of its points, and in region NULL when none does. ``rent`` is the mean of the
    suburbs' own rents, so a suburb with revised values weighs no more than others."""
    held = points_in_regions(suburbs, regions).select("suburb", "region").distinct()
    states = fact.where("dwelling_scope = 'All'").groupBy("suburb", "quarter").agg(
        mean_of_distinct("median_rent").alias("_rent"), F.sum("total_bonds").alias("_total"), F.sum("new_bonds").alias("_new"))
    found = states.join(held, "suburb", "left").groupBy("region", "quarter").agg(
        F.count("_rent").alias("n_suburbs"), F.avg("_rent").alias("rent"),
        F.sum("_total").alias("total_bonds"), F.sum("_new").alias("new_bonds"))
    return found.withColumn("demand_ratio", F.try_divide(F.col("new_bonds").cast("double"), F.col("total_bonds").cast("double")))


def rental_yields(rents: DataFrame, sales: DataFrame) -> DataFrame:
    """Gross yield per suburb of ``rents`` (suburb, weekly rent): a year's rent against the median price.

    ``sales`` has one row per sale (suburb, price). Prices that aren't finite and above 0 don't count. A
    suburb without sales has no price and no yield."""
    price = F.col("price").cast("double")
    counted = sales.select("suburb", price.alias("price")).where((price > 0) & (price < float("inf")))
    medians = exact_median(counted, "suburb", "price").select("suburb", F.col("n").alias("n_sales"), F.col("median").alias("median_price"))
    return rents.join(medians, "suburb", "left").select(
        "suburb", "rent", F.coalesce("n_sales", F.lit(0)).alias("n_sales"), "median_price",
        (100 * 52 * F.col("rent") / F.col("median_price")).alias("yield_pct"))


def listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suburb list's names as they are matched: lower-cased, without outer spaces."""
    return stage_suburbs(read_source(spark, data_dir, "suburbs")).select(match_key("suburb").alias("name")).dropna().distinct()


def unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned suburb names of rent rows that the staging drops because the list lacks them."""
    dropped = dropped_rent_rows(spark, data_dir).where("reason = 'unlisted'")
    return dropped.select(match_key(clean_sheet_suburb("raw_suburb")).alias("name")).dropna().distinct()


def suggest_suburbs(spark: SparkSession, data_dir: str, max_edits: int = 2, others: DataFrame | None = None) -> DataFrame:
    """The listed suburbs that each unlisted sheet name most likely means; ``others`` (name) are looked up too."""
    names = unlisted_names(spark, data_dir)
    if others is not None:
        names = names.unionByName(others.select(match_key("name").alias("name")))
    return closest_names(names, listed_names(spark, data_dir), max_edits)
