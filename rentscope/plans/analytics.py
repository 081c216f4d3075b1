"""Questions about rents, demand and occupations, answered over the marts.

All housing questions read the set of distinct housing fact rows (exact repeats removed), which
``housing_fact_frame(distinct=True)`` builds without expanding row copies. Per-quarter market
figures are aggregated with ``groupBy`` and joined back; the joined side has one row per quarter,
a size the period columns bound. Windows are only used over pre-aggregated series, where a
partition holds at most one row per quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions import label_start_date, quarter_index
from rentscope.plans.marts import (
    FACT_COLUMNS,
    HOUSING_FACT_SQL,
    OCCUPATION_DIM_SQL,
    OCCUPATION_FACT_SQL,
    housing_fact_frame,
    occupation_dim_frame,
    occupation_fact_frame,
)
from rentscope.plans.staging import SERIES_KEYS, stage_occupations_frame, stage_sheet, stage_suburbs
from rentscope.sources.raw import HousingSources, read_raw
from rentscope.storage import computed_once


def distinct_fact(spark: SparkSession, data_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Distinct housing fact rows: from a stored fact when one is given (build once, answer
    many questions), else built from the raw tables without expanding row copies."""
    if fact is not None:
        return fact.select(*FACT_COLUMNS).distinct()
    return housing_fact_frame(HousingSources.load(spark, data_dir), distinct=True)


def _try_div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def mean_of_distinct(c: str):
    """Mean of the distinct non-NULL values of a column; NULL when there are none."""
    return _try_div(F.sum_distinct(c), F.count_distinct(c))


# --- rents -----------------------------------------------------------------------------------

def rent_vs_market_frame(fact: DataFrame, suburbs: Sequence[str] | None = None) -> DataFrame:
    overall = computed_once(fact.where((F.col("dwelling_scope") == "All") & F.col("median_rent").isNotNull())
                            .select("suburb", "quarter", "median_rent"))
    market = overall.groupBy("quarter").agg(F.avg("median_rent").alias("market_rent"))
    rows = overall.select("suburb", "quarter", "median_rent").distinct()
    if suburbs is not None:
        rows = rows.where(F.col("suburb").isin(list(suburbs)))
    # One market row per quarter: bounded by the number of period columns.
    out = rows.join(F.broadcast(market), "quarter")
    return out.select(
        "suburb", "quarter", "median_rent", "market_rent",
        (F.col("median_rent") - F.col("market_rent")).alias("difference"),
        _try_div(F.col("median_rent"), F.col("market_rent")).alias("ratio"),
    )


def series_rent(fact: DataFrame) -> DataFrame:
    """Per series and quarter with a fact row: the mean of its distinct non-NULL medians."""
    values = fact.select(*SERIES_KEYS, "quarter", "median_rent").distinct()
    return values.groupBy(*SERIES_KEYS, "quarter").agg(F.avg("median_rent").alias("rent"))


def rent_trend_frame(fact: DataFrame) -> DataFrame:
    rents = series_rent(fact).withColumn("_t", quarter_index("quarter"))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("_t")
    prev1 = F.first("rent").over(w.rangeBetween(-1, -1))
    prev4 = F.first("rent").over(w.rangeBetween(-4, -4))
    out = rents.select(*SERIES_KEYS, "quarter", "rent", prev1.alias("_p1"), prev4.alias("_p4"))
    return out.select(
        *SERIES_KEYS, "quarter", label_start_date("quarter").alias("quarter_date"), "rent",
        (F.col("rent") - F.col("_p1")).alias("change_1q"),
        (F.col("rent") - F.col("_p4")).alias("change_4q"),
        _try_div(F.col("rent") - F.col("_p1"), F.col("_p1")).alias("pct_change_1q"),
        _try_div(F.col("rent") - F.col("_p4"), F.col("_p4")).alias("pct_change_4q"),
    )


def dwelling_mix_frame(fact: DataFrame) -> DataFrame:
    detailed = fact.where(F.col("dwelling_scope") == "Detailed")
    per_type = (detailed.groupBy("suburb", "quarter", "dwelling_type")
                .agg(F.sum("total_bonds").alias("bonds"))
                .where(F.col("bonds").isNotNull()))
    w = Window.partitionBy("suburb", "quarter")
    return per_type.select(
        "suburb", "quarter", "dwelling_type", "bonds",
        _try_div(F.col("bonds"), F.sum("bonds").over(w)).alias("share"),
        F.rank().over(w.orderBy(F.col("bonds").desc())).cast("int").alias("type_rank"),
    )


def rental_demand_frame(fact: DataFrame, suburbs: Sequence[str] | None = None) -> DataFrame:
    rows = fact.where(F.col("dwelling_scope") == "All").select(
        "suburb", "quarter", "new_bonds", "total_bonds").distinct()
    if suburbs is not None:
        rows = rows.where(F.col("suburb").isin(list(suburbs)))
    return rows.withColumn("demand_ratio", _try_div(F.col("new_bonds"), F.col("total_bonds")))


def suburb_rents(fact: DataFrame, quarter: str) -> DataFrame:
    """Each suburb's overall median rent in a quarter: the mean of its distinct values."""
    return (fact.where((F.col("quarter") == quarter) & (F.col("dwelling_scope") == "All") & F.col("median_rent").isNotNull())
            .select("suburb", "median_rent").distinct()
            .groupBy("suburb").agg(F.avg("median_rent").alias("rent")))


def affordability_ranking_frame(fact: DataFrame, quarter: str = "2026-Q1", top: int = 10) -> DataFrame:
    rows = computed_once(suburb_rents(fact, quarter))
    # Top-k is the feature here: each list is a per-partition top-k merged on one task.
    cheapest = rows.orderBy(F.col("rent").asc(), F.col("suburb").asc()).limit(top)
    dearest = rows.orderBy(F.col("rent").desc(), F.col("suburb").asc()).limit(top)
    ranked = []
    for direction, frame, order in (("cheapest", cheapest, F.col("rent").asc()),
                                    ("dearest", dearest, F.col("rent").desc())):
        w = Window.partitionBy(F.lit(direction)).orderBy(order, F.col("suburb").asc())
        ranked.append(frame.select(F.lit(direction).alias("direction"),
                                   F.row_number().over(w).cast("int").alias("rank"),
                                   "suburb", "rent"))
    return ranked[0].unionByName(ranked[1])


def suburb_comparison_frame(fact: DataFrame, suburbs: Sequence[str] | None = None) -> DataFrame:
    spark = fact.sparkSession
    fact = computed_once(fact.select("quarter", "suburb", "dwelling_type", "bedrooms", "median_rent",
                                     "total_bonds", "new_bonds"))
    if suburbs is not None:
        listed = spark.createDataFrame([(s, i) for i, s in enumerate(suburbs)], "suburb string, pos int")
    else:
        first = "Kelvale City"
        other = (fact.where(F.col("suburb") != first).agg(F.min("suburb").alias("suburb"))
                 .where(F.col("suburb").isNotNull()).select("suburb", F.lit(1).alias("pos")))
        listed = spark.createDataFrame([(first, 0)], "suburb string, pos int").unionByName(other)
    keys = ["quarter", "suburb", "dwelling_type", "bedrooms"]
    # The listed suburbs are a short parameter list, so the side is broadcast.
    chosen = fact.join(F.broadcast(listed), "suburb")
    rows = chosen.groupBy(*keys, "pos").agg(mean_of_distinct("median_rent").alias("rent"),
                                            F.sum("total_bonds").alias("total_bonds"),
                                            F.sum("new_bonds").alias("new_bonds"))
    base = rows.where(F.col("pos") == 0).select(
        F.col("quarter").alias("_q"), F.col("dwelling_type").alias("_t"),
        F.col("bedrooms").alias("_b"), F.col("rent").alias("_base_rent"))
    cond = ((F.col("quarter") == F.col("_q")) & F.col("dwelling_type").eqNullSafe(F.col("_t"))
            & F.col("bedrooms").eqNullSafe(F.col("_b")))
    out = rows.join(base, cond, "left")
    return out.select(*keys, "rent", "total_bonds", "new_bonds",
                      (F.col("rent") - F.col("_base_rent")).alias("rent_gap"))


def suburb_snapshot_frame(fact: DataFrame) -> DataFrame:
    fact = computed_once(fact.select("suburb", "quarter", "dwelling_scope", "dwelling_type", "median_rent",
                                     "total_bonds", "new_bonds"))
    overall = fact.where(F.col("dwelling_scope") == "All")
    latest = (overall.where(F.col("median_rent").isNotNull())
              .groupBy("suburb").agg(F.max("quarter").alias("quarter")))
    at_latest = overall.join(latest, ["suburb", "quarter"])
    state = at_latest.groupBy("suburb").agg(mean_of_distinct("median_rent").alias("rent"),
                                            F.sum("total_bonds").alias("total_bonds"),
                                            F.sum("new_bonds").alias("new_bonds"))
    types = (fact.where((F.col("dwelling_scope") == "Detailed") & (F.col("total_bonds") > 0))
             .join(latest, ["suburb", "quarter"])
             .groupBy("suburb").agg(F.count_distinct("dwelling_type").alias("n_types")))
    return (latest.join(state, "suburb").join(types, "suburb", "left")
            .select("suburb", "quarter", "rent", "total_bonds", "new_bonds",
                    F.coalesce("n_types", F.lit(0)).cast("bigint").alias("n_types")))


def market_trend_by_type_frame(fact: DataFrame) -> DataFrame:
    detailed = fact.where(F.col("dwelling_scope") == "Detailed")
    per_group = detailed.groupBy("quarter", "dwelling_type", "bedrooms").agg(
        F.avg("median_rent").alias("mean_rent"),
        F.count_distinct(F.when(F.col("median_rent").isNotNull(), F.col("suburb"))).alias("n_suburbs"),
    ).withColumn("_t", quarter_index("quarter"))
    w = Window.partitionBy("dwelling_type", "bedrooms").orderBy("_t").rangeBetween(-4, -4)
    return per_group.select("quarter", "dwelling_type", "bedrooms", "mean_rent", "n_suburbs",
                            (F.col("mean_rent") - F.first("mean_rent").over(w)).alias("yoy_change"))


def demand_by_dwelling_type_frame(fact: DataFrame) -> DataFrame:
    detailed = fact.where(F.col("dwelling_scope") == "Detailed")
    per_type = detailed.groupBy("quarter", "dwelling_type").agg(
        F.sum("new_bonds").alias("new_bonds"), F.sum("total_bonds").alias("total_bonds"))
    return per_type.withColumn("demand_ratio", _try_div(F.col("new_bonds"), F.col("total_bonds")))


def market_rent_quantiles_frame(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile per quarter; rank error about 1/accuracy."""
    overall = fact.where((F.col("dwelling_scope") == "All") & F.col("median_rent").isNotNull())
    q = F.percentile_approx("median_rent", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = overall.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("quarter", "n", *[F.col("_q")[i].cast("double").alias(name)
                                        for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def approx_active_suburbs_frame(stage_rents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct suburbs with a rent, per quarter (HyperLogLog++ sketch)."""
    return (stage_rents.where(F.col("median_rent").isNotNull())
            .groupBy("quarter").agg(F.approx_count_distinct("suburb", rsd).alias("active_suburbs")))


# --- occupations -----------------------------------------------------------------------------

def occupation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct fact rows with their group, joined on the detail code (inner)."""
    staged = stage_occupations_frame(read_raw(spark, data_dir, "occupation_rows"))
    fact = occupation_fact_frame(staged).distinct()
    triples = occupation_dim_frame(staged).select(
        "occupation_detail_code", "occupation_group_code", "occupation_group").distinct()
    return fact.join(triples, "occupation_detail_code")


def top_occupations_frame(rows: DataFrame, k: int = 5, areas: Sequence[str] | None = None) -> DataFrame:
    if areas is not None:
        rows = rows.where(F.col("sa2_area").isin(list(areas)))
    groups = rows.groupBy("sa2_area", "year", "occupation_group_code", "occupation_group").agg(
        F.sum("projected_workers").alias("workers"))
    area = Window.partitionBy("sa2_area", "year")
    ranked = groups.select(
        "*",
        _try_div(F.col("workers"), F.sum("workers").over(area)).alias("share"),
        F.row_number().over(area.orderBy(F.col("workers").desc_nulls_last(),
                                          F.col("occupation_group_code").asc(),
                                          F.col("occupation_group").asc())).cast("int").alias("group_rank"),
    )
    return ranked.where(F.col("group_rank") <= k).select(
        "sa2_area", "year", "group_rank", "occupation_group_code", "occupation_group", "workers", "share")


def occupation_growth_frame(rows: DataFrame, start: int = 2021, end: int = 2036) -> DataFrame:
    groups = rows.groupBy("sa2_area", "occupation_group_code", "occupation_group").agg(
        F.sum(F.when(F.col("year") == start, F.col("projected_workers"))).alias(f"workers_{start}"),
        F.sum(F.when(F.col("year") == end, F.col("projected_workers"))).alias(f"workers_{end}"),
    )
    change = F.col(f"workers_{end}") - F.col(f"workers_{start}")
    return groups.select("*", change.alias("change"),
                         _try_div(change, F.col(f"workers_{start}")).alias("pct_change"))


# --- jobs: (spark, data_dir) ----------------------------------------------------------------

def rent_vs_market(spark: SparkSession, data_dir: str, suburbs: Sequence[str] | None = None,
                   fact: DataFrame | None = None) -> DataFrame:
    """Each suburb's overall median rent against the market mean of its quarter."""
    return rent_vs_market_frame(distinct_fact(spark, data_dir, fact), suburbs)


def rent_trend(spark: SparkSession, data_dir: str,
               fact: DataFrame | None = None) -> DataFrame:
    """Rent change per series against one and four quarters earlier."""
    return rent_trend_frame(distinct_fact(spark, data_dir, fact))


def dwelling_mix(spark: SparkSession, data_dir: str,
                 fact: DataFrame | None = None) -> DataFrame:
    """Share and rank of bonds held per dwelling type, suburb and quarter."""
    return dwelling_mix_frame(distinct_fact(spark, data_dir, fact))


def rental_demand(spark: SparkSession, data_dir: str, suburbs: Sequence[str] | None = None,
                  fact: DataFrame | None = None) -> DataFrame:
    """New bonds against bonds held per suburb and quarter."""
    return rental_demand_frame(distinct_fact(spark, data_dir, fact), suburbs)


def affordability_ranking(spark: SparkSession, data_dir: str, quarter: str = "2026-Q1",
                          fact: DataFrame | None = None) -> DataFrame:
    """The ten cheapest and ten dearest suburbs by overall median rent in one quarter."""
    if fact is None:
        sources = HousingSources.load(spark, data_dir).only_quarters(lambda q: q == quarter)
        fact = housing_fact_frame(sources, distinct=True)
    return affordability_ranking_frame(fact, quarter)


def suburb_comparison(spark: SparkSession, data_dir: str, suburbs: Sequence[str] | None = None,
                      fact: DataFrame | None = None) -> DataFrame:
    """Chosen suburbs side by side, with each one's rent gap to the first."""
    return suburb_comparison_frame(distinct_fact(spark, data_dir, fact), suburbs)


def suburb_snapshot(spark: SparkSession, data_dir: str,
                    fact: DataFrame | None = None) -> DataFrame:
    """Latest quarter with an overall rent per suburb, with bonds and active dwelling types."""
    return suburb_snapshot_frame(distinct_fact(spark, data_dir, fact))


def market_trend_by_type(spark: SparkSession, data_dir: str,
                         fact: DataFrame | None = None) -> DataFrame:
    """Market mean rent per dwelling type and bedrooms, with the change over a year."""
    return market_trend_by_type_frame(distinct_fact(spark, data_dir, fact))


def demand_by_dwelling_type(spark: SparkSession, data_dir: str,
                            fact: DataFrame | None = None) -> DataFrame:
    """Market-wide new bonds, bonds held and their ratio per dwelling type and quarter."""
    return demand_by_dwelling_type_frame(distinct_fact(spark, data_dir, fact))


def market_rent_quantiles(spark: SparkSession, data_dir: str,
                          fact: DataFrame | None = None) -> DataFrame:
    """Approximate distribution of overall suburb medians per quarter."""
    return market_rent_quantiles_frame(distinct_fact(spark, data_dir, fact))


def approx_active_suburbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of suburbs reporting a rent per quarter."""
    sources = HousingSources.load(spark, data_dir)
    # Copies of a row cannot change a distinct count, so they are not expanded.
    rents = stage_sheet(sources.rents, stage_suburbs(sources.suburbs), "median_rent", False, expand=False)
    return approx_active_suburbs_frame(rents)


def top_occupations(spark: SparkSession, data_dir: str, k: int = 5,
                    areas: Sequence[str] | None = None) -> DataFrame:
    """Top occupation groups by projected workers per SA2 area and year, with share."""
    return top_occupations_frame(occupation_groups(spark, data_dir), k, areas)


def occupation_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected growth of each occupation group per SA2 area from 2021 to 2036."""
    return occupation_growth_frame(occupation_groups(spark, data_dir))


# Reference SQL (DuckDB, over the raw tables as views) for the questions with exact answers.
_DISTINCT_FACT = f"SELECT DISTINCT * FROM ({HOUSING_FACT_SQL})"

RENT_VS_MARKET_SQL = f"""
WITH overall AS (SELECT * FROM ({_DISTINCT_FACT}) WHERE dwelling_scope = 'All' AND median_rent IS NOT NULL),
market AS (SELECT quarter, avg(median_rent) AS market_rent FROM overall GROUP BY quarter)
SELECT DISTINCT o.suburb, o.quarter, o.median_rent, m.market_rent,
       o.median_rent - m.market_rent AS difference, o.median_rent / m.market_rent AS ratio
FROM overall o JOIN market m USING (quarter)
"""

RENTAL_DEMAND_SQL = f"""
SELECT DISTINCT suburb, quarter, new_bonds, total_bonds,
       CASE WHEN total_bonds <> 0 THEN new_bonds / total_bonds END AS demand_ratio
FROM ({_DISTINCT_FACT}) WHERE dwelling_scope = 'All'
"""

DWELLING_MIX_SQL = f"""
WITH per_type AS (
    SELECT suburb, quarter, dwelling_type, sum(total_bonds)::BIGINT AS bonds
    FROM ({_DISTINCT_FACT}) WHERE dwelling_scope = 'Detailed'
    GROUP BY ALL HAVING sum(total_bonds) IS NOT NULL
)
SELECT suburb, quarter, dwelling_type, bonds,
       CASE WHEN sum(bonds) OVER w <> 0 THEN bonds / sum(bonds) OVER w END AS share,
       CAST(rank() OVER (PARTITION BY suburb, quarter ORDER BY bonds DESC) AS INTEGER) AS type_rank
FROM per_type WINDOW w AS (PARTITION BY suburb, quarter)
"""

DEMAND_BY_DWELLING_TYPE_SQL = f"""
SELECT quarter, dwelling_type, sum(new_bonds)::BIGINT AS new_bonds, sum(total_bonds)::BIGINT AS total_bonds,
       CASE WHEN sum(total_bonds) <> 0 THEN sum(new_bonds) / sum(total_bonds) END AS demand_ratio
FROM ({_DISTINCT_FACT}) WHERE dwelling_scope = 'Detailed' GROUP BY ALL
"""

RENT_TREND_SQL = f"""
WITH rents AS (
    SELECT suburb, dwelling_type, bedrooms, quarter, avg(DISTINCT median_rent) AS rent,
           (CAST(left(quarter, 4) AS INTEGER) - 2021) * 4 + CAST(right(quarter, 1) AS INTEGER) - 1 AS t
    FROM ({_DISTINCT_FACT}) GROUP BY ALL
)
SELECT a.suburb, a.dwelling_type, a.bedrooms, a.quarter,
       make_date(CAST(left(a.quarter, 4) AS INTEGER), CAST(right(a.quarter, 1) AS INTEGER) * 3 - 2, 1) AS quarter_date,
       a.rent, a.rent - p1.rent AS change_1q, a.rent - p4.rent AS change_4q,
       CASE WHEN p1.rent <> 0 THEN (a.rent - p1.rent) / p1.rent END AS pct_change_1q,
       CASE WHEN p4.rent <> 0 THEN (a.rent - p4.rent) / p4.rent END AS pct_change_4q
FROM rents a
LEFT JOIN rents p1 ON a.suburb IS NOT DISTINCT FROM p1.suburb AND a.dwelling_type IS NOT DISTINCT FROM p1.dwelling_type
     AND a.bedrooms IS NOT DISTINCT FROM p1.bedrooms AND p1.t = a.t - 1
LEFT JOIN rents p4 ON a.suburb IS NOT DISTINCT FROM p4.suburb AND a.dwelling_type IS NOT DISTINCT FROM p4.dwelling_type
     AND a.bedrooms IS NOT DISTINCT FROM p4.bedrooms AND p4.t = a.t - 4
"""

MARKET_TREND_BY_TYPE_SQL = f"""
WITH g AS (
    SELECT quarter, dwelling_type, bedrooms, avg(median_rent) AS mean_rent,
           count(DISTINCT CASE WHEN median_rent IS NOT NULL THEN suburb END) AS n_suburbs,
           (CAST(left(quarter, 4) AS INTEGER) - 2021) * 4 + CAST(right(quarter, 1) AS INTEGER) - 1 AS t
    FROM ({_DISTINCT_FACT}) WHERE dwelling_scope = 'Detailed' GROUP BY ALL
)
SELECT a.quarter, a.dwelling_type, a.bedrooms, a.mean_rent, a.n_suburbs, a.mean_rent - p.mean_rent AS yoy_change
FROM g a LEFT JOIN g p ON a.dwelling_type IS NOT DISTINCT FROM p.dwelling_type
     AND a.bedrooms IS NOT DISTINCT FROM p.bedrooms AND p.t = a.t - 4
"""

_OCCUPATION_GROUPS = f"""
SELECT f.*, d.occupation_group_code, d.occupation_group
FROM (SELECT DISTINCT * FROM ({OCCUPATION_FACT_SQL})) f
JOIN (SELECT DISTINCT occupation_detail_code, occupation_group_code, occupation_group FROM ({OCCUPATION_DIM_SQL})) d
  ON f.occupation_detail_code = d.occupation_detail_code
"""

TOP_OCCUPATIONS_SQL = f"""
WITH g AS (
    SELECT sa2_area, year, occupation_group_code, occupation_group, sum(projected_workers)::BIGINT AS workers
    FROM ({_OCCUPATION_GROUPS}) GROUP BY ALL
), r AS (
    SELECT *, CASE WHEN sum(workers) OVER w <> 0 THEN workers / sum(workers) OVER w END AS share,
           CAST(row_number() OVER (PARTITION BY sa2_area, year ORDER BY workers DESC NULLS LAST,
                occupation_group_code ASC NULLS FIRST, occupation_group ASC NULLS FIRST) AS INTEGER) AS group_rank
    FROM g WINDOW w AS (PARTITION BY sa2_area, year)
)
SELECT sa2_area, year, group_rank, occupation_group_code, occupation_group, workers, share
FROM r WHERE group_rank <= 5
"""

OCCUPATION_GROWTH_SQL = f"""
SELECT sa2_area, occupation_group_code, occupation_group,
       sum(CASE WHEN year = 2021 THEN projected_workers END)::BIGINT AS workers_2021,
       sum(CASE WHEN year = 2036 THEN projected_workers END)::BIGINT AS workers_2036,
       (sum(CASE WHEN year = 2036 THEN projected_workers END) - sum(CASE WHEN year = 2021 THEN projected_workers END))::BIGINT AS change,
       CASE WHEN sum(CASE WHEN year = 2021 THEN projected_workers END) <> 0 THEN
         (sum(CASE WHEN year = 2036 THEN projected_workers END) - sum(CASE WHEN year = 2021 THEN projected_workers END))
         / sum(CASE WHEN year = 2021 THEN projected_workers END) END AS pct_change
FROM ({_OCCUPATION_GROUPS}) GROUP BY ALL
"""

AFFORDABILITY_RENTS_SQL = f"""
    SELECT suburb, avg(DISTINCT median_rent) AS rent FROM ({_DISTINCT_FACT})
    WHERE quarter = '2026-Q1' AND dwelling_scope = 'All' AND median_rent IS NOT NULL GROUP BY suburb
"""

AFFORDABILITY_RANKING_SQL = f"""
WITH r AS ({AFFORDABILITY_RENTS_SQL})
SELECT * FROM (SELECT 'cheapest' AS direction, CAST(row_number() OVER (ORDER BY rent, suburb) AS INTEGER) AS rank,
                      suburb, rent FROM r) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'dearest' AS direction, CAST(row_number() OVER (ORDER BY rent DESC, suburb) AS INTEGER) AS rank,
                      suburb, rent FROM r) WHERE rank <= 10
"""

SUBURB_SNAPSHOT_SQL = f"""
WITH f AS ({_DISTINCT_FACT}),
latest AS (SELECT suburb, max(quarter) AS quarter FROM f WHERE dwelling_scope = 'All' AND median_rent IS NOT NULL
           GROUP BY suburb)
SELECT l.suburb, l.quarter,
       (SELECT avg(DISTINCT median_rent) FROM f WHERE f.suburb = l.suburb AND f.quarter = l.quarter
                                                AND f.dwelling_scope = 'All') AS rent,
       (SELECT sum(total_bonds)::BIGINT FROM f WHERE f.suburb = l.suburb AND f.quarter = l.quarter
                                               AND f.dwelling_scope = 'All') AS total_bonds,
       (SELECT sum(new_bonds)::BIGINT FROM f WHERE f.suburb = l.suburb AND f.quarter = l.quarter
                                             AND f.dwelling_scope = 'All') AS new_bonds,
       (SELECT count(DISTINCT dwelling_type) FROM f WHERE f.suburb = l.suburb AND f.quarter = l.quarter
              AND f.dwelling_scope = 'Detailed' AND f.total_bonds > 0) AS n_types
FROM latest l
"""

SUBURB_COMPARISON_SQL = f"""
WITH f AS ({_DISTINCT_FACT}),
listed AS (SELECT 'Kelvale City' AS suburb, 0 AS pos
           UNION ALL SELECT min(suburb), 1 FROM f WHERE suburb <> 'Kelvale City' HAVING min(suburb) IS NOT NULL),
g AS (
    SELECT f.quarter, f.suburb, f.dwelling_type, f.bedrooms, l.pos, avg(DISTINCT f.median_rent) AS rent,
           sum(f.total_bonds)::BIGINT AS total_bonds, sum(f.new_bonds)::BIGINT AS new_bonds
    FROM f JOIN listed l ON f.suburb = l.suburb GROUP BY ALL
)
SELECT a.quarter, a.suburb, a.dwelling_type, a.bedrooms, a.rent, a.total_bonds, a.new_bonds, a.rent - b.rent AS rent_gap
FROM g a LEFT JOIN g b ON b.pos = 0 AND a.quarter = b.quarter
     AND a.dwelling_type IS NOT DISTINCT FROM b.dwelling_type AND a.bedrooms IS NOT DISTINCT FROM b.bedrooms
"""
