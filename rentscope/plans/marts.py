"""Marts: the housing fact, the suburb dimension and the occupation star.

The housing fact adds bonds held and new bonds to each rent row on suburb, dwelling type,
bedrooms (NULL matching NULL) and quarter. Each sheet is shuffled once, as wide rows, by suburb and
dwelling type, and the rows of a series meet while they are wide, so there is one group per series
and not one per quarter. In each quarter equal values count as one, with their number of rows, so a
series that was loaded many times does not fan out. Counts are expanded once, at the end; consumers
that want distinct rows never expand them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import label_start_date, label_year, period_columns
from rentscope.functions.periods import column_quarter
from rentscope.operators.reshape import repeat_rows, series_partitions
from rentscope.plans.staging import (
    DEFAULT_RULES,
    STAGE_ALL_BONDS_SQL,
    STAGE_NEW_BONDS_SQL,
    STAGE_OCCUPATIONS_SQL,
    STAGE_RENTS_SQL,
    STAGE_SUBURBS_SQL,
    HOUSING_KEYS,
    SERIES_KEYS,
    StagingRules,
    prepare_sheet,
    stage_occupations_frame,
    stage_suburbs,
)
from rentscope.sources.raw import HousingSources, read_raw
from rentscope.storage import TableStore

FACT_COLUMNS = ["suburb", "dwelling_type", "bedrooms", "dwelling_scope", "quarter", "quarter_date",
                "year", "median_rent", "total_bonds", "new_bonds"]


def _sheet_quarters(sheet: DataFrame) -> dict[str, str]:
    """The quarter label of each quarter column, with the column's name."""
    named = [(quarter, c) for c in period_columns(sheet.columns) if (quarter := column_quarter(c))]
    if len(dict(named)) < len(named):
        raise ValueError(f"a quarter has more than one column: {[c for _, c in named]}")
    return dict(named)


def _series_values(wide: DataFrame, measure: str, columns: list[str], partitions: int) -> DataFrame:
    """The distinct wide rows of each series, with their values of ``columns`` as one array and their number of rows.

    The sheet's rows are shuffled once; nothing moves after that."""
    values = F.array(*(F.col(f"`{c}`") for c in columns)).alias("_values")
    rows = wide.repartition(partitions, "suburb", "dwelling_type").select(*HOUSING_KEYS, values, "_copies")
    return (rows.groupBy(*HOUSING_KEYS, "_values").agg(F.sum("_copies").alias("_copies"))
            .select(*SERIES_KEYS, F.lit(measure).alias("_measure"), F.struct("dwelling_scope", "_values", "_copies").alias("_row")))


def _values_at(rows: Column, place: Column) -> Column:
    """The distinct values that a series' wide rows hold at ``place``, NULL among them, with their number of rows."""
    def value(row: Column) -> Column:
        return F.struct(row["dwelling_scope"].alias("dwelling_scope"), F.get(row["_values"], place).alias("_value"))

    def counted(found: Column) -> Column:
        equal = F.filter(rows, lambda row: value(row) == found)
        copies = F.aggregate(equal, F.lit(0).cast("bigint"), lambda n, row: n + row["_copies"])
        return F.struct(found["dwelling_scope"].alias("dwelling_scope"), found["_value"].alias("_value"), copies.alias("_copies"))

    only = F.get(rows, F.lit(0))  # most series have one row in a sheet
    alone = F.struct(only["dwelling_scope"].alias("dwelling_scope"), F.get(only["_values"], place).alias("_value"), only["_copies"].alias("_copies"))
    return (F.when(F.size(rows) == 1, F.array(alone))
            .when(F.size(rows) > 1, F.transform(F.array_distinct(F.transform(rows, value)), counted)))


def housing_fact_frame(sources: HousingSources, distinct: bool = False,
                       rules: StagingRules = DEFAULT_RULES, expand: bool = True) -> DataFrame:
    """The housing fact.

    With ``distinct=False`` every row is kept with its multiplicity: raw repeats, several list
    rows matching one name, several bond rows matching one rent row, and a suburb listed twice
    under its exact name all multiply rows. With ``distinct=True`` the result is the set of
    distinct fact rows, computed without ever expanding those copies. With ``expand=False``
    each row carries its multiplicity in ``_copies`` instead of being repeated.
    """
    periods = period_columns(sources.rents.columns)
    for other in (sources.all_bonds, sources.new_bonds):
        missing = {p.lower() for p in periods} - {c.lower() for c in period_columns(other.columns)}
        if missing:
            raise ValueError(f"bond sheet lacks period columns {sorted(missing)}")
    staged_list = stage_suburbs(sources.suburbs)
    partitions = series_partitions(sources.rents, sources.all_bonds, sources.new_bonds)

    # A suburb listed more than once under its exact spelling repeats its fact rows; that count
    # travels with the rent row from the list match, so no join is needed for it.
    rents = (prepare_sheet(sources.rents, staged_list, rules)
             .withColumn("_copies", F.col("_copies") * F.greatest("_exact_copies", F.lit(1))).drop("_exact_copies"))
    quarters = _sheet_quarters(sources.rents)
    rows = _series_values(rents, "median_rent", list(quarters.values()), partitions)
    for measure, raw in (("total_bonds", sources.all_bonds), ("new_bonds", sources.new_bonds)):
        # A series without a suburb or dwelling type matches none.
        bonds = prepare_sheet(raw, staged_list, rules).drop("_exact_copies").dropna(subset=["suburb", "dwelling_type"])
        columns = _sheet_quarters(raw)
        rows = rows.unionByName(_series_values(bonds.withColumn("dwelling_scope", F.lit(None).cast("string")), measure,
                                               [columns[q] for q in quarters], partitions))

    # The sheets' rows of one series meet in one row. In each quarter every rent value is then paired with
    # every value of the others, as a join would do.
    held = {m: F.collect_list(F.when(F.col("_measure") == m, F.col("_row"))).alias(f"_{m}") for m in ("median_rent", "total_bonds", "new_bonds")}
    series = rows.groupBy(*SERIES_KEYS).agg(*held.values()).where(F.size("_median_rent") > 0)
    fact = series.select("*", F.posexplode(F.array(*map(F.lit, quarters))).alias("_place", "quarter"))
    fact = fact.withColumn("_rent", F.explode(_values_at(F.col("_median_rent"), F.col("_place"))))
    copies = F.col("_rent._copies")
    for measure in ("total_bonds", "new_bonds"):
        fact = fact.withColumn(f"_one_{measure}", F.explode_outer(_values_at(F.col(f"_{measure}"), F.col("_place"))))
        copies = copies * F.coalesce(f"_one_{measure}._copies", F.lit(1))
    fact = fact.select("suburb", "dwelling_type", "bedrooms", "_rent.dwelling_scope", "quarter", F.col("_rent._value").alias("median_rent"),
                       F.col("_one_total_bonds._value").alias("total_bonds"), F.col("_one_new_bonds._value").alias("new_bonds"),
                       copies.alias("_copies"))

    fact = fact.withColumns({"quarter_date": label_start_date("quarter"), "year": label_year("quarter")})
    if distinct:
        return fact.select(*FACT_COLUMNS)
    fact = fact.select(*FACT_COLUMNS, "_copies")
    return repeat_rows(fact, "_copies") if expand else fact


def suburb_dim_frame(sources: HousingSources, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    """Each distinct suburb of the rent series, with coordinates looked up by exact name.

    A rent row counts even when its value is NULL, so distinct suburbs of the kept wide rows are
    the same as those of the long series. A name listed twice gives two rows; no match gives
    NULL coordinates."""
    staged_list = stage_suburbs(sources.suburbs)
    suburbs = prepare_sheet(sources.rents, staged_list, rules).select("suburb").distinct()
    lookup = staged_list.where(F.col("suburb").isNotNull()).withColumnRenamed("suburb", "_name")
    return (suburbs.join(lookup, F.col("suburb") == F.col("_name"), "left")
            .select("suburb", "longitude", "latitude"))


def occupation_fact_frame(staged: DataFrame) -> DataFrame:
    return staged.select("sa2_area", "occupation_detail_code", "year", "projected_workers")


def occupation_dim_frame(staged: DataFrame) -> DataFrame:
    return staged.select("occupation_group_code", "occupation_group", "occupation_detail_code",
                         "occupation_detail").distinct()


def sa_geography_dim_frame(staged: DataFrame) -> DataFrame:
    return staged.select("sa4_area", "sa2_area").distinct()


# Jobs: (spark, data_dir) in, the built mart out. Each also stores its table in ``store``
# (a fresh one under the shared folder unless given), replacing any previous one.

def _store(spark: SparkSession, store: TableStore | None) -> TableStore:
    return store if store is not None else TableStore.scratch(spark, "marts")


def build_housing_fact(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Full build of fct_housing, replacing any stored one; returns the stored table.

    The table is partitioned by quarter, the unit the incremental load appends."""
    store = _store(spark, store)
    store.overwrite(housing_fact_frame(HousingSources.load(spark, data_dir)), "fct_housing",
                    partition_by=["quarter"])
    return store.read("fct_housing").select(*FACT_COLUMNS)


def build_suburb_dim(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Suburb dimension (dim_suburbs): suburbs with rent rows and their coordinates."""
    store = _store(spark, store)
    store.overwrite(suburb_dim_frame(HousingSources.load(spark, data_dir)), "dim_suburbs")
    return store.read("dim_suburbs")


def build_occupation_fact(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Occupation fact (fct_occupations): workers per SA2 area, detail code and year."""
    store = _store(spark, store)
    staged = stage_occupations_frame(read_raw(spark, data_dir, "occupation_rows"))
    store.overwrite(occupation_fact_frame(staged), "fct_occupations")
    return store.read("fct_occupations")


def build_occupation_dim(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Occupation dimension (dim_occupations): distinct group and detail codes and names."""
    store = _store(spark, store)
    staged = stage_occupations_frame(read_raw(spark, data_dir, "occupation_rows"))
    store.overwrite(occupation_dim_frame(staged), "dim_occupations")
    return store.read("dim_occupations")


def build_sa_geography_dim(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Statistical-area dimension (dim_sa_geography): distinct SA4 and SA2 pairs."""
    store = _store(spark, store)
    staged = stage_occupations_frame(read_raw(spark, data_dir, "occupation_rows"))
    store.overwrite(sa_geography_dim_frame(staged), "dim_sa_geography")
    return store.read("dim_sa_geography")


# Reference SQL (DuckDB, over the raw tables as views): the fact as long-format joins.
HOUSING_FACT_SQL = f"""
WITH stg_suburbs AS ({STAGE_SUBURBS_SQL}),
stg_rents AS ({STAGE_RENTS_SQL}),
stg_all_bonds AS ({STAGE_ALL_BONDS_SQL}),
stg_new_bonds AS ({STAGE_NEW_BONDS_SQL})
SELECT r.suburb, r.dwelling_type, r.bedrooms, r.dwelling_scope, r.quarter, r.quarter_date,
       TRY_CAST(left(r.quarter, 4) AS BIGINT) AS year, r.median_rent, a.total_bonds, n.new_bonds
FROM stg_rents r
LEFT JOIN stg_all_bonds a
  ON r.suburb = a.suburb AND r.dwelling_type = a.dwelling_type
 AND r.bedrooms IS NOT DISTINCT FROM a.bedrooms AND r.quarter = a.quarter
LEFT JOIN stg_new_bonds n
  ON r.suburb = n.suburb AND r.dwelling_type = n.dwelling_type
 AND r.bedrooms IS NOT DISTINCT FROM n.bedrooms AND r.quarter = n.quarter
LEFT JOIN stg_suburbs s ON r.suburb = s.suburb
WHERE r.quarter IS NOT NULL
"""

SUBURB_DIM_SQL = f"""
WITH stg_suburbs AS ({STAGE_SUBURBS_SQL}),
stg_rents AS ({STAGE_RENTS_SQL})
SELECT r.suburb, s.longitude, s.latitude
FROM (SELECT DISTINCT suburb FROM stg_rents) r LEFT JOIN stg_suburbs s ON r.suburb = s.suburb
"""

OCCUPATION_FACT_SQL = f"""
SELECT sa2_area, occupation_detail_code, year, projected_workers FROM ({STAGE_OCCUPATIONS_SQL})
"""

OCCUPATION_DIM_SQL = f"""
SELECT DISTINCT occupation_group_code, occupation_group, occupation_detail_code, occupation_detail
FROM ({STAGE_OCCUPATIONS_SQL})
"""

SA_GEOGRAPHY_DIM_SQL = f"SELECT DISTINCT sa4_area, sa2_area FROM ({STAGE_OCCUPATIONS_SQL})"
