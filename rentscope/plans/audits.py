"""Audits that explain where rows go: dropped, lost, duplicated, revised or conflicting.

Each is a plain aggregation or anti join over the raw tables and staging logic, so it scales with
the inputs; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import duckdb_sql
from rentscope.functions import (
    bedrooms,
    dwelling_scope,
    dwelling_type,
    label_year,
    match_key,
    period_columns,
    postcode_in_range,
    quarter_label,
    quarter_start_date,
)
from rentscope.operators.joins import key_counts, match_list
from rentscope.operators.reshape import repeat_rows, series_partitions, unpivot_in_place, unpivot_keep_nulls
from rentscope.plans.marts import HOUSING_FACT_SQL, SUBURB_DIM_SQL, housing_fact_frame, suburb_dim_frame
from rentscope.plans.staging import (
    DEFAULT_RULES,
    STAGE_ALL_BONDS_SQL,
    STAGE_NEW_BONDS_SQL,
    STAGE_OCCUPATIONS_SQL,
    STAGE_RENTS_SQL,
    HOUSING_KEYS,
    SERIES_KEYS,
    clean_sheet_suburb,
    prepare_sheet,
    stage_occupations_frame,
    stage_suburbs,
)
from rentscope.sources.raw import SHEET_TABLES, HousingSources, read_raw


def _sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in SHEET_TABLES}


def clean_suburb_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw sheet suburb text with its postcode-filter outcome and cleaned name."""
    texts = None
    for df in _sheets(spark, data_dir).values():
        part = df.select(F.col("suburb").alias("raw_suburb"))
        texts = part if texts is None else texts.unionByName(part)
    distinct = texts.distinct()
    return distinct.select(
        "raw_suburb",
        postcode_in_range("raw_suburb", DEFAULT_RULES.postcode_low, DEFAULT_RULES.postcode_high).alias("passes"),
        clean_sheet_suburb("raw_suburb").alias("cleaned"),
    )


def parse_dwelling_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw dwelling label with its type, bedrooms and scope."""
    labels = None
    for df in _sheets(spark, data_dir).values():
        part = df.select("dwelling")
        labels = part if labels is None else labels.unionByName(part)
    distinct = labels.distinct()
    return distinct.select("dwelling", dwelling_type("dwelling").alias("dwelling_type"),
                           bedrooms("dwelling").alias("bedrooms"),
                           dwelling_scope("dwelling").alias("dwelling_scope"))


def quarter_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rent table's period columns decoded into quarter label, start date and year.

    The column list is schema metadata; it becomes a one-column DataFrame decoded with the same
    Column expressions the staging uses."""
    raw = read_raw(spark, data_dir, "sub_rents")
    names = [(c.upper(),) for c in period_columns(raw.columns)]
    periods = spark.createDataFrame(names, "period string")
    quarter = quarter_label("period")
    return periods.select("period", quarter.alias("quarter"), quarter_start_date("period").alias("quarter_date"),
                          label_year(quarter).alias("year"))


def housing_fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing fact grain keys held by more than one row, counted without expanding copies."""
    fact = housing_fact_frame(HousingSources.load(spark, data_dir), expand=False)
    keys = ["suburb", "dwelling_type", "bedrooms", "quarter"]
    return (fact.groupBy(*keys).agg(F.sum("_copies").cast("bigint").alias("n_rows"))
            .where(F.col("n_rows") > 1))


def duplicate_suburb_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned suburb names held by two or more list rows, with their number of distinct points."""
    staged = stage_suburbs(read_raw(spark, data_dir, "suburb_points")).where(F.col("suburb").isNotNull())
    return (staged.groupBy("suburb")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct("longitude", "latitude")).alias("n_points"))
            .where(F.col("n_rows") > 1))


def dropped_rent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent sheet rows the staging drops, per raw suburb text: reason and number of rows."""
    sources = HousingSources.load(spark, data_dir)
    staged_list = stage_suburbs(sources.suburbs)
    per_text = sources.rents.groupBy("suburb").agg(F.count(F.lit(1)).alias("n_rows"))
    passes = postcode_in_range("suburb", DEFAULT_RULES.postcode_low, DEFAULT_RULES.postcode_high)
    flagged = per_text.withColumn("_passes", passes).withColumn("_clean", clean_sheet_suburb("suburb"))
    matched = match_list(flagged, match_key("_clean"), staged_list, match_key("suburb"), how="left")
    reason = (F.when(~F.col("_passes"), F.lit("postcode"))
              .when(F.col("_copies").isNull(), F.lit("unlisted")))
    return (matched.select(F.col("suburb").alias("raw_suburb"), reason.alias("reason"), "n_rows")
            .where(F.col("reason").isNotNull()))


def suburbs_without_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburb dimension rows without a point, and whether the name matched no list entry."""
    sources = HousingSources.load(spark, data_dir)
    dim = suburb_dim_frame(sources).where(F.col("longitude").isNull() | F.col("latitude").isNull())
    listed = key_counts(stage_suburbs(sources.suburbs), F.col("suburb"), "_name", "_n")
    joined = dim.join(listed, F.col("suburb") == F.col("_name"), "left")
    reason = F.when(F.col("_n").isNull(), F.lit("no_exact_match")).otherwise(F.lit("null_point"))
    return joined.select("suburb", reason.alias("reason")).distinct()


def lost_bond_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bond staging rows that no rent staging row matches, so the housing fact loses them."""
    sources = HousingSources.load(spark, data_dir)
    staged_list = stage_suburbs(sources.suburbs)
    rent_keys = (prepare_sheet(sources.rents, staged_list).select(*SERIES_KEYS).distinct()
                 .select(*[F.col(k).alias(f"_r_{k}") for k in SERIES_KEYS], F.lit(True).alias("_has_rent")))
    cond = ((F.col("suburb") == F.col("_r_suburb")) & (F.col("dwelling_type") == F.col("_r_dwelling_type"))
            & F.col("bedrooms").eqNullSafe(F.col("_r_bedrooms")))
    parts = []
    for source, raw in (("all_bonds", sources.all_bonds), ("new_bonds", sources.new_bonds)):
        wide = prepare_sheet(raw, staged_list)
        flagged = wide.join(rent_keys, cond, "left").drop(*[f"_r_{k}" for k in SERIES_KEYS])
        periods = period_columns(raw.columns)
        long = unpivot_keep_nulls(flagged, HOUSING_KEYS + ["_copies", "_has_rent"], periods, "period", "bonds")
        long = long.withColumn("quarter", quarter_label("period"))
        # A quarter that cannot be decoded never matches, so its rows are lost as well.
        lost = long.where(F.col("_has_rent").isNull() | F.col("quarter").isNull())
        parts.append(repeat_rows(
            lost.select(F.lit(source).alias("source"), *SERIES_KEYS, "quarter", "bonds", "_copies"), "_copies"))
    return parts[0].unionByName(parts[1])


def revised_quarter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sheet, series whose repeated loads disagree on a quarter's value."""
    parts = []
    for name, df in _sheets(spark, data_dir).items():
        periods = {c: F.lit(c) for c in period_columns(df.columns)}
        series = df.repartition(series_partitions(df), "suburb", "dwelling")
        long = unpivot_in_place(series, ["suburb", "dwelling"], periods, "quarter", "value")
        per_cell = (long.where(F.col("value").isNotNull())
                    .groupBy("suburb", "dwelling", "quarter")
                    .agg(F.count_distinct("value").alias("n_values"), F.min("value").alias("min_value"),
                         F.max("value").alias("max_value"))
                    .where(F.col("n_values") > 1))
        parts.append(per_cell.select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide sheet rows loaded more than once with identical content, with their copy count."""
    parts = []
    for name, df in _sheets(spark, data_dir).items():
        dup = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        parts.append(dup.select(F.lit(name).alias("table_name"), *df.columns, "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def occupation_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes with several names and SA2 areas under several SA4 regions.

    Pairs are deduplicated first; each kept key's list holds only its distinct values."""
    staged = stage_occupations_frame(read_raw(spark, data_dir, "occupation_rows"))
    kinds = (("detail_code", "occupation_detail_code", "occupation_detail"),
             ("group_code", "occupation_group_code", "occupation_group"),
             ("sa2_area", "sa2_area", "sa4_area"))
    pairs = None
    for kind, key, value in kinds:
        part = staged.select(F.lit(kind).alias("kind"), F.col(key).alias("key_value"), F.col(value).alias("value"))
        pairs = part if pairs is None else pairs.unionByName(part)
    distinct = pairs.where(F.col("key_value").isNotNull() & F.col("value").isNotNull()).distinct()
    grouped = distinct.groupBy("kind", "key_value").agg(
        F.count(F.lit(1)).alias("n_values"), F.array_sort(F.collect_list("value")).alias("names_list"))
    return grouped.where(F.col("n_values") > 1)


__all__ = [
    "clean_suburb_names", "parse_dwelling_labels", "quarter_calendar", "housing_fact_grain_check",
    "duplicate_suburb_names", "dropped_rent_rows", "suburbs_without_coordinates", "lost_bond_rows",
    "revised_quarter_values", "duplicate_raw_rows", "occupation_code_conflicts",
]


# Reference SQL (DuckDB, over the raw tables as views) that tests compare the audits with.
_SHEET_UNION_SUBURBS = " UNION ALL ".join(f"SELECT suburb FROM {t}" for t in SHEET_TABLES)
_SHEET_UNION_DWELLINGS = " UNION ALL ".join(f"SELECT dwelling FROM {t}" for t in SHEET_TABLES)

CLEAN_SUBURB_NAMES_SQL = f"""
SELECT raw_suburb, {duckdb_sql.postcode_passes('raw_suburb')} AS passes, {duckdb_sql.clean_suburb('raw_suburb')} AS cleaned
FROM (SELECT DISTINCT suburb AS raw_suburb FROM ({_SHEET_UNION_SUBURBS}))
"""

PARSE_DWELLING_LABELS_SQL = f"""
SELECT dwelling, {duckdb_sql.dwelling_type('dwelling')} AS dwelling_type, {duckdb_sql.bedrooms('dwelling')} AS bedrooms,
       {duckdb_sql.dwelling_scope('dwelling')} AS dwelling_scope
FROM (SELECT DISTINCT dwelling FROM ({_SHEET_UNION_DWELLINGS}))
"""

HOUSING_FACT_GRAIN_SQL = f"""
SELECT suburb, dwelling_type, bedrooms, quarter, count(*) AS n_rows
FROM ({HOUSING_FACT_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_SUBURB_NAMES_SQL = f"""
SELECT suburb, count(*) AS n_rows, count(DISTINCT {{'lon': longitude, 'lat': latitude}}) AS n_points
FROM ({duckdb_sql.stage_suburbs_sql()}) WHERE suburb IS NOT NULL GROUP BY suburb HAVING count(*) > 1
"""

DROPPED_RENT_ROWS_SQL = f"""
WITH sub AS ({duckdb_sql.stage_suburbs_sql()}),
texts AS (SELECT suburb AS raw_suburb, count(*) AS n_rows FROM sub_rents GROUP BY suburb),
flagged AS (
    SELECT raw_suburb, n_rows, {duckdb_sql.postcode_passes('raw_suburb')} AS passes,
           EXISTS (SELECT 1 FROM sub s WHERE lower(trim(s.suburb)) = lower(trim({duckdb_sql.clean_suburb('raw_suburb')}))) AS listed
    FROM texts
)
SELECT raw_suburb, CASE WHEN NOT passes THEN 'postcode' ELSE 'unlisted' END AS reason, n_rows
FROM flagged WHERE NOT passes OR NOT listed
"""

SUBURBS_WITHOUT_COORDINATES_SQL = f"""
WITH sub AS ({duckdb_sql.stage_suburbs_sql()})
SELECT DISTINCT d.suburb,
       CASE WHEN EXISTS (SELECT 1 FROM sub s WHERE s.suburb = d.suburb) THEN 'null_point' ELSE 'no_exact_match' END AS reason
FROM ({SUBURB_DIM_SQL}) d WHERE d.longitude IS NULL OR d.latitude IS NULL
"""

LOST_BOND_ROWS_SQL = f"""
WITH r AS ({STAGE_RENTS_SQL})
SELECT 'all_bonds' AS source, b.suburb, b.dwelling_type, b.bedrooms, b.quarter, b.total_bonds AS bonds
FROM ({STAGE_ALL_BONDS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.suburb = b.suburb AND r.dwelling_type = b.dwelling_type
                  AND r.bedrooms IS NOT DISTINCT FROM b.bedrooms AND r.quarter = b.quarter)
UNION ALL
SELECT 'new_bonds', b.suburb, b.dwelling_type, b.bedrooms, b.quarter, b.new_bonds
FROM ({STAGE_NEW_BONDS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.suburb = b.suburb AND r.dwelling_type = b.dwelling_type
                  AND r.bedrooms IS NOT DISTINCT FROM b.bedrooms AND r.quarter = b.quarter)
"""

REVISED_QUARTER_VALUES_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, suburb, dwelling, quarter, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT * FROM {t} UNPIVOT (value FOR quarter IN (COLUMNS(* EXCLUDE (suburb, dwelling)))))
GROUP BY ALL HAVING count(DISTINCT value) > 1
""" for t in SHEET_TABLES)

DUPLICATE_RAW_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, *, count(*) AS copies FROM {t} GROUP BY ALL HAVING count(*) > 1" for t in SHEET_TABLES)

OCCUPATION_CODE_CONFLICTS_SQL = f"""
WITH s AS ({STAGE_OCCUPATIONS_SQL}),
pairs AS (
    SELECT 'detail_code' AS kind, occupation_detail_code AS key_value, occupation_detail AS value FROM s
    UNION ALL SELECT 'group_code', occupation_group_code, occupation_group FROM s
    UNION ALL SELECT 'sa2_area', sa2_area, sa4_area FROM s
)
SELECT kind, key_value, count(DISTINCT value) AS n_values, list_sort(list(DISTINCT value)) AS names_list
FROM pairs WHERE key_value IS NOT NULL AND value IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT value) > 1
"""

QUARTER_CALENDAR_SQL = f"""
SELECT upper(column_name) AS period, {duckdb_sql.quarter_label('upper(column_name)')} AS quarter,
       {duckdb_sql.quarter_date('upper(column_name)')} AS quarter_date,
       TRY_CAST(left({duckdb_sql.quarter_label('upper(column_name)')}, 4) AS BIGINT) AS year
FROM (DESCRIBE sub_rents) WHERE lower(column_name) NOT IN ('suburb', 'dwelling')
"""
