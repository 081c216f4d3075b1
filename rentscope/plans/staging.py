"""Staging models: cleaned, long-format views over the raw tables.

The three sheet tables share one staging recipe (``prepare_sheet``): filter postcodes on the raw
name, strip postcodes and apply aliases, keep suburbs found in the suburb list (ignoring case and
outer spaces), and parse the dwelling label. That is done once per wide row, before the 21-fold
unpivot. ``prepare_sheet`` keeps the rows wide and carries the number of matching list rows in
``_copies`` so that joins downstream stay one row per raw row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions import duckdb_sql
from rentscope.functions import (
    apply_aliases,
    bedrooms,
    dwelling_scope,
    dwelling_type,
    match_key,
    period_columns,
    postcode_in_range,
    quarter_label,
    quarter_start_date,
    strip_postcode,
    strip_state_qualifier,
    title_case,
    trim_spaces,
    whole_number,
)
from rentscope.operators.reshape import repeat_rows, unpivot_keep_nulls
from rentscope.sources.raw import HousingSources, read_raw

SERIES_KEYS = ["suburb", "dwelling_type", "bedrooms"]
HOUSING_KEYS = ["suburb", "dwelling_type", "bedrooms", "dwelling_scope"]

# Projection years of the occupation table and the raw columns that hold them.
PROJECTION_COLUMNS = {2021: "sc2_2021", 2026: "sc2_2026", 2031: "sc2_2031", 2036: "sc2_2036"}


@dataclass(frozen=True)
class StagingRules:
    """Parameters of the sheet cleaning that the source data fixes."""

    postcode_low: int = 4000
    postcode_high: int = 4179
    # The sheets name the city centre by its bare name; the suburb list calls it "Kelvale City".
    aliases: Mapping[str, str] = field(default_factory=lambda: {"Kelvale": "Kelvale City"})


DEFAULT_RULES = StagingRules()


def clean_sheet_suburb(raw: str = "suburb", rules: StagingRules = DEFAULT_RULES):
    """Cleaned, aliased suburb name of a raw sheet suburb text."""
    return apply_aliases(strip_postcode(raw), rules.aliases)


def stage_suburbs(suburb_points: DataFrame) -> DataFrame:
    """Suburb list with trimmed, title-cased names; one row per listed row, nothing dropped."""
    return suburb_points.select(
        title_case(trim_spaces("suburb_name")).alias("suburb"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("latitude").cast("double").alias("latitude"),
    )


def prepare_sheet(raw: DataFrame, staged_suburbs: DataFrame,
                  rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    """Wide sheet rows after filtering, cleaning, the suburb-list match and dwelling parsing.

    Columns: suburb, dwelling_type, bedrooms, dwelling_scope, the period columns, ``_copies``.
    """
    periods = period_columns(raw.columns)
    kept = raw.where(postcode_in_range("suburb", rules.postcode_low, rules.postcode_high))
    cleaned = kept.withColumn("suburb", clean_sheet_suburb("suburb", rules))
    listed = cleaned.join(list_counts(staged_suburbs), match_key("suburb") == F.col("_list_key"))
    exact = F.coalesce(F.element_at(F.map_from_entries("_spellings"), F.col("suburb")), F.lit(0))
    return listed.select(
        "suburb",
        dwelling_type("dwelling").alias("dwelling_type"),
        bedrooms("dwelling").alias("bedrooms"),
        dwelling_scope("dwelling").alias("dwelling_scope"),
        *periods,
        "_copies",
        exact.alias("_exact_copies"),
    )


def list_counts(staged_suburbs: DataFrame) -> DataFrame:
    """The suburb list aggregated to one row per match key (case and outer spaces ignored):
    ``_copies``, the number of list rows with that key, and ``_spellings``, each exact spelling
    under the key with its number of rows (a handful of variants of one name)."""
    named = staged_suburbs.where(F.col("suburb").isNotNull())
    per_spelling = named.groupBy(match_key("suburb").alias("_list_key"), F.col("suburb").alias("_spelling")).agg(
        F.count(F.lit(1)).alias("_n"))
    return per_spelling.groupBy("_list_key").agg(
        F.sum("_n").alias("_copies"),
        F.collect_list(F.struct("_spelling", "_n")).alias("_spellings"))


def stage_sheet(raw: DataFrame, staged_suburbs: DataFrame, measure: str,
                with_quarter_date: bool, rules: StagingRules = DEFAULT_RULES, expand: bool = True) -> DataFrame:
    """Long series of one sheet: one row per kept raw row, list match and period, NULLs kept.
    With ``expand=False`` the list-match copies stay a ``_copies`` count (for distinct uses)."""
    wide = prepare_sheet(raw, staged_suburbs, rules)
    periods = period_columns(raw.columns)
    long = unpivot_keep_nulls(wide.drop("_exact_copies"), HOUSING_KEYS + ["_copies"], periods, "period", measure)
    cols = HOUSING_KEYS + [quarter_label("period").alias("quarter")]
    if with_quarter_date:
        cols.append(quarter_start_date("period").alias("quarter_date"))
    cols += [measure, "_copies"]
    return repeat_rows(long.select(*cols), "_copies") if expand else long.select(*cols)


def stage_rents_frame(sources: HousingSources, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    return stage_sheet(sources.rents, stage_suburbs(sources.suburbs), "median_rent", True, rules)


def stage_all_bonds_frame(sources: HousingSources, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    return stage_sheet(sources.all_bonds, stage_suburbs(sources.suburbs), "total_bonds", False, rules)


def stage_new_bonds_frame(sources: HousingSources, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    return stage_sheet(sources.new_bonds, stage_suburbs(sources.suburbs), "new_bonds", False, rules)


def stage_occupations_frame(occupation_rows: DataFrame) -> DataFrame:
    """Cleaned occupation projections, four rows (projection years) per raw row, NULLs kept."""
    labelled = occupation_rows.select(
        title_case(trim_spaces("sa4_name")).alias("sa4_area"),
        title_case(strip_state_qualifier("sa2_name")).alias("sa2_area"),
        trim_spaces(F.col("code_1").cast("string")).alias("occupation_group_code"),
        title_case(trim_spaces("name_1")).alias("occupation_group"),
        trim_spaces(F.col("code_2").cast("string")).alias("occupation_detail_code"),
        title_case(trim_spaces("name_2")).alias("occupation_detail"),
        *[whole_number(F.col(c)).alias(f"w{year}") for year, c in PROJECTION_COLUMNS.items()],
    )
    ids = ["sa4_area", "sa2_area", "occupation_group_code", "occupation_group",
           "occupation_detail_code", "occupation_detail"]
    long = unpivot_keep_nulls(labelled, ids, [f"w{y}" for y in PROJECTION_COLUMNS], "label", "projected_workers")
    return long.select(*ids, F.substring("label", 2, 4).cast("bigint").alias("year"), "projected_workers")


# Jobs over a folder of raw tables: each takes (spark, data_dir) and returns the view.

def stage_suburbs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suburb list cleaned for matching: trimmed, title-cased names with coordinates."""
    return stage_suburbs(read_raw(spark, data_dir, "suburb_points"))


def stage_rents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long median-rent series with quarter label and start date."""
    return stage_rents_frame(HousingSources.load(spark, data_dir))


def stage_all_bonds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long bonds-held series."""
    return stage_all_bonds_frame(HousingSources.load(spark, data_dir))


def stage_new_bonds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long new-bonds series."""
    return stage_new_bonds_frame(HousingSources.load(spark, data_dir))


def stage_occupations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned occupation projections, one row per area, occupation and projection year."""
    return stage_occupations_frame(read_raw(spark, data_dir, "occupation_rows"))


# Reference SQL (DuckDB, over the raw tables as views) that tests compare the jobs with.
STAGE_SUBURBS_SQL = duckdb_sql.stage_suburbs_sql()
STAGE_RENTS_SQL = duckdb_sql.stage_sheet_sql("sub_rents", "median_rent", True)
STAGE_ALL_BONDS_SQL = duckdb_sql.stage_sheet_sql("sub_all_bonds", "total_bonds", False)
STAGE_NEW_BONDS_SQL = duckdb_sql.stage_sheet_sql("sub_new_bonds", "new_bonds", False)
STAGE_OCCUPATIONS_SQL = f"""
WITH labelled AS (
    SELECT {duckdb_sql.title_case('trim(sa4_name)')} AS sa4_area,
           {duckdb_sql.title_case("trim(regexp_replace(sa2_name, '\\s*\\(Qld\\)', '', 'g'))")} AS sa2_area,
           trim(CAST(code_1 AS VARCHAR)) AS occupation_group_code,
           {duckdb_sql.title_case('trim(name_1)')} AS occupation_group,
           trim(CAST(code_2 AS VARCHAR)) AS occupation_detail_code,
           {duckdb_sql.title_case('trim(name_2)')} AS occupation_detail,
           {duckdb_sql.whole_number('sc2_2021')} AS w2021, {duckdb_sql.whole_number('sc2_2026')} AS w2026,
           {duckdb_sql.whole_number('sc2_2031')} AS w2031, {duckdb_sql.whole_number('sc2_2036')} AS w2036
    FROM occupation_rows
)
SELECT sa4_area, sa2_area, occupation_group_code, occupation_group, occupation_detail_code,
       occupation_detail, CAST(substr(label, 2, 4) AS BIGINT) AS year, projected_workers
FROM labelled UNPIVOT INCLUDE NULLS (projected_workers FOR label IN (w2021, w2026, w2031, w2036))
"""
