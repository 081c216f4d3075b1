"""The column rules of ``rentscope.functions`` written as DuckDB SQL expressions.

They are used by the reference SQL that tests compare the Spark jobs with. Each function returns
an SQL expression over the given SQL operand.
"""

from __future__ import annotations

from rentscope.functions.text import WHITESPACE_CHARS

_BREAK = r"[\s!-&(-/:-@\[-`{-~]"
_BODY = r"[^\s!-&(-/:-@\[-`{-~]"


def title_case(x: str) -> str:
    lead = f"regexp_extract(t, '^{_BREAK}*')"
    return (
        f"CASE WHEN ({x}) IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all(lower({x}), '{_BREAK}*{_BODY}*'), "
        f"lambda t: {lead} || upper(substr(t, length({lead}) + 1, 1)) || substr(t, length({lead}) + 2)), '') END"
    )


def whole_number(x: str) -> str:
    s = f"regexp_replace(CAST({x} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST(round(TRY_CAST({s} AS DECIMAL(38,18))) AS BIGINT) END")


def postcode_passes(x: str) -> str:
    d = f"regexp_extract({x}, '[0-9]+')"
    return (f"(({x}) IS NULL OR {d} = '' OR "
            f"coalesce(TRY_CAST({d} AS DECIMAL(38,0)) BETWEEN 4000 AND 4179, false))")


def clean_suburb(x: str) -> str:
    stripped = f"trim(regexp_replace({x}, '\\s*\\([0-9]+\\)', '', 'g'))"
    return f"CASE WHEN {stripped} = 'Kelvale' THEN 'Kelvale City' ELSE {stripped} END"


def dwelling_type(x: str) -> str:
    t = f"trim({x})"
    return (f"CASE WHEN lower({t}) IN ('all dwellings', 'other') THEN {title_case(t)} "
            f"ELSE split_part({t}, ' ', 1) END")


def bedrooms(x: str) -> str:
    t = f"trim({x})"
    return (f"CASE WHEN lower({t}) IN ('all dwellings', 'other') THEN NULL "
            f"ELSE {whole_number(f'split_part({t}, chr(32), 2)')} END")


def dwelling_scope(x: str) -> str:
    return f"CASE WHEN lower(trim({x})) = 'all dwellings' THEN 'All' ELSE 'Detailed' END"


def quarter_label(p: str) -> str:
    q = (f"CASE upper(left({p}, 3)) WHEN 'MAR' THEN 1 WHEN 'JUN' THEN 2 WHEN 'SEP' THEN 3 "
         f"WHEN 'DEC' THEN 4 END")
    return f"(right({p}, 4) || '-Q' || CAST({q} AS VARCHAR))"


def quarter_date(p: str) -> str:
    q = (f"CASE upper(left({p}, 3)) WHEN 'MAR' THEN 1 WHEN 'JUN' THEN 2 WHEN 'SEP' THEN 3 "
         f"WHEN 'DEC' THEN 4 END")
    return f"make_date(CAST(right({p}, 4) AS INTEGER), {q} * 3 - 2, 1)"


def stage_suburbs_sql() -> str:
    return (f"SELECT {title_case('trim(suburb_name)')} AS suburb, longitude, latitude "
            f"FROM suburb_points")


def stage_sheet_sql(table: str, measure: str, with_date: bool) -> str:
    """Long staging of one sheet table: filter, clean, list match, unpivot with NULLs, parse."""
    date_col = f", {quarter_date('period')} AS quarter_date" if with_date else ""
    return f"""
WITH sub AS ({stage_suburbs_sql()}),
cleaned AS (
    SELECT {clean_suburb('r.suburb')} AS suburb, r.* EXCLUDE (suburb)
    FROM {table} r
    WHERE {postcode_passes('r.suburb')}
),
listed AS (
    SELECT c.* FROM cleaned c JOIN sub s ON lower(trim(c.suburb)) = lower(trim(s.suburb))
),
unpivoted AS (
    SELECT * FROM listed UNPIVOT INCLUDE NULLS ({measure} FOR period IN (COLUMNS(* EXCLUDE (suburb, dwelling))))
)
SELECT suburb, {dwelling_type('dwelling')} AS dwelling_type, {bedrooms('dwelling')} AS bedrooms,
       {dwelling_scope('dwelling')} AS dwelling_scope, {quarter_label('period')} AS quarter{date_col},
       {measure}
FROM unpivoted
"""


def strip_whitespace(x: str) -> str:
    return f"trim({x}, {_sql_string(WHITESPACE_CHARS)})"


def _sql_string(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def scrub_cell(x: str) -> str:
    s = strip_whitespace(f"replace(replace({x}, '$', ''), ',', '')")
    return f"CASE WHEN {s} NOT IN ('', '-') THEN {s} END"


def whole_number_half_even(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST(round_even(TRY_CAST({x} AS DECIMAL(38,18)), 0) AS BIGINT) END")
