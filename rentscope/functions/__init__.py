"""Column-level helpers: text cleaning, numbers, quarter labels and dwelling labels."""

from rentscope.functions.dwelling import bedrooms, dwelling_scope, dwelling_type
from rentscope.functions.numbers import (
    is_plain_decimal,
    scrub_cell,
    whole_number,
    whole_number_half_even,
)
from rentscope.functions.periods import (
    label_start_date,
    label_year,
    period_columns,
    quarter_index,
    quarter_label,
    quarter_start_date,
)
from rentscope.functions.text import (
    apply_aliases,
    first_digit_run,
    match_key,
    postcode_in_range,
    strip_postcode,
    strip_state_qualifier,
    strip_whitespace,
    title_case,
    trim_spaces,
)

__all__ = [
    "apply_aliases", "bedrooms", "dwelling_scope", "dwelling_type", "first_digit_run",
    "is_plain_decimal", "label_start_date", "label_year", "match_key", "period_columns",
    "postcode_in_range", "quarter_index", "quarter_label", "quarter_start_date", "scrub_cell",
    "strip_postcode", "strip_state_qualifier", "strip_whitespace", "title_case", "trim_spaces",
    "whole_number", "whole_number_half_even",
]
