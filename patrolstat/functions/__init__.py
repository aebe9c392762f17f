"""Column expressions: pure `Column -> Column` helpers that stay inside
Spark's generated code (no Python UDFs)."""

from patrolstat.functions.text import (
    clean_text, parse_flag, whole_number, parse_timestamp, nan_to_null,
)
from patrolstat.functions.calendar import (
    calendar_columns, season_of_month, holiday_expr, weekday_index,
)
from patrolstat.functions.lookup import (
    map_lookup, first_match, location_category_expr, location_group_expr,
    severity_tier_expr, severity_rank_expr, code_mismatch_expr,
)
from patrolstat.functions.stats import pearson

__all__ = [
    "clean_text", "parse_flag", "whole_number", "parse_timestamp", "nan_to_null",
    "calendar_columns", "season_of_month", "holiday_expr", "weekday_index",
    "map_lookup", "first_match", "location_category_expr", "location_group_expr",
    "severity_tier_expr", "severity_rank_expr", "code_mismatch_expr", "pearson",
]
