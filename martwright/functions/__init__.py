"""Column expressions shared by the mart's jobs."""

from martwright.functions.dates import (
    add_days,
    days_between,
    get_day,
    get_month,
    get_quarter,
    get_year,
    in_window,
    year_month_label,
)
from martwright.functions.hashing import hashed_uniform, weighted_choice, whole_number_between
from martwright.functions.scoring import (
    escalation_flag,
    prcs_severity,
    score_label,
    severity_score,
    wales_offence_severity,
)
from martwright.functions.sql import register_sql_functions
from martwright.functions.text import (
    closed_like,
    join_name_parts,
    normalise_postcode,
    normalised_word,
    strip_char,
    title_case,
)

__all__ = [
    "add_days", "days_between", "get_day", "get_month", "get_quarter", "get_year", "in_window",
    "year_month_label", "hashed_uniform", "weighted_choice", "whole_number_between",
    "escalation_flag", "prcs_severity", "score_label", "severity_score", "wales_offence_severity",
    "register_sql_functions", "closed_like", "join_name_parts", "normalise_postcode",
    "normalised_word", "strip_char", "title_case",
]
