"""SQL functions for users who query the mart with ``spark.sql``.

They are SQL-bodied temporary functions, so Catalyst inlines them like any
built-in expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martwright.functions.text import WORD_RUNS

SQL_FUNCTIONS = {
    "get_year": "(p_date TIMESTAMP_NTZ) RETURNS INT RETURN year(p_date)",
    "get_month": "(p_date TIMESTAMP_NTZ) RETURNS INT RETURN month(p_date)",
    "get_quarter": "(p_date TIMESTAMP_NTZ) RETURNS INT RETURN coalesce(quarter(p_date), 4)",
    "title_case": (
        "(s STRING) RETURNS STRING RETURN array_join(transform("
        f"regexp_extract_all(s, '{WORD_RUNS.replace(chr(92), chr(92) * 2)}', 0), "
        "w -> concat(upper(substring(w, 1, 1)), lower(substring(w, 2)))), '')"
    ),
    "severity_score": (
        "(s STRING) RETURNS INT RETURN CASE upper(trim(s)) "
        "WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 1 ELSE 0 END"
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the mart's helper functions in the session; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
