"""Severity mappings and scores of the two source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.text import normalised_word

# PRCS severity by exact crime-type description; anything else is 'Unknown'.
PRCS_SEVERITY = {
    "High": ["Violent Crime", "Robbery", "Burglary"],
    "Medium": ["Drugs Offence", "Car theft"],
    "Low": ["Fraud", "Forgery", "Drunk and DisOrder"],
}
PRCS_SEVERITY_DEFAULT = "Unknown"

# Wales severity by exact offence text; anything else, NULL included, is 'LOW'.
WALES_SEVERITY = {
    "HIGH": ["Robbery", "Murder"],
    "MEDIUM": ["Assault", "Burglary"],
}
WALES_SEVERITY_DEFAULT = "LOW"

# Severity words and their scores in the fact table, compared trimmed and upper-cased.
SEVERITY_SCORES = {"HIGH": 3, "MEDIUM": 2, "LOW": 1}
# Report labels of the scores; score 0 has no label.
SCORE_LABELS = {3: "High", 2: "Medium", 1: "Low"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(c: Column, mapping: dict[str, list[str]], default: str) -> Column:
    expr = None
    for label, members in mapping.items():
        cond = c.isin(members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def prcs_severity(crime_type: Column | str) -> Column:
    return _lookup(_col(crime_type), PRCS_SEVERITY, PRCS_SEVERITY_DEFAULT)


def wales_offence_severity(offence_type: Column | str) -> Column:
    return _lookup(_col(offence_type), WALES_SEVERITY, WALES_SEVERITY_DEFAULT)


def severity_score(severity: Column | str) -> Column:
    """3, 2, 1 for HIGH, MEDIUM, LOW (trimmed, any case), else 0."""
    word = normalised_word(severity)
    expr = None
    for label, score in SEVERITY_SCORES.items():
        expr = (F.when(word == label, F.lit(score)) if expr is None
                else expr.when(word == label, F.lit(score)))
    return expr.otherwise(F.lit(0)).cast("int")


def score_label(score: Column | str) -> Column:
    c = _col(score)
    expr = None
    for s, label in SCORE_LABELS.items():
        expr = F.when(c == s, F.lit(label)) if expr is None else expr.when(c == s, F.lit(label))
    return expr


def wales_severity_rank(severity: Column | str) -> Column:
    """Order of the Wales severity words, for taking the highest offence."""
    return severity_score(severity)


def rank_to_wales_severity(rank: Column | str) -> Column:
    c = _col(rank)
    return (F.when(c == 3, F.lit("HIGH")).when(c == 2, F.lit("MEDIUM"))
            .otherwise(F.lit(WALES_SEVERITY_DEFAULT)))


def escalation_flag(status: Column | str, token: str) -> Column:
    """'Y' when the status is exactly ``token``, else 'N' (NULL included)."""
    return F.when(_col(status) == F.lit(token), F.lit("Y")).otherwise(F.lit("N"))
