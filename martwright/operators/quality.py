"""Rule-based quarantine: flag rows by named rules and sort them into classes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD, UNCLASSIFIED = "good", "bad", "unclassified"


def definitely(cond: Column) -> Column:
    """TRUE only when the condition is known to hold; a NULL operand gives FALSE."""
    return F.coalesce(cond, F.lit(False))


def classify(df: DataFrame, rules: Mapping[str, Column], good: Column,
             class_col: str = "quality_class") -> DataFrame:
    """Add one boolean column per rule and a class column.

    A row is ``bad`` when any rule holds, else ``good`` when the separately
    written ``good`` predicate holds, else ``unclassified``. The good predicate
    is not the negation of the rules, so the third class keeps rows that would
    otherwise vanish. Everything is one projection: no shuffle.
    """
    flagged = df.withColumns({name: definitely(rule) for name, rule in rules.items()})
    any_rule = None
    for name in rules:
        any_rule = F.col(name) if any_rule is None else any_rule | F.col(name)
    return flagged.withColumn(
        class_col,
        F.when(any_rule, F.lit(BAD)).when(definitely(good), F.lit(GOOD)).otherwise(F.lit(UNCLASSIFIED)))


def rule_counts(classified: DataFrame, rules: list[str], total_metric: str = "staged",
                class_col: str = "quality_class",
                classes: tuple[str, ...] = (GOOD, BAD, UNCLASSIFIED)) -> DataFrame:
    """One aggregation pass: rows per rule and per class, every metric present."""
    aggs = [F.count(F.lit(1)).alias(total_metric)]
    aggs += [F.count_if(F.col(r)).alias(r) for r in rules]
    aggs += [F.count_if(F.col(class_col) == c).alias(c) for c in classes]
    metrics = [total_metric, *rules, *classes]
    stack = ", ".join(f"'{m}', cast(`{m}` as bigint)" for m in metrics)
    return classified.agg(*aggs).selectExpr(f"stack({len(metrics)}, {stack}) as (metric, row_count)")
