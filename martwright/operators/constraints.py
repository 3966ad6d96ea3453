"""Constraint audits: primary keys, foreign keys, NOT NULL and declared widths.

Parquet tables cannot enforce constraints, so each one is a query that
returns its violations. Every audit is an aggregation with map-side partial
aggregation, so a hot key value costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row (exact repeats count)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))
    return bad.select(F.lit(table_name).alias("table_name"),
                      F.col(key).cast("long").alias("key_value"),
                      F.col("row_count").cast("long"))


def foreign_key_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                        relation: str, value_name: str = "fk_value",
                        relation_name: str = "relation") -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows each."""
    values = (child.filter(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_col).alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    orphans = values.join(parents, F.col("_v") == F.col("_p"), "left_anti")
    return orphans.select(F.lit(relation).alias(relation_name),
                          F.col("_v").cast("long").alias(value_name),
                          F.col("row_count").cast("long"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: NULL values and total rows, from one scan of the table."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return (df.agg(*aggs)
            .selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column_name, null_count)")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("null_count").cast("long"), F.col("_rows").cast("long").alias("row_count")))


def width_overruns(df: DataFrame, table_name: str, widths: Mapping[str, int]) -> DataFrame:
    """Per declared column: values longer than the width in UTF-8 bytes, and the longest.

    Values are never truncated; this only reports them.
    """
    aggs = []
    for i, (c, w) in enumerate(widths.items()):
        size = F.octet_length(F.col(c))
        aggs += [F.count_if(size > w).alias(f"_o{i}"), F.max(size).alias(f"_m{i}")]
    stack = ", ".join(f"'{c}', {w}, _o{i}, _m{i}" for i, (c, w) in enumerate(widths.items()))
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(widths)}, {stack}) as (column_name, declared_width, over_count, max_bytes)")
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("declared_width").cast("int"), F.col("over_count").cast("long"),
                    F.col("max_bytes").cast("int")))


def key_orphans(fact: DataFrame, fk_col: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact key values that are NULL or missing from the dimension, with fact rows each."""
    values = fact.groupBy(F.col(fk_col).alias("_v")).agg(F.count(F.lit(1)).alias("orphan_rows"))
    keys = dim.select(F.col(dim_key).alias("_k")).distinct()
    missing = values.join(keys, F.col("_v") == F.col("_k"), "left_anti")
    return missing.select(F.lit(fk_col).alias("fk_column"), F.col("_v").cast("long").alias("fk_value"),
                          F.col("orphan_rows").cast("long"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
