"""Top-k, ranks and running differences over aggregated results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in a total order, numbered 1..k.

    Spark plans ``row_number() <= k`` as a window group limit, which keeps at
    most ``k`` rows per group in every partition before the shuffle, so a hot
    group sends only ``k`` rows per partition across the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k: a sort with a limit (planned as a single take-ordered step),
    then numbering of the at most ``k`` surviving rows."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def competition_rank(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """1 + number of rows with a larger measure; ties share a rank.

    Meant for small aggregated results (one row per month, say): the window
    has no partition key.
    """
    return df.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(measure).desc())).cast("int"))


def change_from_previous(df: DataFrame, order_col: str, measure: str, out_col: str,
                         partition_cols: Sequence[str] = ()) -> DataFrame:
    """``measure`` minus the previous row's, NULL on the first row of each series."""
    w = Window.partitionBy(*partition_cols).orderBy(order_col) if partition_cols else Window.orderBy(order_col)
    return df.withColumn(out_col, F.col(measure) - F.lag(measure).over(w))
