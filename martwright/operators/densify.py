"""Fill missing (series, label) pairs of a multi-series result with a default."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def densify(rows: DataFrame, series_col: str, label_col: str, value_col: str, fill=0) -> DataFrame:
    """One row per series and per label that occurs anywhere, ``fill`` where absent.

    The distinct series and labels are paired as tables and the measured values
    joined back on both columns. The output is the dense grid by definition, so it
    is as large as series times labels.
    """
    labels = rows.select(label_col).filter(F.col(label_col).isNotNull()).distinct()
    grid = rows.select(series_col).distinct().crossJoin(labels)
    values = rows.select(F.col(series_col).alias("_mw_s"), F.col(label_col).alias("_mw_l"), value_col)
    joined = grid.join(values, F.col(series_col).eqNullSafe(F.col("_mw_s"))
                       & F.col(label_col).eqNullSafe(F.col("_mw_l")), "left")
    return joined.select(series_col, label_col,
                         F.coalesce(F.col(value_col), F.lit(fill)).cast(rows.schema[value_col].dataType)
                         .alias(value_col))
