"""Pick the latest version of each entity from a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_cols`` (compared left to right).

    Written as ``max(struct(order..., rest...))`` per key, an ordinary
    aggregate with map-side partial aggregation: delivery order and exact
    repeats do not matter, and a key with many versions never has to be
    gathered into one task. Rows tied on ``order_cols`` must be identical.
    """
    order_cols = list(order_cols)
    rest = [c for c in df.columns if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])
    best = df.groupBy(key).agg(F.max(packed).alias("_mw_v"))
    return best.select(key, *[F.col(f"_mw_v.{c}").alias(c) for c in df.columns if c != key])
