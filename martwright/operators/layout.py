"""Physical layouts: horizontal partitioning and vertical splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.session import COMPRESSION


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write one folder per value of ``partition_col`` (NULL gets its own folder).

    There is no shuffle: each task sorts its own rows by the partition value
    and writes one file per value it holds, so a year holding a third of all
    rows is still written by every task in parallel rather than by one. A
    filter on the partition column then reads only its folder.
    """
    (df.sortWithinPartitions(partition_col)
       .write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(partition_col).parquet(path))


def split_columns(df: DataFrame, key: Sequence[str], hot_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Frequently used and archival column sets that share the key."""
    key = list(key)
    hot = df.select(*key, *[c for c in hot_cols if c not in key])
    cold = df.select(*key, *[c for c in df.columns if c not in key and c not in hot_cols])
    return hot, cold


def rebuild(hot: DataFrame, cold: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Join the two parts back on the key (null-safe) into the original column order."""
    key = list(key)
    renamed = cold.select(*[F.col(c).alias(f"_mw_c_{c}") if c in key else F.col(c) for c in cold.columns])
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_mw_c_{k}"))
        cond = c if cond is None else cond & c
    return hot.join(renamed, cond, "inner").select(*columns)
