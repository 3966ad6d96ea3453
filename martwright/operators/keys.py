"""Dense, stable surrogate keys without a single-partition window.

A global ``row_number()`` moves every row to one task, and
``monotonically_increasing_id`` alone is neither dense nor reproducible.
Instead rows are range-partitioned on the natural key, sorted within each range
and written to the shared work folder with their place in the range. The (tiny)
table of range sizes then gives every range its starting key. The result equals a
global ``row_number()`` over the natural key, computed in parallel. Sizes and keys
come from the same written rows, and a lost executor costs only reading them again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.merge import new_members
from martwright.session import COMPRESSION, run_folder

_PART = "_mw_range"
_LOCAL = "_mw_local"
_OFFSET = "_mw_offset"
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _orders(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_cols]


def into_ranges(df: DataFrame, order_cols: Sequence[str | Column], num_partitions: int | None = None) -> DataFrame:
    """Deal the rows over ascending ranges of ``order_cols``; rows equal in them stay together."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *_orders(order_cols))


def assign_dense_keys(df: DataFrame, key_col: str, order_cols: Sequence[str | Column],
                      start: int | Column = 0, num_partitions: int | None = None, in_ranges: bool = False) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... in ascending ``order_cols``.

    NULL sorts before any value and strings compare by code point. Keys are
    reproducible when ``order_cols`` are unique; ties get distinct keys in an
    arbitrary order. ``start`` may be a scalar-subquery column such as
    :func:`max_key_of`, which Spark evaluates inside the same job. ``in_ranges`` says that
    ``df`` comes from :func:`into_ranges` over the same columns, so it is not moved again.
    """
    spark = df.sparkSession
    base = start if isinstance(start, Column) else F.lit(start)
    ranged = ((df if in_ranges else into_ranges(df, order_cols, num_partitions))
              .sortWithinPartitions(*_orders(order_cols))
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_PART).cast("long"), _ROW_BITS)))
    path = run_folder(spark, "sorted-ranges")
    ranged.write.option("compression", COMPRESSION).parquet(path)
    stored = spark.read.schema(ranged.schema).parquet(path)
    # One row per range: bounded by the number of partitions, so broadcasting it is safe.
    sizes = stored.groupBy(_PART).agg(F.count(F.lit(1)).alias("_mw_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("_mw_n").over(
            Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias(_OFFSET))
    keyed = stored.join(F.broadcast(offsets), _PART)
    return (keyed.withColumn(key_col, (base + F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("long"))
            .drop(_PART, _LOCAL, _OFFSET))


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest key held, 0 for an empty table (a single aggregated value)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def max_key_of(df: DataFrame, key_col: str) -> Column:
    """Largest key held (0 when empty) as a scalar subquery: no separate job."""
    return df.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).scalar()


def add_dimension_members(dim: DataFrame, candidates: DataFrame, attrs: Sequence[str],
                          key_col: str) -> DataFrame:
    """Insert-only dimension load.

    Members of ``candidates`` not yet in ``dim`` (compared null-safely on all
    ``attrs``) get keys after the current maximum, in ascending attribute
    order; existing keys never move. Returns the whole new dimension.
    """
    attrs = list(attrs)
    fresh = new_members(dim, candidates, attrs)
    keyed = assign_dense_keys(fresh, key_col, attrs, start=max_key_of(dim, key_col))
    return dim.unionByName(keyed.select(*dim.columns))


def key_new_rows(df: DataFrame, key_col: str, start: int | Column) -> DataFrame:
    """Keep existing keys; rows whose ``key_col`` is NULL get unique ones after ``start``.

    The new keys follow from the row's partition and position, so they have gaps but need
    no sort. Write the result before reading it twice.
    """
    base = start if isinstance(start, Column) else F.lit(start)
    return df.withColumn(key_col, F.coalesce(F.col(key_col), base + F.monotonically_increasing_id() + 1).cast("long"))
