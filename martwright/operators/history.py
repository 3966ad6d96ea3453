"""Type-2 slowly changing history from a set of dated versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.keys import assign_dense_keys, max_key_of


def type2_history(versions: DataFrame, key: str, order_cols: Sequence[str], tracked: Sequence[str],
                  date_col: str, valid_from: str = "valid_from", valid_to: str = "valid_to",
                  current_col: str = "is_current") -> DataFrame:
    """Collapse dated versions into runs of unchanged tracked values.

    Versions of one key are ordered by ``order_cols``; a new run starts
    wherever the tracked values differ null-safely from the previous version.
    Each run keeps its first version's date as ``valid_from``; ``valid_to`` is
    the next run's ``valid_from`` and NULL for the current run. The windows are
    partitioned by the entity key, whose versions are few, so no task ever
    holds more than one entity's history at a time.
    """
    tracked = list(tracked)
    by_key = Window.partitionBy(key).orderBy(*order_cols)
    state = F.struct(*[F.col(c) for c in tracked])
    marked = versions.withColumn("_mw_prev", F.lag(state).over(by_key))
    starts = marked.filter(F.col("_mw_prev").isNull() | ~state.eqNullSafe(F.col("_mw_prev")))
    runs = starts.withColumn(valid_to, F.lead(date_col).over(by_key))
    return runs.select(
        key,
        F.col(date_col).alias(valid_from),
        F.col(valid_to),
        F.col(valid_to).isNull().alias(current_col),
        *tracked)


def type2_merge(history: DataFrame, changes: DataFrame, key: str, tracked: Sequence[str], as_of: str,
                valid_from: str = "valid_from", valid_to: str = "valid_to",
                current_col: str = "is_current") -> DataFrame:
    """Apply one batch of changes to a type-2 history without rebuilding it.

    ``changes`` holds at most one row per key, dated by its ``as_of`` column.
    A key whose tracked values differ null-safely from its current row gets
    the current row closed at the change date and a new current row; a new
    key gets its first row; unchanged keys and closed rows stay as they are.
    Only current rows take part in the join, so a batch costs work in
    proportion to the current rows, not to the whole history.
    """
    tracked = list(tracked)
    state = F.struct(*[F.col(c) for c in tracked])
    closed = history.filter(~F.col(current_col))
    current = history.filter(F.col(current_col))
    incoming = changes.select(key, F.col(as_of).alias("_mw_at"),
                              *[F.col(c).alias(f"_mw_n_{c}") for c in tracked])
    new_state = F.struct(*[F.col(f"_mw_n_{c}").alias(c) for c in tracked])
    joined = current.join(incoming, key, "full_outer")
    changed = F.col("_mw_at").isNotNull() & (F.col(valid_from).isNull() | ~state.eqNullSafe(new_state))
    cols = [key, valid_from, valid_to, current_col, *tracked]
    kept = joined.filter(F.col(valid_from).isNotNull()).select(
        key, valid_from,
        F.when(changed, F.col("_mw_at")).otherwise(F.col(valid_to)).alias(valid_to),
        F.when(changed, F.lit(False)).otherwise(F.col(current_col)).alias(current_col),
        *tracked)
    opened = joined.filter(changed).select(
        key, F.col("_mw_at").alias(valid_from), F.lit(None).cast(history.schema[valid_to].dataType).alias(valid_to),
        F.lit(True).alias(current_col), *[F.col(f"_mw_n_{c}").alias(c) for c in tracked])
    return closed.select(*cols).unionByName(kept.select(*cols)).unionByName(opened.select(*cols))


def apply_listing(history: DataFrame, listed: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                  as_of: str | None, key_col: str) -> DataFrame:
    """A type-2 dimension after a complete or partial list of its members, valid from ``as_of``.

    A member whose tracked values differ null-safely from its current row gets that row
    closed at ``as_of`` and a new one; a new member gets its first row, open to the past if
    ``as_of`` is None. All other rows, members missing from the list included, stay as they
    are, and no row ever changes its ``key_col``. ``listed`` has one row per key and may hold
    further columns of ``history``, which follow the row they came with.
    """
    keys, tracked = list(keys), list(tracked)
    current = history.filter(F.col("valid_to").isNull()).select(
        *[F.col(k).alias(f"_mw_k_{k}") for k in keys], F.struct(*tracked).alias("_mw_state"), F.lit(True).alias("_mw_known"))
    same_member = [F.col(k).eqNullSafe(F.col(f"_mw_k_{k}")) for k in keys]
    known = F.coalesce("_mw_known", F.lit(False))
    changed = listed.join(current, same_member, "left").filter(~known | ~F.struct(*tracked).eqNullSafe(F.col("_mw_state")))
    at = F.lit(as_of).cast("timestamp_ntz")
    opened = assign_dense_keys(
        changed.select(*listed.columns, known.alias("_mw_closes"), at.alias("valid_from"),
                       F.lit(None).cast("timestamp_ntz").alias("valid_to")),
        key_col, keys, start=max_key_of(history, key_col))
    closing = opened.filter("_mw_closes").select(*[F.col(k).alias(f"_mw_k_{k}") for k in keys], F.lit(True).alias("_mw_ends"))
    kept = history.join(closing, [F.col("valid_to").isNull(), *same_member], "left").withColumn(
        "valid_to", F.when(F.col("_mw_ends"), at).otherwise(F.col("valid_to")))
    return kept.select(*history.columns).unionByName(opened.select(*history.columns))
