"""Merge operators on immutable snapshots: upsert and insert-only merges.

A merge is a pure function ``(target, source) -> new target``. The caller
writes the result as a new snapshot, so nothing is updated in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_T = "_mw_in_target"
_IN_S = "_mw_in_source"
_SRC = "_mw_s_"

ACTION_INSERTED = "inserted"
ACTION_MATCHED = "matched"
ACTION_KEPT = "kept"


def _key_condition(left: DataFrame, right_prefix: str, keys: Sequence[str], null_safe: bool) -> Column:
    conds = []
    for k in keys:
        lc, rc = F.col(k), F.col(right_prefix + k)
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return reduce(lambda a, b: a & b, conds)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None = None, null_safe: bool = True,
           action_col: str | None = None, keep_if: Column | None = None,
           hold_if: Column | None = None, unnamed_action: str = ACTION_KEPT) -> DataFrame:
    """Update matched rows, insert new keys, keep target-only rows.

    ``source`` must hold at most one row per key. Matched rows take every
    column in ``update_cols`` (default: all shared non-key columns) from the
    source, NULLs included; other shared columns keep the target's value, or,
    when ``keep_if`` (a condition on target columns) is given, only for rows
    where it holds. Inserted rows take all shared columns from the source;
    target columns the source lacks (a surrogate key, say) are NULL for them.
    With ``action_col`` each row says whether it was inserted, matched or kept. A source
    row for which ``hold_if`` (a condition on source columns) holds changes and inserts
    nothing; its target row counts as kept, one that the source does not name as ``unnamed_action``.
    """
    keys = list(keys)
    shared = [c for c in target.columns if c in source.columns]
    if update_cols is None:
        update_cols = [c for c in shared if c not in keys]
    update = set(update_cols)

    t = target.withColumn(_IN_T, F.lit(True))
    applies = F.lit(True) if hold_if is None else ~F.coalesce(hold_if, F.lit(False))
    s = source.select(*[F.col(c).alias(_SRC + c) for c in shared], applies.alias(_IN_S))
    joined = t.join(s, _key_condition(t, _SRC, keys, null_safe), "full_outer")
    if hold_if is not None:
        joined = joined.filter(F.col(_IN_T).isNotNull() | F.col(_IN_S))
    in_t = F.coalesce(F.col(_IN_T), F.lit(False))
    in_s = F.coalesce(F.col(_IN_S), F.lit(False))

    out = []
    for c in target.columns:
        if c in keys:
            expr = F.when(in_t, F.col(c)).otherwise(F.col(_SRC + c))
        elif c in update:
            expr = F.when(in_s, F.col(_SRC + c)).otherwise(F.col(c))
        elif c in shared:
            keep = in_t if keep_if is None else in_t & (~in_s | F.coalesce(keep_if, F.lit(False)))
            expr = F.when(keep, F.col(c)).otherwise(F.col(_SRC + c))
        else:
            expr = F.when(in_t, F.col(c))
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    if action_col:
        out.append(F.when(~in_t, F.lit(ACTION_INSERTED))
                   .when(in_s, F.lit(ACTION_MATCHED))
                   .when(F.col(_IN_S).isNull(), F.lit(unnamed_action))
                   .otherwise(F.lit(ACTION_KEPT)).alias(action_col))
    return joined.select(*out)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   null_safe: bool = True) -> DataFrame:
    """A merge with only ``WHEN NOT MATCHED``: add source rows whose key is new.

    Source rows are de-duplicated on the key columns first, so a merge never
    inserts the same member twice.
    """
    keys = list(keys)
    shared = [c for c in target.columns if c in source.columns]
    fresh = source.select(*shared).dropDuplicates(keys)
    t = target.select(*[F.col(k).alias(_SRC + k) for k in keys])
    new_rows = fresh.join(t, _key_condition(fresh, _SRC, keys, null_safe), "left_anti")
    return target.unionByName(new_rows, allowMissingColumns=True)


def new_members(target: DataFrame, source: DataFrame, keys: Sequence[str],
                null_safe: bool = True) -> DataFrame:
    """Distinct key tuples of ``source`` that ``target`` does not hold yet."""
    keys = list(keys)
    fresh = source.select(*keys).distinct()
    t = target.select(*[F.col(k).alias(_SRC + k) for k in keys])
    return fresh.join(t, _key_condition(fresh, _SRC, keys, null_safe), "left_anti")


def action_counts(merged: DataFrame, action_col: str,
                  actions: Sequence[str] = (ACTION_INSERTED, ACTION_MATCHED)) -> DataFrame:
    """Rows per merge action, with every listed action present (0 when none),
    plus ``merged``, the sum of inserted and matched rows."""
    counts = merged.groupBy(action_col).agg(F.count(F.lit(1)).alias("row_count"))
    wanted = [*actions, "merged"]
    per_action = counts.select(
        *[F.coalesce(F.sum(F.when(F.col(action_col) == a, F.col("row_count"))), F.lit(0))
          .cast("long").alias(a) for a in actions])
    per_action = per_action.withColumn(
        "merged", F.col(ACTION_INSERTED) + F.col(ACTION_MATCHED))
    stack = ", ".join(f"'{a}', `{a}`" for a in wanted)
    return per_action.selectExpr(f"stack({len(wanted)}, {stack}) as (action, row_count)")
