"""Reproducible pseudo-random draws.

``rand(seed)`` depends on how rows are partitioned, so a rerun or a retried
task could invent different values. Instead each draw hashes the row's
business key with a seed and a step name: the same row always gets the same
value, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hashed_uniform(keys: Sequence[Column | str], seed: str, step: str) -> Column:
    """A value in [0, 1) from the first 32 bits of md5(key | seed | step)."""
    parts = [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts, F.lit(seed), F.lit(step)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / TWO_POW_32


def whole_number_between(u: Column, lo: int, hi: int) -> Column:
    """An integer in ``lo..hi`` inclusive from a uniform value in [0, 1)."""
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")


def weighted_choice(u: Column, choices: Sequence[tuple[str, float]]) -> Column:
    """Pick a value by cumulative probability; weights must sum to one."""
    expr = None
    acc = 0.0
    for i, (value, weight) in enumerate(choices):
        acc += weight
        if i == len(choices) - 1:
            expr = expr.otherwise(F.lit(value)) if expr is not None else F.lit(value)
        else:
            cond = u < F.lit(acc)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
