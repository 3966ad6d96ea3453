"""Tell which rows may have a partner in another table, so that the others skip the join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the map of hashed keys that joins broadcast: about 40 MB when full.
MAP_WORDS = 2 ** 20


def mark_partners(rows: DataFrame, keys: Sequence[Column], partners: DataFrame, partner_keys: Sequence[Column],
                  words: int = MAP_WORDS) -> DataFrame:
    """Each row as a struct ``row``, and in ``partner`` whether ``partners`` may hold its keys; False is certain.

    Rows without a partner can so skip a join and the shuffle before it. The hashed
    keys set bits in a map of at most ``words`` words that is broadcast. In a map that is
    full every row may have a partner, and the join sorts them out. Null keys equal each other.
    """
    marked = rows.select(F.struct("*").alias("row"), _word(keys, words), _bit(keys)).join(
        F.broadcast(_key_map(partners, partner_keys, words)), "word", "left")
    return marked.select("row", _has_partner().alias("partner"))


def _word(columns: Sequence[Column], words: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(words)).alias("word")


def _bit(columns: Sequence[Column]) -> Column:
    place = F.pmod(F.xxhash64(F.lit("bit"), *columns), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("bit")


def _key_map(partners: DataFrame, keys: Sequence[Column], words: int) -> DataFrame:
    return partners.select(_word(keys, words), _bit(keys)).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def _has_partner() -> Column:
    return F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))


def replace_rows(rows: DataFrame, changes: DataFrame, keys: Sequence[str], words: int = MAP_WORDS) -> DataFrame:
    """``changes`` and those of ``rows`` whose ``keys`` it does not hold; null keys equal each other.

    Only rows that ``changes`` may replace are moved, and of them only the columns that are read.
    """
    named = [F.col(k) for k in keys]
    marked = rows.withColumns({"word": _word(named, words), "bit": _bit(named)}).join(
        F.broadcast(_key_map(changes, named, words)), "word", "left")
    replaced = changes.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
    others = marked.filter(~_has_partner()).select(*rows.columns)
    kept = marked.filter(_has_partner()).select(*rows.columns).join(replaced, same, "left_anti")
    return others.unionByName(kept).unionByName(changes)
