"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof per row.

Rows of one group form a tree in which every run of 16 nodes has one parent; the roots of
the groups form a last tree above them. Trees are cut into superblocks of three levels. On
the way up each superblock becomes one node. On the way down its nodes meet the few outer
nodes that their proofs need, in one cogroup per superblock, where the remaining levels
are reduced, proofs put together and rows folded up to the root.
"""

from __future__ import annotations

from hashlib import sha256
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import materialize
from martwright.operators.keys import assign_dense_keys

FANOUT = 16
LEVELS = 3
#: Nodes that one task holds at once; a group of any size is spread over its superblocks.
SUPERBLOCK = FANOUT**LEVELS

_NODES = "tree long, place long, size long, digest string"
#: Siblings of a node on its way up, level by level: those left and right of it, as joined hex text.
_PATHS = "tree long, place long, digest string, root string, left array<string>, right array<string>"

_PROOFS = "leaf string, subroot string, root string, proof string, folded_root string"


def field_digest(columns: list[Column]) -> Column:
    """SHA-256 over the columns, each as byte length, colon and text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(size: int) -> int:
    """Levels between the nodes of a tree and its superblocks' tops; fewer if the tree ends before."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = ceil(size / FANOUT), levels + 1
    return levels


def _reduce(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a superblock and those of each level above them."""
    rows = [nodes]
    for _ in range(levels):
        rows.append([_hex("".join(rows[-1][i:i + FANOUT])) for i in range(0, len(rows[-1]), FANOUT)])
    return rows


def _siblings(rows: list[list[str]]) -> tuple[list[list[str]], list[list[str]]]:
    """For each node of the lowest level, the siblings left and right of it and of its ancestors."""
    left, right = [], []
    for i in range(len(rows[0])):
        before, after = [], []
        for row in rows[:-1]:
            start = i - i % FANOUT
            before.append("".join(row[start:i]))
            after.append("".join(row[i + 1:start + FANOUT]))
            i //= FANOUT
        left.append(before)
        right.append(after)
    return left, right


def fold(digest: str, left: list[str], right: list[str]) -> str:
    """The root that a node and its siblings give."""
    for before, after in zip(left, right, strict=True):
        digest = _hex(before + digest + after)
    return digest


def _tops(block: pd.DataFrame) -> pd.DataFrame:
    """One superblock's top node, as a node of the next tier."""
    nodes, size = block.sort_values("place"), int(block["size"].iloc[0])
    top = _reduce(nodes["digest"].tolist(), _levels(size))[-1][0]
    return pd.DataFrame({"tree": [nodes["tree"].iloc[0]], "place": [nodes["place"].iloc[0] // SUPERBLOCK],
                         "size": [ceil(size / SUPERBLOCK)], "digest": [top]})


def _join_paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> tuple[pd.DataFrame, list[list[str]], list[list[str]]]:
    """A superblock's nodes in order, and the siblings of each up to the root."""
    nodes = nodes.sort_values("place")
    left, right = _siblings(_reduce(nodes["digest"].tolist(), _levels(int(nodes["size"].iloc[0]))))
    above_left, above_right = list(outer["left"].iloc[0]), list(outer["right"].iloc[0])
    return nodes, [x + above_left for x in left], [x + above_right for x in right]


def _node_paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, left, right = _join_paths(nodes, outer)
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "digest": outer["digest"].iloc[0],
                         "root": outer["root"].iloc[0], "left": left, "right": right})


def _row_proofs(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows, left, right = _join_paths(rows, outer)
    proofs = ["".join(b + a for b, a in zip(before, after, strict=True))
              for before, after in zip(left, right, strict=True)]
    claims = rows["claim"].where(rows["claim"].notna(), rows["digest"])
    return pd.DataFrame({
        "key": rows["key"], "leaf": rows["digest"], "subroot": outer["digest"].iloc[0], "root": outer["root"].iloc[0],
        "proof": proofs, "folded_root": [fold(*x) for x in zip(claims, left, right, strict=True)]})


def _meet(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """Cogroup the nodes with the outer nodes of their superblock."""
    block = (F.col("place") / SUPERBLOCK).cast("long").alias("block")
    return nodes.groupBy("tree", block).cogroup(outer.groupBy("tree", F.col("place").alias("block"))).applyInPandas(
        finish, schema)


def _climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The tiers of all trees: their nodes, then the tops of superblocks, until each tree has one node."""
    tiers = [nodes]
    while largest > 1:
        block = (F.col("place") / SUPERBLOCK).cast("long").alias("block")
        tiers.append(materialize(tiers[-1].select("tree", "place", "size", "digest").groupBy("tree", block)
                                 .applyInPandas(_tops, _NODES), "merkle-tier"))
        largest = ceil(largest / SUPERBLOCK)
    return tiers


def _descend(tiers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Paths of the tops right above the lowest tier."""
    for nodes in reversed(tiers[1:-1]):
        outer = materialize(_meet(nodes, outer, _node_paths, _PATHS), "merkle-paths")
    return outer


def prove_rows(rows: DataFrame, group: str, key: str, leaf: Column, claim: Column | None = None) -> DataFrame:
    """One row per input row: key, leaf, subroot, root, proof, folded_root and verified.

    ``leaf`` is the digest of a row (see :func:`field_digest`). Rows of one ``group`` form a
    tree in ascending order of ``key``; the groups' subroots, in ascending order, lead to the
    root. ``proof`` joins the siblings on the way, level by level and from left to right.
    ``claim`` is the digest of a row as someone else holds it (null: as it is here). It is
    folded with the row's siblings into ``folded_root``, and ``verified`` tells whether that
    is the root.

    Nulls come first among groups and keys and are as good as other values. Rows with equal
    keys are ordered by leaf, so repeated rows give the same root in any order. Other columns
    are not read; an empty table gives no rows.
    """
    claim = F.lit(None).cast("string") if claim is None else claim
    leaves = rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{key}`").alias("key"), leaf.alias("digest"),
                         claim.alias("claim"))
    key_type = leaves.schema["key"].dataType.simpleString()
    numbered = assign_dense_keys(leaves, "number", ["group", "key", "digest", "claim"])
    groups = materialize(assign_dense_keys(
        numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size")),
        "tree", ["group"]), "merkle-groups")
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    if not count:
        return rows.sparkSession.createDataFrame([], f"key {key_type}, {_PROOFS}, verified boolean")
    of_group = groups.select(F.col("group").alias("in_group"), "first", "size", "tree")
    placed = materialize(numbered.join(of_group, F.col("group").eqNullSafe(F.col("in_group"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest",
        F.col("key").cast("string").alias("key"), "claim"), "merkle-leaves")  # pandas would round long keys beside nulls

    # At least one tier lies above the leaves, also if every group is a single row.
    tiers = _climb(placed, max(largest, 2))
    top = tiers[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                           F.lit(count).cast("long").alias("size"), "digest")
    top_tiers = _climb(top, max(count, 2))
    none = F.array().cast("array<string>")
    root = top_tiers[-1].select("tree", "place", "digest", F.col("digest").alias("root"), none.alias("left"),
                                none.alias("right"))
    of_subroots = _meet(top, _descend(top_tiers, root), _node_paths, _PATHS)
    subroots = materialize(of_subroots.join(top.select("place", F.col("digest").alias("subroot")), "place").select(
        (F.col("place") + 1).alias("tree"), F.lit(0).cast("long").alias("place"), F.col("subroot").alias("digest"),
        "root", "left", "right"), "merkle-subroots")
    proofs = _meet(placed, _descend(tiers, subroots), _row_proofs, f"key string, {_PROOFS}")
    return proofs.withColumns({"key": F.col("key").cast(key_type), "verified": F.col("folded_root") == F.col("root")})
