"""Connected components of a graph given as groups of members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import materialize


def join_groups(groups: DataFrame) -> DataFrame:
    """One row (member, label) per member: members that share a group, directly or through others, share a label.

    ``groups`` has columns ``group`` and ``member``; the label is the smallest member
    reached. Each round takes every label one group further, so there are as many
    rounds as groups in the longest chain. No step gathers a component in one task.
    """
    labels = materialize(groups.select("member", F.col("member").alias("label")).distinct(), "labels")
    while True:
        least = groups.join(labels, "member").groupBy("group").agg(F.min("label").alias("label"))
        moved = groups.join(least, "group").groupBy("member").agg(F.min("label").alias("found"))
        following = materialize(labels.join(moved, "member").select(
            "member", F.least("label", "found").alias("label"), (F.col("found") < F.col("label")).alias("moved")), "labels")
        labels = following.select("member", "label")
        if following.filter("moved").isEmpty():
            return labels
