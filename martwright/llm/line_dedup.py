"""Removal of passages of three or more lines that an earlier place already holds.

Every three consecutive lines form a window. A window found more than once in the
corpus stays where it occurs first (smallest doc_id, then line) and is removed
elsewhere; overlapping windows merge into the positions they cover. Built from
DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import fingerprint, mark_partners, materialize, with_outputs

WINDOW = 3
OUTPUTS = ["text", "n_lines", "n_removed"]


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window that has a non-blank line: its fingerprint and its place."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    lines = lines.filter(F.size("lines") >= WINDOW)
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)
    passage = F.transform(starts, lambda i: F.struct(
        i.alias("line"), F.array_join(F.slice("lines", i + 1, WINDOW), "\n").alias("passage")))
    return lines.select("doc_id", "version", F.explode(passage).alias("w")).filter(
        F.length(F.trim(F.regexp_replace("w.passage", r"\s", ""))) > 0).select(
        fingerprint(F.col("w.passage")).alias("same"),
        F.struct("doc_id", "version", F.col("w.line").alias("line")).alias("place"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``, plus n_lines and n_removed.

    A text of fewer than three lines has no window and stays as it is; a null text
    stays null with 0 lines. A document whose every line is repeated keeps its row
    with an empty text. Rows that agree in doc_id and text are one document and
    get the same result. Existing columns named n_lines or n_removed are replaced;
    all others pass through. An empty table gives no rows.
    """
    windows = materialize(_windows(docs), "windows")
    repeated = materialize(windows.groupBy("same").agg(
        F.count("*").alias("n"), F.min("place").alias("first")).filter("n > 1").select("same", "first"),
        "repeated-windows")
    same = [F.col("same")]
    found = mark_partners(windows, same, repeated, same).filter("partner").select("row.*")
    later = found.join(repeated, "same").filter(~F.col("place").eqNullSafe(F.col("first")))
    covered = materialize(later.groupBy("place.doc_id", "place.version").agg(
        F.collect_set("place.line").alias("starts")), "covered-lines")

    # Only documents that lose lines take part in the join; the texts of all others stay where they are.
    text, version = F.col("row.text"), F.xxhash64("row.text")
    marked = mark_partners(with_outputs(docs, OUTPUTS[1:]), [F.col("doc_id"), F.xxhash64("text")],
                           covered, [F.col("doc_id"), F.col("version")])
    joined = marked.filter("partner").join(
        covered, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (version == F.col("version")), "left")
    return _without(joined, text, F.col("starts")).unionByName(
        _without(marked.filter("NOT partner"), text, F.lit(None).cast("array<int>")))


def _without(rows: DataFrame, text: Column, starts: Column) -> DataFrame:
    """The documents in ``row`` without the windows at ``starts`` (null: none), and their counts of lines."""
    lines = F.split(text, "\n")
    cut = F.flatten(F.transform(starts, lambda s: F.sequence(s, s + WINDOW - 1)))
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut)
    rest = F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")
    kept = [F.when(starts.isNull(), text).otherwise(rest).alias(c) if c == "text" else F.col(f"row.`{c}`")
            for c in rows.schema["row"].dataType.names]
    return rows.select(
        *kept, F.when(text.isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(starts.isNull(), 0).otherwise(F.size(F.array_distinct(cut))).alias("n_removed"))
