"""From raw documents to training sequences: clean, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, folder) and returns a DataFrame, which ``run`` writes as
Parquet to the shared work folder and reads back for the next one. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import cleaning, decontamination, line_dedup, packing, similarity_join
from martwright.llm.tables import materialize, read_table


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns asked for, with n_chars counted anew."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns])


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop failing lines and the documents that the quality rules reject."""
    return _with_length(cleaning.keep_good_documents(docs), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of three or more lines that an earlier document or place holds."""
    return _with_length(line_dedup.remove_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similarity_join.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
