"""Text extracts, year partitions and vertical splits: exact round trips and pruning."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.layout import rebuild, split_columns, write_partitioned

SCHEMA = T.StructType([T.StructField("s", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("i", T.IntegerType())])


def test_year_partitions_are_pruned(spark):
    df = spark.createDataFrame([(1, 2019), (2, 2019), (3, 2020), (4, None)], "id int, report_year int")
    path = os.path.join(tempfile.mkdtemp(prefix="parts-", dir="/tmp"), "t")
    write_partitioned(df, path, "report_year")
    stored = spark.read.parquet(path)
    one_year = stored.filter(F.col("report_year") == 2019)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_year" in plan and "= 2019" in plan
    assert sorted(r.id for r in one_year.collect()) == [1, 2]
    assert stored.filter(F.col("report_year").isNull()).count() == 1
    assert glob.glob(f"{path}/report_year=2019/*.zstd.parquet")


def test_vertical_split_rebuilds_the_table(spark):
    df = spark.createDataFrame([(1, "a", "x", 1.5), (2, None, "y", None), (None, "c", None, 3.0)],
                               "k int, hot string, cold string, v double")
    hot, cold = split_columns(df, ["k"], ["hot"])
    assert hot.columns == ["k", "hot"] and cold.columns == ["k", "cold", "v"]
    back = rebuild(hot, cold, ["k"], df.columns)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())
