"""Sinks and sources for the streaming jobs.

:class:`UpsertSink` merges each micro-batch into a table of the versioned
store. Version ``n + 1`` of the table is the state after micro-batch ``n``,
so a micro-batch replayed after a restart finds its version already
published and skips it: together with the query's checkpoint this makes the
sink exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martwright.operators.merge import upsert
from martwright.sources.storage import HadoopFiles, TableStore
from martwright.sources.tables import SOURCE_SCHEMAS, table_path


def stream_source(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source table as a stream of its files.

    A folder is watched for new files. A table delivered as one file is
    watched through a one-file glob, because the file source needs a folder
    or a pattern.
    """
    path = table_path(root, name)
    files = HadoopFiles(spark)
    fs, p = files._fs(path)
    if not fs.getFileStatus(p).isDirectory():
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema or SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class UpsertSink:
    """``foreachBatch`` target that upserts each micro-batch on ``keys``."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType, keys: Sequence[str],
                 prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.store = store
        self.name = name
        self.schema = schema
        self.keys = list(keys)
        self.prepare = prepare

    def current(self, version: int | None = None) -> DataFrame:
        return self.store.read(self.name, version, schema=self.schema)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        target_version = epoch_id + 1
        if target_version in self.store.versions(self.name):
            return
        previous = [v for v in self.store.versions(self.name) if v < target_version]
        current = self.current(previous[-1] if previous else None)
        rows = self.prepare(batch) if self.prepare else batch
        merged = upsert(current, rows.select(*self.schema.fieldNames()), self.keys)
        self.store.write_version(self.name, merged, target_version)
