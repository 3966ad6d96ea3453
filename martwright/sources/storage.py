"""A versioned table store on plain Parquet.

Parquet has no in-place ``UPDATE`` or ``MERGE``, so every change to a table
is written as a new snapshot folder ``<root>/<table>/v000001-<attempt>``. A snapshot is
visible once Spark's ``_SUCCESS`` marker exists, so a stopped write is never
read. Snapshots already published are never overwritten, which also means a
plan never overwrites a path it is still reading.

Writing a layer and reading it back also cuts the lineage: a lost executor
recomputes from the last written table instead of from the raw sources.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.operators.partners import replace_rows
from martwright.session import COMPRESSION

#: Column that names the part of a row in tables split into parts.
PART = "part"


class HadoopFiles:
    """Small file-system calls through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def publish(self, folder: str, text: str) -> bool:
        """Make ``folder`` appear with ``text`` in it, unless it is there already.

        Of several sessions that publish one folder at once exactly one gets True. ``text``
        must differ between them. The folder is moved into place whole: a move onto a folder
        that holds something fails or ends up inside it, and then ours is deleted again.
        """
        parent, name = folder.rsplit("/", 1)[0], f".{uuid.uuid4().hex}"
        fs, ours = self._fs(f"{parent}/{name}")
        out = fs.create(self._fs(f"{parent}/{name}/doc.json")[1], False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        target = self._fs(folder)[1]
        if not fs.exists(target):
            fs.rename(ours, target)
        won = self.read_text(f"{folder}/doc.json") == text
        if not won:
            for left in (ours, self._fs(f"{folder}/{name}")[1]):
                fs.delete(left, True)
        return won

    def read_text(self, path: str) -> str | None:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class PublishConflict(RuntimeError):
    """Another session has published this run already."""


class TableStore:
    """Named tables, each a sequence of immutable Parquet snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _attempts(self, name: str) -> dict[int, list[str]]:
        """Snapshot folders by version; a version may have several write attempts."""
        out: dict[int, list[str]] = {}
        for d in self.files.list_dirs(self.table_dir(name)):
            head = d.split("-", 1)[0]
            if head.startswith("v") and head[1:].isdigit():
                out.setdefault(int(head[1:]), []).append(d)
        return out

    def _published_dir(self, name: str, version: int) -> str | None:
        for d in sorted(self._attempts(name).get(version, [])):
            path = f"{self.table_dir(name)}/{d}"
            if self.files.exists(path + "/_SUCCESS"):
                return path
        return None

    def versions(self, name: str) -> list[int]:
        """Published versions: those with a finished write."""
        return sorted(v for v in self._attempts(name) if self._published_dir(name, v))

    def latest_version(self, name: str) -> int | None:
        published = self.versions(name)
        return published[-1] if published else None

    def snapshot_path(self, name: str, version: int) -> str:
        path = self._published_dir(name, version)
        if path is None:
            raise FileNotFoundError(f"table {name} has no published version {version} in {self.root}")
        return path

    def read(self, name: str, version: int | None = None,
             schema: T.StructType | None = None) -> DataFrame:
        """Read a snapshot (the latest by default); an empty table with ``schema`` if none."""
        if version is None:
            version = self.latest_version(name)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no published snapshot in {self.root}")
            return empty_table(self.spark, schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.snapshot_path(name, version))

    def save(self, name: str, df: DataFrame, version: int | None = None,
             partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new folder of ``name`` and return it, relative to the root.

        Each call writes its own folder, so a write stopped half way is never read and
        never has to be cleaned up before a retry, and sessions never share one.
        """
        version = version or max(self._attempts(name), default=0) + 1
        folder = f"{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{folder}")
        return folder

    def open(self, folders: str | list[str] | dict, schema: T.StructType | str | None = None) -> DataFrame:
        """The rows of saved folders, or of a table :func:`amended`; without any folder, an empty table with ``schema``."""
        if isinstance(folders, dict):
            rows = self.open(folders["rows"], schema).withColumns({c: F.lit(v) for c, v in folders["unchanged"].items()})
            return replace_rows(rows, self.open(folders["changes"], schema), folders["key"])
        folders = [folders] if isinstance(folders, str) else folders
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*[f"{self.root}/{f}" for f in folders])

    def save_parts(self, name: str, df: DataFrame, part: Column,
                   finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, str]:
        """Write ``df`` split by the number ``part``; the folder of each part that has rows.

        Keep the folders of all parts, and replace those of the parts that a change touches.
        ``finish`` is applied where a part is written, behind the last shuffle.
        """
        rows = finish(df.withColumn(PART, part.cast("int")).repartition(PART))
        folder = self.save(name, rows, partition_by=[PART])
        return {d.split("=", 1)[1]: f"{folder}/{d}" for d in self.files.list_dirs(f"{self.root}/{folder}")
                if d.startswith(f"{PART}=")}

    def write_version(self, name: str, df: DataFrame, version: int,
                      partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as ``version`` of ``name`` unless that version is already published."""
        if self._published_dir(name, version) is None:
            self.save(name, df, version, partition_by)
        return self.spark.read.schema(df.schema).parquet(self.snapshot_path(name, version))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Publish ``df`` as the next snapshot of ``name`` and return it read back."""
        attempts = self._attempts(name)
        version = (max(attempts) if attempts else 0) + 1
        return self.write_version(name, df, version, partition_by)

    def create(self, name: str, schema: T.StructType) -> DataFrame:
        """Publish an empty snapshot with a declared schema (a table recreated empty)."""
        return self.write(name, empty_table(self.spark, schema))

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """``INSERT ... SELECT``: publish the current rows plus ``rows`` (a bag union)."""
        current = self.read(name, schema=rows.schema)
        return self.write(name, current.unionByName(rows, allowMissingColumns=True))

    def read_parts(self, name: str, schema: T.StructType) -> DataFrame:
        """All published snapshots of ``name`` together, for tables that only grow.

        Such a table gets its new rows alone with :meth:`write` or :meth:`write_version`,
        so an addition costs nothing for the rows already stored.
        """
        paths = [self.snapshot_path(name, v) for v in self.versions(name)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else empty_table(self.spark, schema)

    # Small JSON documents that record which runs completed, numbered 1, 2, ...
    def _manifest_numbers(self, name: str) -> list[int]:
        return sorted(int(d[1:]) for d in self.files.list_dirs(f"{self.root}/_manifests/{name}")
                      if d.startswith("m") and d[1:].isdigit())

    def publish_entry(self, group: str, name: str, doc: dict) -> bool:
        """Publish ``doc`` under a name of its own in ``group``; False if the name is taken."""
        text = json.dumps({**doc, "commit": uuid.uuid4().hex})
        return self.files.publish(f"{self.root}/_manifests/{group}/{name}", text)

    def entries(self, group: str) -> dict[str, dict]:
        """The published documents of ``group`` by name."""
        folder = f"{self.root}/_manifests/{group}"
        return {d: json.loads(self.files.read_text(f"{folder}/{d}/doc.json"))
                for d in sorted(self.files.list_dirs(folder)) if not d.startswith(".")}

    def write_manifest(self, name: str, doc: dict, number: int | None = None) -> int:
        """Publish ``doc`` as manifest ``number`` (default: the next one).

        Fails if another session has published that number, so a run that started from the
        manifest before it never overwrites a run it has not seen.
        """
        number = number or max(self._manifest_numbers(name), default=0) + 1
        if not self.publish_entry(name, f"m{number:06d}", doc):
            raise PublishConflict(f"run {number} of {name} in {self.root} was published by another session")
        return number

    def read_manifest(self, name: str, n: int | None = None) -> dict | None:
        """Manifest number ``n``, or the latest one; None if there is none."""
        numbers = self._manifest_numbers(name) if n is None else [n]
        for m in reversed(numbers):
            text = self.files.read_text(f"{self.root}/_manifests/{name}/m{m:06d}/doc.json")
            if text:
                return json.loads(text)
        return None


def amended(rows: str, changes: str, key: list[str], **unchanged: str) -> dict:
    """A table stored as an older folder and the rows that changed since, told apart by ``key``.

    A small change so never writes the whole table again. ``unchanged`` sets columns of the other rows.
    """
    return {"rows": rows, "changes": changes, "key": key, "unchanged": unchanged}


def empty_like(df: DataFrame) -> DataFrame:
    """An empty table with the schema of ``df`` (``WHERE 1 = 2``)."""
    return df.limit(0)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table with ``schema`` that the optimizer knows is empty.

    ``limit(0)`` becomes an empty local relation, so a merge into it plans no
    join and no shuffle: a first load just inserts.
    """
    return spark.createDataFrame([], schema).limit(0)
