"""Reading the corpus tables and writing intermediate ones to the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.partners import mark_partners as partners_by_map
from martwright.session import run_folder

#: Words of 64 bits in the map of hashed keys that joins broadcast: about 40 MB when full.
MAP_WORDS = 2 ** 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts lineage (a lost executor re-reads files instead of recomputing) and
    gives the planner the real size, so it broadcasts the table only if it is small.
    """
    path = run_folder(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(*columns: Column) -> Column:
    """A 128-bit hash of the columns, for grouping by long values without moving them."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("second"), *columns).alias("b"))


def mark_partners(rows: DataFrame, keys: list[Column], partners: DataFrame, partner_keys: list[Column]) -> DataFrame:
    """Each row as a struct ``row``, and in ``partner`` whether ``partners`` may hold its keys; False is certain.

    Rows without a partner can so skip a join and the shuffle before it. The hashed
    keys set bits in a map that is broadcast; its size is fixed by ``MAP_WORDS``. In a
    map that is full every row may have a partner, and the join sorts them out. Null
    keys equal each other.
    """
    return partners_by_map(rows, keys, partners, partner_keys, MAP_WORDS)


def with_outputs(df: DataFrame, outputs: list[str]) -> DataFrame:
    """``df`` without columns that an operator is about to add, so the operator's values win."""
    taken = {name.lower() for name in outputs}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_results(docs: DataFrame, name: str, ddl: str, arrow_type: pa.DataType, start: Callable[[], Callable],
                drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with a column ``name`` computed in Python from each Arrow batch.

    ``start()`` runs once per task and returns the function from a record batch to
    its results. Columns in ``drop`` are read but not sent back. An existing column
    ``name`` can be read by the function and is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != name and f.name not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = start()
        for batch in batches:
            place = {c: i for i, c in enumerate(batch.schema.names)}
            columns = [batch.column(place[f.name]) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(results(batch), arrow_type)],
                                             [*(f.name for f in kept), name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return docs.mapInArrow(run, ", ".join([*fields, f"`{name}` {ddl}"]))
