"""Declared schemas of the two source systems and how to read them.

Every source is read with an explicit schema, so a changed extract fails loudly
instead of being re-inferred, and Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_CRIME_COLUMNS = (
    ("reported_crime_id", LONG), ("date_reported", TS), ("date_closed", TS),
    ("crime_status", STR), ("crime_postcode", STR),
    ("fk1_crime_type_id", LONG), ("fk2_station_id", LONG),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    # PRCS
    "pl_reported_crime": _schema(*_CRIME_COLUMNS),
    "pl_crime_updates": _schema(*_CRIME_COLUMNS, ("batch_no", INT), ("extracted_at", TS)),
    "pl_crime_type": _schema(("crime_type_id", LONG), ("crime_type_desc", STR)),
    "pl_station": _schema(("station_id", LONG), ("station_name", STR), ("fk1_area_id", LONG)),
    "pl_area": _schema(("area_id", LONG), ("area_name", STR)),
    "pl_work_allocation": _schema(("s_reported_crime_id", LONG), ("lead_police_officer", LONG)),
    "pl_police_employee": _schema(("emp_id", LONG), ("emp_name", STR)),
    # Wales
    "crime_register": _schema(
        ("crime_id", LONG), ("reported_date", TS), ("closed_date", TS), ("crime_name", STR),
        ("crime_status", STR), ("location_id", LONG), ("police_id", LONG)),
    "offence": _schema(("crime_id", LONG), ("offence_type", STR)),
    "wales_location": _schema(
        ("location_id", LONG), ("city_name", STR), ("post_code", STR), ("region_id", LONG)),
    "wales_region": _schema(("region_id", LONG), ("region_name", STR)),
    "officer": _schema(
        ("officer_id", LONG), ("first_name", STR), ("middle_name", STR), ("last_name", STR)),
    # Wales package extract
    "ps_reported_crime": _schema(
        ("reported_crime_id", LONG), ("date_reported", TS), ("date_closed", TS), ("crime_status", STR),
        ("fk1_crime_type_id", LONG), ("fk2_station_id", LONG), ("fk3_emp_id", LONG)),
    "ps_crime_type": _schema(("crime_type_id", LONG), ("crime_type_desc", STR)),
    "ps_station": _schema(("station_id", LONG), ("station_name", STR)),
    "ps_police_employee": _schema(("emp_id", LONG), ("emp_name", STR)),
}

PRCS_TABLES = ("pl_reported_crime", "pl_crime_type", "pl_station", "pl_area",
               "pl_work_allocation", "pl_police_employee")
WALES_TABLES = ("crime_register", "offence", "wales_location", "wales_region", "officer")
FEED_TABLE = "pl_crime_updates"
BASE_TABLES = PRCS_TABLES + WALES_TABLES
ALL_TABLES = BASE_TABLES + (FEED_TABLE,)

# Primary keys declared by the source systems.
PRIMARY_KEYS = {
    "pl_reported_crime": "reported_crime_id",
    "pl_crime_type": "crime_type_id",
    "pl_station": "station_id",
    "pl_area": "area_id",
    "pl_police_employee": "emp_id",
    "crime_register": "crime_id",
    "wales_location": "location_id",
    "wales_region": "region_id",
    "officer": "officer_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one source table under ``root`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Read empty strings as NULL, as the source database stores them."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not strings:
        return df
    return df.withColumns({c: _nullif_blank(F.col(c)) for c in strings})


def _nullif_blank(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


@dataclass(frozen=True)
class Sources:
    """The source tables of one extract, read lazily from one folder."""

    spark: SparkSession
    root: str

    def raw(self, name: str) -> DataFrame:
        """The table as delivered (empty strings kept)."""
        return read_source(self.spark, self.root, name)

    def clean(self, name: str) -> DataFrame:
        """The table with empty strings read as NULL."""
        return blank_to_null(self.raw(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.clean(name)
