"""Source readers, the versioned table store and text extracts."""

from martwright.sources.tables import (
    ALL_TABLES,
    BASE_TABLES,
    PRIMARY_KEYS,
    SOURCE_SCHEMAS,
    Sources,
    blank_to_null,
    read_source,
)

__all__ = ["ALL_TABLES", "BASE_TABLES", "PRIMARY_KEYS", "SOURCE_SCHEMAS", "Sources",
           "blank_to_null", "read_source"]
