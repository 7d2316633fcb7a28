"""Source tables: schemas, readers, ingest, database reads and table sinks."""

from rentalens.sources.schemas import (
    COPY_KEYS,
    GROUP_FILM_SCHEMA,
    NEVER_NULL,
    SCHEMAS,
    SOURCE_TABLES,
)
from rentalens.sources.tables import Sources, read_table, table_path

__all__ = ["COPY_KEYS", "GROUP_FILM_SCHEMA", "NEVER_NULL", "SCHEMAS", "SOURCE_TABLES", "Sources",
           "read_table", "table_path"]
