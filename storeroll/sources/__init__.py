"""Readers and writers: typed source tables, the stored catalog, snapshots."""

from storeroll.sources.tables import (
    SchemaMismatchError,
    SourceTables,
    load_sources,
    read_parquet_table,
    read_table,
)

__all__ = [
    "SchemaMismatchError",
    "SourceTables",
    "load_sources",
    "read_parquet_table",
    "read_table",
]
