"""Readers and writers: warehouse tables, Parquet folders and CSV exports."""
from caskworks.sources.tables import (
    TableExistsError,
    read_named_tables,
    read_table,
    shared_work_dir,
    write_table,
)

__all__ = [
    "TableExistsError",
    "read_named_tables",
    "read_table",
    "shared_work_dir",
    "write_table",
]
