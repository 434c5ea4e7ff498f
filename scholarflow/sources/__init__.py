"""Readers and writers: Parquet tables, JSON lines, headered CSV exports, raw dumps."""

from scholarflow.sources.files import (
    export_csv,
    ingest_dump,
    read_csv,
    read_json,
    read_table,
    write_json_chunks,
    write_table,
)
from scholarflow.sources.tables import load_table

__all__ = [
    "export_csv",
    "ingest_dump",
    "load_table",
    "read_csv",
    "read_json",
    "read_table",
    "write_json_chunks",
    "write_table",
]
