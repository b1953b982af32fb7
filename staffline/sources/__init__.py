"""Readers for the hiring tables, landing and upload folders, and the ingestion state store."""

from staffline.sources.files import (
    list_files,
    read_landing,
    read_lines,
    relative_to,
)
from staffline.sources.store import StateStore
from staffline.sources.tables import read_table, read_tables

__all__ = [
    "StateStore", "list_files", "read_landing", "read_lines", "read_table",
    "read_tables", "relative_to",
]
