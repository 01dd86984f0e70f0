"""Readers for the raw inputs: declared table schemas, landed replies, watchlist files."""

from barvault.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
