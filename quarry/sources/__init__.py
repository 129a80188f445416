"""Readers and writers: raw tables, files, staging tables, saved queries and JSON responses."""

from quarry.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
