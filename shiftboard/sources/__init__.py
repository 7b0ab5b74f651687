"""Readers for the raw tables and workbooks; snapshot and CSV sinks."""

from shiftboard.sources.tables import RAW_TABLES, REQUIRED_COLUMNS, read_table, read_tables

__all__ = ["RAW_TABLES", "REQUIRED_COLUMNS", "read_table", "read_tables"]
