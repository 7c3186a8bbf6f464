"""Readers for the imaging tables: Parquet folders and raw CSV exports."""

from scanflow.sources.tables import ImagingTables, SCHEMAS, read_table, read_tables

__all__ = ["ImagingTables", "SCHEMAS", "read_table", "read_tables"]
