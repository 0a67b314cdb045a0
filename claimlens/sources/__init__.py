"""Readers of the raw feeds and the bronze landing jobs."""

from claimlens.sources.tables import RawTables, read_table

__all__ = ["RawTables", "read_table"]
