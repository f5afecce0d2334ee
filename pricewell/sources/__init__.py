"""Readers for the input tables, always with a declared schema."""

from pricewell.sources.tables import read_table, read_instruments_csv, table_path

__all__ = ["read_table", "read_instruments_csv", "table_path"]
