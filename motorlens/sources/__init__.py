"""Readers and writers: Parquet tables, CSV exports, JSON reports, API pages."""

from motorlens.sources.tables import read_table

__all__ = ["read_table"]
