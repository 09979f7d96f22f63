"""Readers with declared schemas and writers for the job outputs."""

from riskpanel.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
