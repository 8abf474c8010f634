"""Readers and parsers for the tables and feeds the jobs consume."""

from marketbars.sources.tables import read_table, read_minute_bars

__all__ = ["read_table", "read_minute_bars"]
