"""Readers for the landed tables and for headed delimited reading files."""

from meterlab.sources.tables import read_table
from meterlab.sources.text import read_reading_text

__all__ = ["read_table", "read_reading_text"]
