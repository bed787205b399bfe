"""Readers and writers: the edges of every job."""

from shiftwise.sources.readers import load_master_data, read_punches, read_table, table_path

__all__ = [
    "load_master_data",
    "read_punches",
    "read_table",
    "table_path",
]
