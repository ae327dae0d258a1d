"""Readers for the raw tables and text dumps, and the text sinks the jobs write."""

from sitelens.sources.dumps import read_dump_lines, read_shard_lines, preview_file
from sitelens.sources.sinks import write_text_lines, format_pair
from sitelens.sources.tables import TABLE_COLUMNS, read_table

__all__ = [
    "TABLE_COLUMNS",
    "format_pair",
    "preview_file",
    "read_dump_lines",
    "read_shard_lines",
    "read_table",
    "write_text_lines",
]
