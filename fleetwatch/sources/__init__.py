"""Readers and writers for the message topic and the table layers, and work folders."""

from fleetwatch.sources.ranges import read_ranges, replace_range
from fleetwatch.sources.tables import (
    append_stream,
    read_messages,
    read_table,
    read_table_stream,
    run_bounded,
    table_path,
    write_messages,
    write_table,
)
from fleetwatch.sources.workspace import new_work_dir, work_root

__all__ = [
    "append_stream",
    "new_work_dir",
    "read_messages",
    "read_ranges",
    "read_table",
    "read_table_stream",
    "replace_range",
    "run_bounded",
    "table_path",
    "work_root",
    "write_messages",
    "write_table",
]
