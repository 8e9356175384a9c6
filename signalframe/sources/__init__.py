"""Readers and writers: bar, index and company files, the feature table and
the append-only prediction log."""

from signalframe.sources.files import (
    load_bars,
    load_companies,
    load_index,
    read_bars,
    read_table,
    table_path,
)

__all__ = [
    "load_bars",
    "load_companies",
    "load_index",
    "read_bars",
    "read_table",
    "table_path",
]
