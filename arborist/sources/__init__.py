"""Readers that turn files, text lines and literals into DataFrames."""

from arborist.sources.csv import (
    read_csv_inferred,
    read_headerless_csv,
    split_delimited,
    write_csv_with_header,
)
from arborist.sources.tables import cached, inline_table, range_grid

__all__ = [
    "cached",
    "inline_table",
    "range_grid",
    "read_csv_inferred",
    "read_headerless_csv",
    "split_delimited",
    "write_csv_with_header",
]
