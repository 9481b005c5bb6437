"""Inputs: landing tables, listing selection, line tables and real-file scans."""
from oddpairs.sources.landing import read_table, table_path
from oddpairs.sources.lines import distinct_lines, lines_from_column, union_inputs

__all__ = [
    "distinct_lines",
    "lines_from_column",
    "read_table",
    "table_path",
    "union_inputs",
]
