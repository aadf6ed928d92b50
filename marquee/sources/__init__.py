"""Readers for the input tables and raw text files, and table writers."""

from marquee.sources.tables import SCHEMAS, read_table
from marquee.sources.text import (
    read_adjacency,
    read_catalog,
    read_delimited,
    read_labeled_points,
    read_lines,
    read_piped_catalog,
    read_ratings,
    read_vertex_names,
    read_word_list,
)
from marquee.sources.sinks import write_lines, write_similarities, write_table

__all__ = [
    "SCHEMAS", "read_table", "read_adjacency", "read_catalog", "read_delimited",
    "read_labeled_points", "read_lines", "read_piped_catalog", "read_ratings",
    "read_vertex_names", "read_word_list", "write_lines", "write_similarities",
    "write_table",
]
