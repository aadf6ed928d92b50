"""Column expressions shared by the operators: tokenizers, line parsers,
catalog field parsers, a stable hash split and report formatting."""

from marquee.functions.text import ascii_words, hashtags
from marquee.functions.parsing import (
    adjacency_tokens,
    genre_list,
    name_line_id,
    name_line_name,
    release_year,
    trim_blanks,
    trimmed_title,
)
from marquee.functions.hashing import stable_percent
from marquee.functions.formatting import format_rows

__all__ = [
    "ascii_words", "hashtags", "adjacency_tokens", "genre_list", "name_line_id",
    "name_line_name", "release_year", "trim_blanks", "trimmed_title",
    "stable_percent", "format_rows",
]
