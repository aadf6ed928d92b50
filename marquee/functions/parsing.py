"""Parsers for raw adjacency lines, vertex-name lines and catalog fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer token: optional sign, then digits.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
# Blanks are spaces and tabs.
BLANKS = "[ \t]+"
# A vertex-name line: optional blanks, integer id, blanks, then a quoted name.
NAME_LINE = r'^[ \t]*([+-]?[0-9]+)[ \t]+"([^"]*)"'
# A release year: a final parenthesised four-digit group.
YEAR_SUFFIX = r"\(([0-9]{4})\)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(line: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(_col(line), "^[ \t]+|[ \t]+$", "")


def adjacency_tokens(line: Column | str) -> Column:
    """The integer tokens of an adjacency line, or NULL when the line is invalid.

    A line is valid when, after trimming blanks, it is non-empty and every
    blank-separated token is a decimal integer that fits 64 bits. The first
    element is the vertex id, the rest its neighbours in order.
    """
    trimmed = trim_blanks(line)
    tokens = F.split(trimmed, BLANKS)
    values = F.transform(
        tokens,
        lambda t: F.when(t.rlike(INTEGER_TOKEN), t.try_cast("bigint")))
    valid = (trimmed != "") & F.forall(values, lambda v: v.isNotNull())
    return F.when(valid, values)


def name_line_id(line: Column | str) -> Column:
    """Vertex id of a well-formed name line, else NULL."""
    raw = F.regexp_extract(_col(line), NAME_LINE, 1)
    return F.when(raw != "", raw.try_cast("bigint"))


def name_line_name(line: Column | str) -> Column:
    """Text between the first two quote marks of a well-formed name line, else NULL."""
    col = _col(line)
    return F.when(col.rlike(NAME_LINE), F.regexp_extract(col, NAME_LINE, 2))


def trimmed_title(title: Column | str) -> Column:
    """Catalog title without leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(title), r"^\s+|\s+$", "")


def release_year(title: Column | str) -> Column:
    """Year of a final ``(yyyy)`` group at the end of the trimmed title, else NULL."""
    t = trimmed_title(title)
    raw = F.regexp_extract(t, YEAR_SUFFIX, 1)
    return F.when(raw != "", raw.cast("int"))


def genre_list(genres: Column | str, none_marker: str = "(no genres listed)") -> Column:
    """Genres split on ``|`` in stored order; the no-genre marker gives an empty list."""
    col = _col(genres)
    return (F.when(col.isNull(), F.lit(None))
            .when(col == none_marker, F.array().cast("array<string>"))
            .otherwise(F.split(col, r"\|")))
