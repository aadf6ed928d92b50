"""Rendering result rows as report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_rows(template: str, *cols: Column | str) -> Column:
    """Render columns into a line with ``format_string`` (``%s``, ``%d``, ``%.2f``).

    For exact money amounts prefer :func:`plain_decimal`, which keeps the
    stored digits instead of passing through floating point.
    """
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


def plain_decimal(amount: Column | str, scale: int = 2) -> Column:
    """A decimal as plain text with exactly ``scale`` decimals and no separators."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return col.cast(f"decimal(38,{scale})").cast("string")
