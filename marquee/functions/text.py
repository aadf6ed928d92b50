"""Word and hashtag tokenizers as pure column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_words(text: Column | str, newline_splits: bool = True) -> Column:
    """Words of one line of text, as an array.

    Every character that is not an ASCII letter or a space is deleted (not
    replaced), so ``well-known`` becomes ``wellknown``, ``café`` becomes
    ``caf`` and a tab joins its neighbours. The rest is lower-cased and split
    on single spaces; empty tokens are dropped. A newline is treated as a
    space so that a multi-line text splits into the words of its lines, unless
    ``newline_splits`` is off: then it is deleted like any other character.
    """
    col = F.col(text) if isinstance(text, str) else text
    if newline_splits:
        col = F.regexp_replace(col, "\n", " ")
    kept = F.regexp_replace(col, "[^A-Za-z ]", "")
    return F.filter(F.split(F.lower(kept), " "), lambda t: t != "")


def hashtags(text: Column | str, prefix: str = "#") -> Column:
    """Hashtags of a post, as an array, in order and with repeats.

    The text is split on the single space character only; every token that
    starts with ``prefix`` is kept exactly (case, trailing punctuation and a
    lone ``#`` included). ``x#a`` is not a tag; a null text has none.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(col, " "), lambda t: t.startswith(prefix))
