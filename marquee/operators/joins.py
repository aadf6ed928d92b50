"""Dimension lookups and list filters.

A side is broadcast only after its row count has been checked against a
bound; beyond the bound the join is left to the planner (sort-merge, or a
runtime broadcast when AQE measures the side as small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

# Row bound under which a dimension table is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      materialize: bool = False) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    The check counts the rows where they are and sends one number per task. With
    ``materialize`` (for a side derived by an aggregate over a large input)
    ``df`` is first checkpointed, so the check and the join share one
    computation instead of scanning the input twice.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    fits = df.count() <= max_rows
    return F.broadcast(df) if fits else df


def attach_names(df: DataFrame, catalog: DataFrame, on: str = "movie_id",
                 name: str = "title", how: str = "left",
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 small_left: bool = False) -> DataFrame:
    """Add the catalog's ``name`` column to ``df`` by id.

    ``how="left"`` keeps rows whose id is absent (NULL name). The catalog
    must hold each id once, otherwise rows would multiply. With
    ``small_left`` (``df`` is a short ranked list) the catalog is scanned
    once against a broadcast of ``df``'s keys instead of the other way round.
    """
    names = catalog.select(on, name)
    if small_left and how == "left":
        # The short list is materialised once (it feeds two joins), the catalog
        # is streamed once against its broadcast keys, and the matches (at
        # most one per key) are broadcast back.
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
        keys = F.broadcast(df.select(on).distinct())
        matched = names.join(keys, on, "left_semi")
        return df.join(F.broadcast(matched), on, "left")
    return df.join(bounded_broadcast(names, max_broadcast_rows), on, how)


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, word: str = "word",
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Drop tokens equal to some stop word (exact, case-sensitive, untrimmed)."""
    stops = stop_words.select(F.col("word").alias(word)).where(F.col(word).isNotNull())
    return tokens.join(bounded_broadcast(stops, max_broadcast_rows), word, "left_anti")
