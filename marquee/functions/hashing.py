"""Stable, partitioning-independent row assignment for train/test splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_percent(key: Column | str) -> Column:
    """A number in 0..99 derived from the md5 of the key's decimal text.

    The first eight hex digits of the digest, read as an integer, modulo 100.
    Unlike ``randomSplit`` the result depends only on the key, so a split is
    reproducible whatever the partitioning, file order or executor count.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(col.cast("string"))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))
