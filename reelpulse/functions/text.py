"""Text expressions over registry fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pairing_keyword(
    trend_keyword: Column | str = "trend_keyword",
    artist_1: Column | str = "artist_1",
    artist_2: Column | str = "artist_2",
) -> Column:
    """The search keyword of a pairing.

    ``trend_keyword`` when it is not null (an empty string is kept), else the
    two artist names joined by one space; null when either name is null.
    ``concat`` is used deliberately: it propagates a null name.
    """
    c = [F.col(x) if isinstance(x, str) else x for x in (trend_keyword, artist_1, artist_2)]
    return F.coalesce(c[0], F.concat(c[1], F.lit(" "), c[2]))


def clean_artist(name: Column | str) -> Column:
    """Artist name without leading or trailing white space; null when nothing is left."""
    c = F.col(name) if isinstance(name, str) else name
    stripped = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.when(stripped != "", stripped)
