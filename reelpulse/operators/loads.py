"""Shaping collector output into bronze loads.

A collector that fetches for a run date produces rows without the run's
bookkeeping; ``stamp_snapshot`` adds the date parameter and the load time and
orders the columns as bronze. Loads from reruns or a second writer simply
accumulate (``combine_loads``), and silver's latest-row rule reconciles them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.schemas import ENGAGEMENT_BRONZE, SEARCH_BRONZE
from reelpulse.operators.interest import SEARCH_COUNTRY


def stamp_snapshot(
    df: DataFrame,
    snapshot_date: str | dt.date,
    ingested_at: Column | str | None = None,
    schema: StructType = ENGAGEMENT_BRONZE,
) -> DataFrame:
    """Add the run date and the load time and order columns as ``schema``.

    ``snapshot_date`` is the run's date parameter, typed as a DATE and never
    derived from the load time. ``ingested_at`` is a column of the rows (a
    fetch time) or, when omitted, the query's current timestamp. Search
    rows without a country get the feed's constant country.
    """
    day = F.to_date(F.lit(str(snapshot_date)))
    if ingested_at is None:
        stamp = F.current_timestamp()
    else:
        stamp = F.col(ingested_at) if isinstance(ingested_at, str) else ingested_at
    out = df.withColumns({"snapshot_date": day, "ingested_at": stamp})
    if "country" in schema.fieldNames() and "country" not in df.columns:
        out = out.withColumn("country", F.lit(SEARCH_COUNTRY))
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stamp_search_snapshot(df: DataFrame, snapshot_date: str | dt.date, ingested_at: Column | str | None = None) -> DataFrame:
    return stamp_snapshot(df, snapshot_date, ingested_at, SEARCH_BRONZE)


def combine_loads(*loads: DataFrame) -> DataFrame:
    """All loads as one bronze frame (UNION ALL by column name); duplicates are kept by design."""
    out = loads[0]
    for load in loads[1:]:
        out = out.unionByName(load)
    return out


def load_summary(df: DataFrame) -> DataFrame:
    """Rows per snapshot_date: what a load reports after it is appended."""
    return df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n_rows"))
