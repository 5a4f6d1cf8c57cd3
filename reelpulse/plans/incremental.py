"""Incremental daily refresh: bring stored silver and gold up to date with what has landed.

A full rebuild re-ranks all of bronze every day. Here a call writes only the
dates that change:

1. the load is merged into stored silver, date by date;
2. daily totals are computed anew for the (day, pairing) keys of the load, from
   those dates of silver. A silver row belongs to exactly one key, so all other
   totals stay; the rows of a key are replaced as a whole, since the winning row
   may have moved it to another label or genre;
3. growth is computed anew from each pairing's last day before its first change.
   It differs from what is stored on the changed days and on the pairing's next
   observed day, and only those dates of gold are written.

The result equals a full rebuild over all bronze rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import engagement
from reelpulse.plans.maintenance import DAILY_ENGAGEMENT_REFRESH_SQL, VIDEOS, Load, dates_of, load_engagement, merge_silver, open_warehouse
from reelpulse.sources.tables import read_table
from reelpulse.sources.warehouse import Changes, on_dates

SILVER, GOLD = "silver_engagement_stored", "content_engagement_fact"


def _day() -> Column:
    """The snapshot date as a number, null before all others."""
    return F.coalesce(F.unix_date("snapshot_date"), F.lit(-(2**31)))


def _affected(rows: DataFrame, since: DataFrame) -> DataFrame:
    """Rows of pairings that changed, with ``first``, the earliest day of a change."""
    return rows.join(since, rows["pairing_id"].eqNullSafe(since["changed_pairing"])).drop("changed_pairing")


def merge_gold(changes: Changes, keys: DataFrame) -> set[dt.date | None]:
    """Bring gold up to date after silver changed for some ``keys`` (snapshot_date, pairing_id); returns the dates written."""
    same_key = lambda df: df["snapshot_date"].eqNullSafe(keys["snapshot_date"]) & df["pairing_id"].eqNullSafe(keys["pairing_id"])
    gold, silver = changes.table(GOLD), changes.table(SILVER, dates_of(keys))
    totals = engagement.daily_totals(silver.join(keys, same_key(silver), "left_semi"))
    since = keys.groupBy(F.col("pairing_id").alias("changed_pairing")).agg(F.min(_day()).alias("first")).checkpoint()

    others = _affected(gold.join(keys, same_key(gold), "left_anti"), since)
    last = others.filter(_day() < F.col("first")).groupBy(F.col("pairing_id").alias("of")).agg(F.max(_day()).alias("last"))
    recent = others.join(last, others["pairing_id"].eqNullSafe(last["of"]), "left").filter(_day() >= F.coalesce("last", "first"))
    grown = engagement.content_engagement_from_totals(recent.select(*totals.columns).unionByName(totals))
    # The last day before the change only serves as the one to compare with.
    new = _affected(grown, since).filter(_day() >= F.col("first")).drop("first").checkpoint()

    old = _affected(gold, since).filter(_day() >= F.col("first")).drop("first")
    dates = dates_of(new.exceptAll(old).union(old.exceptAll(new)))
    stored = changes.table(GOLD, dates)
    unchanged = stored.join(since, stored["pairing_id"].eqNullSafe(since["changed_pairing"]) & (_day() >= since["first"]), "left_anti")
    changes.replace(GOLD, unchanged.unionByName(new.filter(on_dates(dates))), dates)
    return dates


def merge_load(changes: Changes, load: Load | None) -> None:
    """Bring silver and gold up to date with one load of engagement bronze."""
    merge_silver(changes, load)
    if not changes.folders_of(GOLD):
        changes.replace(GOLD, engagement.content_engagement(changes.table(SILVER)))
    elif load:
        keys = load.rows.select("snapshot_date", "pairing_id")
        if load.withdrawn:
            # Rows taken back are gone from bronze, so all pairings of their dates count as changed.
            keys = keys.union(changes.warehouse.table(SILVER).filter(on_dates(load.withdrawn)).select("snapshot_date", "pairing_id"))
        merge_gold(changes, keys.distinct().checkpoint())


def incremental_engagement_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gold, brought up to date with the statistics runs that landed since the last call."""
    warehouse = open_warehouse(spark, "incremental_engagement_refresh", tables_dir, [*VIDEOS, SILVER, GOLD], ["engagement_bronze"])
    with warehouse.change() as changes:
        merge_load(changes, load_engagement(changes, read_table(spark, tables_dir, "video_responses"), read_table(spark, tables_dir, "pairing_registry")))
    return warehouse.table(GOLD)


# Reference SQL: the same gold as a full rebuild over bronze plus the load.
INCREMENTAL_ENGAGEMENT_REFRESH_SQL = DAILY_ENGAGEMENT_REFRESH_SQL
