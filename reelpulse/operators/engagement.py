"""Silver and gold engagement models.

Silver keeps the latest load per day, video and pairing; gold sums silver per
day, pairing, label and genre and adds growth since the pairing's previous
snapshot. The previous snapshot may be days earlier: deltas span gaps, may be
negative and are never scaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.time import LOCAL_ZONE, to_local_time
from reelpulse.operators.snapshots import latest_row, with_previous_deltas
from reelpulse.schemas import CONTENT_ENGAGEMENT_FACT, SILVER_ENGAGEMENT

SILVER_KEYS = ("snapshot_date", "video_id", "pairing_id")
# Winner order: latest load first, then the larger counters, then label and
# genre, all descending with nulls last, so even conflicting loads with the
# same ingestion time resolve deterministically.
SILVER_ORDER = ("ingested_at", "view_count", "like_count", "comment_count", "label_id", "genre")
GOLD_KEYS = ("snapshot_date", "pairing_id", "label_id", "genre")


def silver_engagement(bronze: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Latest bronze row per (snapshot_date, video_id, pairing_id), load time in local wall clock.

    A null in a key column counts as one value; a null ``ingested_at`` loses.
    ``snapshot_date`` is carried as loaded, never recomputed from the time.
    """
    latest = latest_row(bronze, SILVER_KEYS, SILVER_ORDER)
    return latest.withColumn("ingested_at_ict", to_local_time("ingested_at", zone)).select(
        *SILVER_ENGAGEMENT.fieldNames()
    )


def gold_order():
    """Row order within a pairing: day, then label, then genre, ascending with nulls first."""
    return [F.col(c).asc_nulls_first() for c in ("snapshot_date", "label_id", "genre")]


def daily_totals(silver: DataFrame) -> DataFrame:
    """Sum the three counters per day, pairing, label and genre (nulls skipped)."""
    return silver.groupBy(*GOLD_KEYS).agg(
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
    )


def content_engagement(silver: DataFrame) -> DataFrame:
    """Gold fact: daily totals with view and comment growth since the pairing's previous row.

    The partial aggregate shrinks silver to one row per group before the
    shuffle; the delta window then runs over the small daily table, one
    partition per pairing (null pairing_id rows form one pairing).
    """
    return content_engagement_from_totals(daily_totals(silver))


def content_engagement_from_totals(totals: DataFrame) -> DataFrame:
    """Add view and comment growth to daily totals (one row per day, pairing, label and genre)."""
    return with_previous_deltas(
        totals,
        ["pairing_id"],
        gold_order(),
        {"total_views": "views_delta_1d", "total_comments": "comments_delta_1d"},
    ).select(*CONTENT_ENGAGEMENT_FACT.fieldNames())


def content_engagement_from_bronze(bronze: DataFrame, zone: str = LOCAL_ZONE, by_pairing: bool = False) -> DataFrame:
    """Gold straight from bronze.

    With ``by_pairing`` bronze is hash-partitioned by pairing_id once and
    silver, the daily totals and the delta window all reuse that layout: one
    exchange instead of three. That suits many pairings of similar size; the
    default plan pre-aggregates before every shuffle instead, which keeps a
    pairing holding a large share of the rows from landing in one task.
    """
    if by_pairing:
        bronze = bronze.repartition("pairing_id")
    return content_engagement(silver_engagement(bronze, zone))


def pairing_day_totals(fact: DataFrame, columns=("total_views", "total_comments")) -> DataFrame:
    """One row per non-null pairing and day: each total summed over that day's fact rows.

    A pairing can hold several fact rows on one day (a label or genre change);
    a sum skips nulls and is null only when every row is null.
    """
    return (
        fact.where(F.col("pairing_id").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("pairing_id", "snapshot_date")
        .agg(*[F.sum(c).alias(c) for c in columns])
    )
