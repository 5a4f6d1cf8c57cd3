"""Next-day view forecast per pairing.

Views are running totals, so the forecast for the day after the last
snapshot is the last total plus a robust daily growth: the median of the
per-elapsed-day growth over the pairing's most recent intervals. The median
ignores one-off recounts and partial responses that make single deltas
jump; with no interval the forecast is the last total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_INTERVALS = 7


def next_day_forecast(daily: DataFrame, recent: int = RECENT_INTERVALS) -> DataFrame:
    """``daily``: (pairing_id, snapshot_date, total_views) with one row per pairing and day.

    One window pass numbers each pairing's days from the latest and computes
    growth per elapsed day; one aggregate then takes the last total and the
    median growth of the latest ``recent`` intervals.
    """
    rows = daily.where(F.col("total_views").isNotNull())
    w = Window.partitionBy("pairing_id").orderBy("snapshot_date")
    per_day = (F.col("total_views") - F.lag("total_views").over(w)) / F.datediff(
        "snapshot_date", F.lag("snapshot_date").over(w)
    )
    back = F.row_number().over(Window.partitionBy("pairing_id").orderBy(F.col("snapshot_date").desc()))
    steps = rows.select("pairing_id", "snapshot_date", "total_views", per_day.alias("per_day"), back.alias("_back"))
    recent_growth = F.when((F.col("_back") <= recent), F.col("per_day"))
    agg = steps.groupBy("pairing_id").agg(
        F.max(F.struct("snapshot_date", "total_views")).alias("_last"),
        F.median(recent_growth).alias("daily_growth"),
        F.count(recent_growth).alias("n_intervals"),
    )
    g = F.coalesce("daily_growth", F.lit(0.0))
    return agg.select(
        "pairing_id",
        F.col("_last.snapshot_date").alias("last_snapshot_date"),
        F.date_add("_last.snapshot_date", 1).alias("forecast_date"),
        F.col("_last.total_views").alias("last_total_views"),
        F.round(F.col("_last.total_views") + g).cast("bigint").alias("forecast_views"),
        g.alias("daily_growth"),
        "n_intervals",
    )
