"""Data-quality audits and load reports. They report; they never filter data.

Counts of repeated rows are taken through one grouping of the whole row
(``groupBy`` treats nulls as equal), which every map task pre-aggregates, so
heavily repeated loads shrink before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.time import utc_date

# The project's not-null checks: (table, column), across bronze, silver and gold.
NOT_NULL_CHECKS = (
    ("engagement_bronze", "snapshot_date"),
    ("engagement_bronze", "video_id"),
    ("search_bronze", "snapshot_date"),
    ("silver_engagement", "video_id"),
    ("content_engagement_fact", "pairing_id"),
)


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One scan of ``df`` -> rows (table_name, column_name, failures, passed)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "failures").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def not_null_audit(tables: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """Run the not-null checks, one aggregate per table, unioned."""
    by_table: dict[str, list[str]] = {}
    for table, column in checks:
        by_table.setdefault(table, []).append(column)
    parts = [null_counts(tables[t], t, cols) for t, cols in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_rows(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def not_null_audit_from_bronze(bronze: DataFrame, search: DataFrame) -> DataFrame:
    """The not-null checks, with the silver and gold counts derived from filtered bronze.

    Silver holds one row per distinct (snapshot_date, video_id, pairing_id),
    so its rows with a null video_id are the distinct (snapshot_date,
    pairing_id) of bronze rows with a null video_id. Gold rows with a null
    pairing_id come only from silver rows with a null pairing_id, which come
    only from bronze rows with a null pairing_id; deduplicating just those
    gives the same (day, label, genre) groups. Both filters reach the
    Parquet scan, so the audit never deduplicates all of bronze.
    """
    from reelpulse.operators.engagement import GOLD_KEYS, silver_engagement

    gold_null_pairing = (
        silver_engagement(bronze.where(F.col("pairing_id").isNull())).select(*GOLD_KEYS).distinct()
    )
    return bronze_and_silver_audit(bronze, search).unionByName(
        _count_rows(gold_null_pairing, "content_engagement_fact", "pairing_id")
    )


def bronze_and_silver_audit(bronze: DataFrame, search: DataFrame) -> DataFrame:
    """The bronze checks and silver's video_id check, the latter from filtered bronze.

    Silver holds one row per distinct (snapshot_date, video_id, pairing_id),
    so its null-video rows are the distinct (snapshot_date, pairing_id) of
    bronze rows with a null video_id.
    """
    silver_null_video = bronze.where(F.col("video_id").isNull()).select("snapshot_date", "pairing_id").distinct()
    return (
        null_counts(bronze, "engagement_bronze", ["snapshot_date", "video_id"])
        .unionByName(null_counts(search, "search_bronze", ["snapshot_date"]))
        .unionByName(_count_rows(silver_null_video, "silver_engagement", "video_id"))
    )


# One load of one video for one pairing and day; loads of the same key supersede each other.
LOAD_KEYS = ("snapshot_date", "video_id", "pairing_id")


def _row_multiplicity(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their number of copies ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def daily_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and distinct rows per snapshot_date (a null date forms its own row)."""
    return (
        _row_multiplicity(df)
        .groupBy("snapshot_date")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .select(F.lit(table_name).alias("table_name"), "snapshot_date", "n_rows", "n_distinct_rows")
    )


def duplicate_report(bronze: DataFrame) -> DataFrame:
    """Keys (snapshot_date, video_id, pairing_id) loaded two or more times, and how the loads differ."""
    distinct_rows = _row_multiplicity(bronze.repartition(*LOAD_KEYS))
    return (
        distinct_rows.groupBy(*LOAD_KEYS)
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.count_distinct("ingested_at").alias("n_ingest_times"),
            F.min("view_count").alias("min_view_count"),
            F.max("view_count").alias("max_view_count"),
        )
        .where(F.col("n_rows") >= 2)
    )


def _sum_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("_copies")).otherwise(F.lit(0))).cast("bigint")


def quality_scorecard(bronze: DataFrame) -> DataFrame:
    """Per snapshot_date: rows, repeats, superseded loads, missing keys and counters, late loads.

    A chain of pre-aggregating groupings, each over the previous one's
    output: whole rows with their copies, then (date, video, pairing) keys,
    then dates. Bronze is scanned once and dealt out once by key, which serves
    both of the first two.
    """
    distinct_rows = _row_multiplicity(bronze.repartition(*LOAD_KEYS))
    counters_null = F.col("view_count").isNull() | F.col("like_count").isNull() | F.col("comment_count").isNull()
    late = F.coalesce(utc_date("ingested_at") > F.col("snapshot_date"), F.lit(False))
    per_key = distinct_rows.groupBy(*LOAD_KEYS).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        _sum_if(F.col("video_id").isNull()).alias("n_null_video"),
        _sum_if(F.col("pairing_id").isNull()).alias("n_null_pairing"),
        _sum_if(counters_null).alias("n_null_counter"),
        _sum_if(late).alias("n_late"),
    )
    per_day = per_key.groupBy("snapshot_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct_rows").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        *[F.sum(c).alias(c) for c in ("n_null_video", "n_null_pairing", "n_null_counter", "n_late")],
    )
    return per_day.select(
        "snapshot_date",
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated"),
        (F.col("n_rows") - F.col("n_keys")).alias("n_superseded"),
        *[F.col(c).cast("bigint").alias(c) for c in ("n_null_video", "n_null_pairing", "n_null_counter", "n_late")],
    )


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Rows and pairings per (snapshot_date, days between the date and the UTC load date)."""
    rows = bronze.where(F.col("snapshot_date").isNotNull() & F.col("ingested_at").isNotNull())
    return (
        rows.withColumn("lag_days", F.datediff(utc_date("ingested_at"), F.col("snapshot_date")).cast("int"))
        .groupBy("snapshot_date", "lag_days")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("pairing_id").alias("n_pairings"))
    )


def _unregistered(df: DataFrame, registered_ids: DataFrame, check: str) -> DataFrame:
    counts = (
        df.where(F.col("pairing_id").isNotNull())
        .groupBy("pairing_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.join(registered_ids, "pairing_id", "left_anti").select(
        F.lit(check).alias("check_name"), F.col("pairing_id").alias("bad_value"), "n_rows"
    )


def relationship_audit(
    pairings: DataFrame,
    labels: DataFrame,
    bronze: DataFrame,
    responses: DataFrame,
    search: DataFrame,
) -> DataFrame:
    """Broken references between registry, labels and loaded data, and repeated pairing ids.

    Each side is counted per value first (partial aggregation), so only one
    row per distinct value is shuffled into the anti-joins.
    """
    registered = pairings.where(F.col("pairing_id").isNotNull()).select("pairing_id").distinct()
    known_labels = labels.where(F.col("label_id").isNotNull()).select("label_id").distinct()
    unknown_labels = (
        pairings.where(F.col("label_id").isNotNull())
        .groupBy("label_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .join(known_labels, "label_id", "left_anti")
        .select(F.lit("registry_label_unknown").alias("check_name"), F.col("label_id").alias("bad_value"), "n_rows")
    )
    repeated = (
        pairings.where(F.col("pairing_id").isNotNull())
        .groupBy("pairing_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit("registry_pairing_repeated").alias("check_name"), F.col("pairing_id").alias("bad_value"), "n_rows")
    )
    return (
        unknown_labels.unionByName(repeated)
        .unionByName(_unregistered(bronze, registered, "bronze_pairing_unregistered"))
        .unionByName(_unregistered(responses, registered, "response_pairing_unregistered"))
        .unionByName(_unregistered(search, registered, "search_pairing_unregistered"))
    )
