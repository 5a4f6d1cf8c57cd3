"""Video-level views of silver, and checks of the registry against loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.registry import artist_pairings, validated_pairings
from reelpulse.operators.snapshots import earliest_row, first_rows

# View-count milestones, in views: 100 thousand up to 1 billion.
VIEW_MILESTONES = (100_000, 1_000_000, 10_000_000, 100_000_000, 1_000_000_000)

_VIDEO_WINNER = ["ingested_at_ict", "view_count", "like_count", "comment_count"]


def video_daily(silver: DataFrame) -> DataFrame:
    """One row per (snapshot_date, video_id): counters of the latest-loaded row, pairings listing it.

    One aggregate: the winning row as ``max(struct)`` and the distinct
    pairing count side by side.
    """
    rows = silver.where(F.col("video_id").isNotNull())
    agg = rows.groupBy("snapshot_date", "video_id").agg(
        F.max(F.struct(*_VIDEO_WINNER)).alias("_w"),
        F.count_distinct("pairing_id").alias("n_pairings"),
    )
    return agg.select(
        "snapshot_date", "video_id", "_w.view_count", "_w.like_count", "_w.comment_count", "n_pairings"
    )


def first_seen(silver: DataFrame) -> DataFrame:
    """Per video: first snapshot date, the pairings it appeared under that day, and its top view count then."""
    rows = silver.where(F.col("video_id").isNotNull() & F.col("snapshot_date").isNotNull())
    per_day = rows.groupBy("video_id", "snapshot_date").agg(
        F.sort_array(F.collect_set("pairing_id")).alias("pairing_ids"),
        F.max("view_count").alias("first_view_count"),
    )
    first = earliest_row(per_day, ["video_id"], ["snapshot_date", "pairing_ids", "first_view_count"])
    return first.select(
        "video_id", F.col("snapshot_date").alias("first_snapshot_date"), "pairing_ids", "first_view_count"
    )


def lifetime_growth(silver: DataFrame) -> DataFrame:
    """Per (pairing, video): views at the first and last snapshot and the growth between."""
    rows = silver.where(
        F.col("pairing_id").isNotNull() & F.col("video_id").isNotNull() & F.col("snapshot_date").isNotNull()
    )
    agg = rows.groupBy("pairing_id", "video_id").agg(
        F.min(F.struct("snapshot_date", "view_count")).alias("_first"),
        F.max(F.struct("snapshot_date", "view_count")).alias("_last"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )
    return agg.select(
        "pairing_id",
        "video_id",
        F.col("_first.snapshot_date").alias("first_snapshot_date"),
        F.col("_last.snapshot_date").alias("last_snapshot_date"),
        F.col("_first.view_count").alias("first_view_count"),
        F.col("_last.view_count").alias("last_view_count"),
        (F.col("_last.view_count") - F.col("_first.view_count")).alias("view_growth"),
        "n_snapshots",
    )


def view_milestones(silver: DataFrame, thresholds=VIEW_MILESTONES) -> DataFrame:
    """First day each video reached each view threshold (any pairing's row counts)."""
    rows = silver.where(
        F.col("video_id").isNotNull() & F.col("snapshot_date").isNotNull() & F.col("view_count").isNotNull()
    )
    firsts = rows.groupBy("video_id").agg(
        *[F.min(F.when(F.col("view_count") >= t, F.col("snapshot_date"))).alias(f"t{t}") for t in thresholds]
    )
    stacked = firsts.select(
        "video_id",
        F.explode(
            F.array(*[F.struct(F.lit(t).cast("bigint").alias("threshold"), F.col(f"t{t}").alias("reached_date")) for t in thresholds])
        ).alias("_m"),
    )
    return stacked.select("video_id", "_m.threshold", "_m.reached_date").where(F.col("reached_date").isNotNull())


def counter_regressions(silver: DataFrame) -> DataFrame:
    """Rows whose view count fell below the previous snapshot of the same pairing and video."""
    rows = silver.where(
        F.col("pairing_id").isNotNull()
        & F.col("video_id").isNotNull()
        & F.col("snapshot_date").isNotNull()
        & F.col("view_count").isNotNull()
    )
    w = Window.partitionBy("pairing_id", "video_id").orderBy("snapshot_date")
    prev = rows.select(
        "pairing_id",
        "video_id",
        "snapshot_date",
        "view_count",
        F.lag("snapshot_date").over(w).alias("prev_snapshot_date"),
        F.lag("view_count").over(w).alias("prev_view_count"),
    )
    return prev.where(F.col("view_count") < F.col("prev_view_count")).select(
        "pairing_id",
        "video_id",
        "snapshot_date",
        "prev_snapshot_date",
        "prev_view_count",
        "view_count",
        (F.col("prev_view_count") - F.col("view_count")).alias("view_drop"),
    )


def artist_daily(silver: DataFrame, pairings: DataFrame) -> DataFrame:
    """Per day and artist: views with each video counted once, videos and pairings.

    The artist map holds one row per artist and pairing, so a silver row
    fans out to at most two artists. Those rows are shuffled once, by day and
    artist; video winners and distinct pairings are then found in place.
    """
    links = artist_pairings(pairings)
    rows = silver.where(F.col("snapshot_date").isNotNull() & F.col("video_id").isNotNull()).select(
        "snapshot_date", "pairing_id", "video_id", "view_count", "ingested_at_ict"
    )
    by_artist = rows.join(links, "pairing_id", "inner").repartition("snapshot_date", "artist")
    latest = Window.partitionBy("snapshot_date", "artist", "video_id").orderBy(
        F.col("ingested_at_ict").desc_nulls_last(), F.col("view_count").desc_nulls_last()
    )
    counted = F.col("_rank") == 1
    return by_artist.withColumn("_rank", F.row_number().over(latest)).groupBy("snapshot_date", "artist").agg(
        F.sum(F.when(counted, F.col("view_count"))).alias("total_views"),
        F.count_if(counted).alias("n_videos"),
        F.count_distinct("pairing_id").alias("n_pairings"),
    )


def approx_distinct_videos(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day and label: HyperLogLog++ estimate of distinct videos (relative std. error ``rsd``)."""
    return silver.groupBy("snapshot_date", "label_id").agg(
        F.approx_count_distinct("video_id", rsd).alias("n_videos")
    )


def heavy_pairings(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairings holding at least ``min_share`` of the non-null-pairing bronze rows.

    Counting per pairing pre-aggregates in every map task, so only one row
    per pairing and task is shuffled: the counts are exact at the cost of a
    sketch, and the total is a scalar subquery rather than a join.
    """
    rows = bronze.where(F.col("pairing_id").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("pairing_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(min_share) * total)


def pairing_freshness(pairings: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per registry row: last captured date, days behind the newest data, and days captured."""
    dated = bronze.where(F.col("snapshot_date").isNotNull())
    newest = dated.select(F.max("snapshot_date")).scalar()
    per_pairing = dated.where(F.col("pairing_id").isNotNull()).groupBy("pairing_id").agg(
        F.max("snapshot_date").alias("last_snapshot_date"),
        F.count_distinct("snapshot_date").alias("n_snapshot_days"),
    )
    joined = pairings.select("registry_pos", "pairing_id").join(per_pairing, "pairing_id", "left")
    return joined.select(
        "registry_pos",
        "pairing_id",
        "last_snapshot_date",
        F.datediff(newest, F.col("last_snapshot_date")).cast("int").alias("days_behind"),
        F.coalesce("n_snapshot_days", F.lit(0).cast("bigint")).alias("n_snapshot_days"),
    )


def registry_coverage(pairings: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per registry row with a listed id: distinct ids listed, ids seen in bronze for that pairing, last date seen."""
    listed = (
        pairings.select("registry_pos", "pairing_id", F.explode("youtube_video_ids").alias("video_id"))
        .where(F.col("video_id").isNotNull())
        .distinct()
    )
    seen = (
        bronze.where(F.col("pairing_id").isNotNull() & F.col("video_id").isNotNull())
        .groupBy("pairing_id", "video_id")
        .agg(F.max("snapshot_date").alias("_last"))
        .withColumn("_seen", F.lit(True))
    )
    joined = listed.join(seen, ["pairing_id", "video_id"], "left")
    return joined.groupBy("registry_pos", "pairing_id").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_if(F.coalesce("_seen", F.lit(False))).alias("n_seen"),
        F.max("_last").alias("last_seen_date"),
    )


def registry_drift(pairings: DataFrame, silver: DataFrame) -> DataFrame:
    """Registry pairings whose label or genre differs from their most recent silver row.

    The most recent row orders by date and load time descending, then label
    and genre ascending (nulls first); with mixed directions this is a
    ``row_number`` window, limited to one row per pairing on both sides of
    the shuffle.
    """
    reg = validated_pairings(pairings).select(
        "pairing_id", F.col("label_id").alias("registry_label_id"), F.col("genre").alias("registry_genre")
    )
    rows = silver.where(F.col("snapshot_date").isNotNull() & F.col("pairing_id").isNotNull())
    w = Window.partitionBy("pairing_id").orderBy(
        F.col("snapshot_date").desc(),
        F.col("ingested_at_ict").desc_nulls_last(),
        F.col("label_id").asc_nulls_first(),
        F.col("genre").asc_nulls_first(),
    )
    latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
        "pairing_id",
        F.col("label_id").alias("bronze_label_id"),
        F.col("genre").alias("bronze_genre"),
        F.col("snapshot_date").alias("last_snapshot_date"),
    )
    joined = reg.join(latest, "pairing_id", "inner")
    differs = ~F.col("registry_label_id").eqNullSafe(F.col("bronze_label_id")) | ~F.col(
        "registry_genre"
    ).eqNullSafe(F.col("bronze_genre"))
    return joined.where(differs).select(
        "pairing_id", "registry_label_id", "bronze_label_id", "registry_genre", "bronze_genre", "last_snapshot_date"
    )


def video_growth_leaders(silver: DataFrame, n: int = 10) -> DataFrame:
    """Per snapshot date, the ``n`` videos with the largest view growth since their previous snapshot.

    Growth is taken on the per-video daily rows (one per video and day,
    whichever pairings requested it), so a trailer shared by three pairings
    counts once. Ties go to the smaller video id.
    """
    daily = video_daily(silver).where(F.col("snapshot_date").isNotNull() & F.col("view_count").isNotNull())
    w = Window.partitionBy("video_id").orderBy("snapshot_date")
    grown = daily.select(
        "snapshot_date",
        "video_id",
        "view_count",
        (F.col("view_count") - F.lag("view_count").over(w)).alias("view_growth"),
        F.datediff("snapshot_date", F.lag("snapshot_date").over(w)).cast("int").alias("days_since_previous"),
    ).where(F.col("view_growth").isNotNull())
    ranked = first_rows(grown, ["snapshot_date"], [F.col("view_growth").desc(), F.col("video_id").asc()], n)
    return ranked.select("snapshot_date", "rank", "video_id", "view_growth", "days_since_previous", "view_count")
