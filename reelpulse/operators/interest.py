"""Search-interest series -> search bronze rows, and search-bronze models.

Each run fetched each keyword's series separately, scaled to its own
maximum, so a score is only comparable with the same keyword's scores:
nothing here sums or ranks scores across keywords.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.registry import keyword_owners
from reelpulse.operators.snapshots import latest_row
from reelpulse.schemas import SEARCH_BRONZE

# Country stamped on every search row: the series are fetched for Thailand.
SEARCH_COUNTRY = "TH"

SERIES_KEYS = ("run_id", "keyword")
SEARCH_KEYS = ("snapshot_date", "pairing_id", "keyword", "country")
SEARCH_ORDER = ("ingested_at", "interest_score", "label_id", "genre")


def last_points(points: DataFrame) -> DataFrame:
    """One row per series (run_id, keyword): its point with the greatest ``point_ts``.

    Carries that point's score and date and the series' latest fetch time.
    The result has the same columns as ``points``, so partial results of
    several batches combine by applying it again.
    """
    return points.groupBy(*SERIES_KEYS).agg(
        F.max(F.struct("point_ts", "score", "snapshot_date")).alias("_p"),
        F.max("fetched_at").alias("fetched_at"),
    ).select(
        "run_id",
        F.col("_p.snapshot_date").alias("snapshot_date"),
        "fetched_at",
        F.col("_p.point_ts").alias("point_ts"),
        "keyword",
        F.col("_p.score").alias("score"),
    )


def usable_score(score: Column) -> Column:
    """A score that is neither null nor NaN."""
    return score.isNotNull() & ~F.isnan(score)


def latest_interest(points: DataFrame) -> DataFrame:
    """Scored series: last point only, never falling back to an earlier point.

    The null/NaN filter runs after the last point is chosen and before the
    truncating cast, so an unusable last value drops the series.
    """
    last = last_points(points)
    return last.where(usable_score(F.col("score"))).select(
        "run_id",
        "snapshot_date",
        "fetched_at",
        "keyword",
        F.col("score").cast("bigint").alias("interest_score"),
    )


def attribute_interest(scores: DataFrame, pairings: DataFrame, country: str = SEARCH_COUNTRY, keep: Sequence[str] = ()) -> DataFrame:
    """Search bronze rows: each score attributed to the pairing that owns its keyword; columns in ``keep`` follow."""
    owners = keyword_owners(pairings)
    return scores.join(owners, "keyword", "inner").select(
        "snapshot_date",
        "pairing_id",
        "label_id",
        "genre",
        "keyword",
        F.lit(country).alias("country"),
        "interest_score",
        F.col("fetched_at").alias("ingested_at"),
        *keep,
    )


def ingest_search_interest(points: DataFrame, pairings: DataFrame, country: str = SEARCH_COUNTRY) -> DataFrame:
    """Search bronze rows from landed interest points; unusable series are skipped."""
    return attribute_interest(latest_interest(points), pairings, country).select(*SEARCH_BRONZE.fieldNames())


def series_quality(points: DataFrame) -> DataFrame:
    """Per run: series fetched, scored, null-last, NaN-last and zero-scored."""
    series = points.groupBy(*SERIES_KEYS).agg(
        F.max(F.struct("point_ts", "score", "snapshot_date"))["score"].alias("score"), F.min("snapshot_date").alias("snapshot_date")
    )
    score = F.col("score")
    return series.groupBy("run_id").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.count(F.lit(1)).alias("n_series"),
        F.count_if(usable_score(score)).alias("n_scored"),
        F.count_if(score.isNull()).alias("n_null_last"),
        F.count_if(F.isnan(score)).alias("n_nan_last"),
        F.count_if(usable_score(score) & (score.cast("bigint") == 0)).alias("n_zero"),
    ).where(F.col("run_id").isNotNull())


def search_interest_dedup(search: DataFrame) -> DataFrame:
    """Latest load per (snapshot_date, pairing_id, keyword, country), whole row kept."""
    return latest_row(search, SEARCH_KEYS, SEARCH_ORDER).select(*SEARCH_BRONZE.fieldNames())


def keyword_day_scores(search: DataFrame) -> DataFrame:
    """A keyword's score per day: its latest-loaded row that day, ties to the higher score."""
    rows = search.where(F.col("snapshot_date").isNotNull() & F.col("keyword").isNotNull())
    return latest_row(rows, ["keyword", "snapshot_date"], ["ingested_at", "interest_score"]).select(
        "keyword", "snapshot_date", "interest_score"
    )


def keyword_trend(search: DataFrame, days: int = 7) -> DataFrame:
    """Moving average of each keyword's day scores over the trailing ``days`` calendar days."""
    daily = keyword_day_scores(search)
    w = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "keyword",
        "snapshot_date",
        "interest_score",
        F.avg("interest_score").over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def unpivot_interest_frames(frames: DataFrame) -> DataFrame:
    """Landed wide frames -> one row per frame, day and keyword that was requested and returned.

    A frame names its columns in ``columns``, the last of which marks
    unfinished days, and holds one score per column and day. Null scores are
    kept so that the last-point rule can see them; the empty keyword is a
    keyword like any other. A failed request gives no rows.
    """
    keywords = F.slice("columns", 1, F.greatest(F.size("columns") - 1, F.lit(0)))
    ids = ("frame_id", "run_id", "snapshot_date", "fetched_at")
    present = frames.select(*ids, "points", keywords.alias("names"), F.explode(F.array_intersect("requested", keywords)).alias("keyword"))
    place = (F.array_position("names", F.col("keyword")) - 1).cast("int").alias("place")
    points = present.select(*ids, "keyword", place, F.explode("points").alias("point"))
    return points.select(*ids, "point.point_ts", "keyword", F.get("point.scores", F.col("place")).alias("score"))


def coverage(pairings: DataFrame, search: DataFrame) -> DataFrame:
    """Per keyword-owning pairing: distinct days scored under its own keyword and the last one."""
    owners = keyword_owners(pairings).select("pairing_id", "keyword")
    scored = (
        search.where(F.col("snapshot_date").isNotNull())
        .groupBy("pairing_id", "keyword")
        .agg(
            F.count_distinct("snapshot_date").alias("n_days_scored"),
            F.max("snapshot_date").alias("last_scored_date"),
        )
    )
    return owners.join(scored, ["pairing_id", "keyword"], "left").select(
        "pairing_id",
        "keyword",
        F.coalesce("n_days_scored", F.lit(0).cast("bigint")).alias("n_days_scored"),
        "last_scored_date",
    )


def keyword_health(points: DataFrame, pairings: DataFrame) -> DataFrame:
    """Per owned keyword: search runs in which its series was usable, unusable or missing.

    A run that fetched no series for the keyword counts as missing; that
    number is all runs minus the runs that returned a series, so runs are
    never paired with every keyword.
    """
    n_runs = points.select(F.count_distinct("run_id")).scalar()
    last = last_points(points)
    usable = usable_score(F.col("score"))
    per_keyword = last.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_fetched"),
        F.count_if(usable).alias("n_usable"),
        F.max(F.when(usable, F.col("snapshot_date"))).alias("last_usable_date"),
    )
    owners = keyword_owners(pairings).select("keyword", "pairing_id")
    joined = owners.join(per_keyword, "keyword", "left")
    zero = F.lit(0).cast("bigint")
    fetched = F.coalesce("n_fetched", zero)
    return joined.select(
        "keyword",
        "pairing_id",
        n_runs.cast("bigint").alias("n_runs"),
        F.coalesce("n_usable", zero).alias("n_usable"),
        (fetched - F.coalesce("n_usable", zero)).alias("n_unusable"),
        (n_runs - fetched).cast("bigint").alias("n_missing"),
        "last_usable_date",
    )
