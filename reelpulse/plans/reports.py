"""Reports and analytics jobs over the stored tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import analysis, engagement, interest, quality, registry, responses, videos
from reelpulse.plans.models import (
    CONTENT_ENGAGEMENT_FACT_SQL,
    COUNTER_KEYS_SQL,
    RESPONSE_CHECKS_SQL,
    counter_value_sql,
    KEYWORD_OWNERS_SQL,
    SEARCH_INTEREST_DEDUP_SQL,
    SILVER_ENGAGEMENT_SQL,
)
from reelpulse.sources.tables import read_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "engagement_bronze")


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.silver_engagement(_bronze(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.content_engagement(_silver(spark, tables_dir))


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Gold-based pairing analytics.


def top_pairings_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard: the four pairings with most views per label, by latest daily totals."""
    return analysis.top_pairings_per_label(_fact(spark, tables_dir))


def latest_pairing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pairing's most recent fact row."""
    latest = analysis.latest_pairing_rows(_fact(spark, tables_dir))
    return latest.select(
        "pairing_id", "snapshot_date", "label_id", "genre", "total_views", "total_likes", "total_comments",
        "views_delta_1d", "comments_delta_1d",
    )


def daily_growth_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pairings with the largest view growth on each date."""
    return analysis.daily_leaders(_fact(spark, tables_dir), "views_delta_1d", "total_views")


def comment_velocity_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pairings with the fastest comment growth on each date."""
    return analysis.daily_leaders(_fact(spark, tables_dir), "comments_delta_1d", "total_comments")


def engagement_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likes plus comments per view, per fact row."""
    return analysis.engagement_rate(_fact(spark, tables_dir))


def daily_view_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View growth per elapsed day since the previous snapshot."""
    return analysis.view_velocity(_fact(spark, tables_dir))


def rolling_view_growth_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling view and comment growth per fact row."""
    return analysis.rolling_growth(_fact(spark, tables_dir))


def calendar_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing calendar days inside each pairing's series, as intervals."""
    return analysis.calendar_gaps(_fact(spark, tables_dir))


def gap_filled_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete daily series per pairing with the last known totals carried forward."""
    return analysis.gap_filled_totals(_fact(spark, tables_dir))


def weekly_engagement_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly levels from each week's last snapshot and change since the previous week."""
    return analysis.weekly_rollup(_fact(spark, tables_dir))


def comment_view_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of comment growth with view growth 0..7 days later, per pairing."""
    return analysis.comment_view_lead_lag(_fact(spark, tables_dir))


def search_view_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of search interest with view growth 0..7 days later, per pairing and keyword."""
    dedup = interest.search_interest_dedup(_t(spark, tables_dir, "search_bronze"))
    return analysis.search_view_lead_lag(dedup, _fact(spark, tables_dir))


def view_growth_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with extreme view growth by a robust z-score on the pairing's own history."""
    return analysis.growth_anomalies(_fact(spark, tables_dir))


def approx_view_growth_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of view growth per label and day."""
    return analysis.approx_growth_quantiles(_fact(spark, tables_dir))


def interest_vs_engagement_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily search interest beside daily engagement totals and growth."""
    dedup = interest.search_interest_dedup(_t(spark, tables_dir, "search_bronze"))
    return analysis.interest_beside_engagement(dedup, _fact(spark, tables_dir))


# Silver-based label and video analytics.


def label_genre_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels compared within each genre by day, each shared video counted once per label."""
    return analysis.label_genre_totals(_silver(spark, tables_dir))


def label_share_of_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's share of the day's views within its genre."""
    return analysis.label_view_share(analysis.label_genre_totals(_silver(spark, tables_dir)))


def video_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily row per video, whichever pairings requested it."""
    return videos.video_daily(_silver(spark, tables_dir))


def first_seen_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each video first appeared, and under which pairings."""
    return videos.first_seen(_silver(spark, tables_dir))


def video_lifetime_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views at the first and last snapshot per pairing and video."""
    return videos.lifetime_growth(_silver(spark, tables_dir))


def video_view_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each video reached 100 thousand .. 1 billion views."""
    return videos.view_milestones(_silver(spark, tables_dir))


def counter_regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos whose view count fell between consecutive snapshots of a pairing."""
    return videos.counter_regressions(_silver(spark, tables_dir))


def artist_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views per artist across their pairings, each video once per artist and day."""
    return videos.artist_daily(_silver(spark, tables_dir), _t(spark, tables_dir, "pairing_registry"))


def approx_distinct_videos_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct videos captured per label and day."""
    return videos.approx_distinct_videos(_silver(spark, tables_dir))


def registry_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairings whose registry label or genre differs from their latest engagement data."""
    return videos.registry_drift(_t(spark, tables_dir, "pairing_registry"), _silver(spark, tables_dir))


# Bronze quality and load reports.


def bronze_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-video-pairing keys loaded more than once and how the loads disagree."""
    return quality.duplicate_report(_bronze(spark, tables_dir))


def bronze_daily_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct rows per snapshot date in both bronze tables."""
    return quality.daily_row_counts(_bronze(spark, tables_dir), "engagement_bronze").unionByName(
        quality.daily_row_counts(_t(spark, tables_dir, "search_bronze"), "search_bronze")
    )


def bronze_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality scorecard of engagement bronze."""
    return quality.quality_scorecard(_bronze(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after its snapshot date each engagement row was loaded."""
    return quality.late_arrivals(_bronze(spark, tables_dir))


def frequent_bronze_pairings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairings holding at least 1% of engagement bronze rows."""
    return videos.heavy_pairings(_bronze(spark, tables_dir))


def pairing_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered pairing: last capture, lag behind the newest data, days captured."""
    return videos.pairing_freshness(_t(spark, tables_dir, "pairing_registry"), _bronze(spark, tables_dir))


def registry_video_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered pairing: listed videos that ever produced engagement rows."""
    return videos.registry_coverage(_t(spark, tables_dir, "pairing_registry"), _bronze(spark, tables_dir))


def registry_relationship_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken references between registry, labels and loaded data."""
    return quality.relationship_audit(
        _t(spark, tables_dir, "pairing_registry"),
        _t(spark, tables_dir, "studio_labels"),
        _bronze(spark, tables_dir),
        _t(spark, tables_dir, "video_responses"),
        _t(spark, tables_dir, "search_bronze"),
    )


# Statistics-run reports.


def ingest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per statistics run: requests, pairings, whether it loaded and rows produced."""
    summary = responses.run_summary(_t(spark, tables_dir, "video_responses"), _t(spark, tables_dir, "pairing_registry"))
    return summary.select("run_id", "snapshot_date", "n_responses", "n_pairings", "loaded", "n_rows")


def catch_up_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that stored an older snapshot date than the UTC day they fetched on."""
    from pyspark.sql import functions as F

    from reelpulse.functions.time import utc_date

    summary = responses.run_summary(_t(spark, tables_dir, "video_responses"), _t(spark, tables_dir, "pairing_registry"))
    dated = summary.withColumn("fetch_date", utc_date("first_fetched_at"))
    return dated.where(F.col("snapshot_date") < F.col("fetch_date")).select(
        "run_id",
        "snapshot_date",
        "fetch_date",
        F.datediff("fetch_date", "snapshot_date").cast("int").alias("days_late"),
        "n_responses",
        "loaded",
        "n_rows",
    )


def failed_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that fail their run, with the first reason (the quarantine list)."""
    parsed = responses.parse_responses(_t(spark, tables_dir, "video_responses"))
    return responses.failed_responses(parsed)


def response_payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date: hidden counters, missing statistics and 32-bit overflows in loaded runs."""
    return responses.payload_profile(_t(spark, tables_dir, "video_responses"))


def vanished_video_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered videos a loaded run requested for a pairing but did not get back."""
    return responses.vanished_videos(_t(spark, tables_dir, "video_responses"), _t(spark, tables_dir, "pairing_registry"))


# Search reports.


def interest_series_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search run: series usable, null-last, NaN-last or flat zero."""
    return interest.series_quality(_t(spark, tables_dir, "interest_points"))


def search_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword-owning pairing: days of search history and the last scored day."""
    return interest.coverage(_t(spark, tables_dir, "pairing_registry"), _t(spark, tables_dir, "search_bronze"))


def keyword_interest_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of each keyword's search interest."""
    return interest.keyword_trend(_t(spark, tables_dir, "search_bronze"))


# Registry reports.


def pairing_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pairing and listed video, with list positions."""
    return registry.pairing_videos(_t(spark, tables_dir, "pairing_registry"))


def video_id_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics requests: each pairing's list cut into comma-joined batches of at most 50 ids."""
    return registry.video_id_batches(_t(spark, tables_dir, "pairing_registry"))


def keyword_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords claimed by more than one pairing: the winner and the losers."""
    return registry.keyword_collisions(_t(spark, tables_dir, "pairing_registry"))


def shared_video_pairings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos listed by several pairings, whose counts repeat in each pairing's totals."""
    return registry.shared_videos(_t(spark, tables_dir, "pairing_registry"))


def label_roster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: pairings by genre, pairings with videos and distinct videos."""
    return registry.label_roster(_t(spark, tables_dir, "pairing_registry"), _t(spark, tables_dir, "studio_labels"))



def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar of the engagement history with date parts and pairings captured per day."""
    return analysis.calendar_dimension(_fact(spark, tables_dir))


def label_daily_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label views and comments growth within each genre, from de-duplicated label totals."""
    return analysis.label_growth(analysis.label_genre_totals(_silver(spark, tables_dir)))


def search_keyword_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owned keyword: search runs with a usable, unusable or missing series, and the last usable day."""
    return interest.keyword_health(_t(spark, tables_dir, "interest_points"), _t(spark, tables_dir, "pairing_registry"))


def video_growth_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten videos with the largest view growth each day, each video counted once."""
    return videos.video_growth_leaders(_silver(spark, tables_dir))


def growth_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive days on which a pairing's views grew."""
    return analysis.growth_streaks(_fact(spark, tables_dir))

# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the jobs above return; tests compare the jobs with it.

_WITH_SILVER = f"WITH silver AS ({SILVER_ENGAGEMENT_SQL})"
_WITH_FACT = f"WITH silver AS ({SILVER_ENGAGEMENT_SQL}), fact AS ({CONTENT_ENGAGEMENT_FACT_SQL})"
_DAY_TOTALS = """day_totals AS (
  SELECT pairing_id, snapshot_date, CAST(sum(total_views) AS BIGINT) AS views,
         CAST(sum(total_comments) AS BIGINT) AS comments,
         CAST(sum(total_likes) AS BIGINT) AS likes
  FROM fact WHERE pairing_id IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY ALL)"""

TOP_PAIRINGS_PER_LABEL_SQL = f"""{_WITH_FACT},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pairing_id
      ORDER BY snapshot_date DESC NULLS LAST, label_id DESC NULLS LAST, genre DESC NULLS LAST) AS rn
    FROM fact WHERE pairing_id IS NOT NULL) WHERE rn = 1),
ranked AS (
  SELECT label_id, CAST(row_number() OVER (PARTITION BY label_id ORDER BY total_views DESC NULLS LAST, pairing_id) AS INTEGER) AS rank,
         pairing_id, snapshot_date, genre, total_views FROM latest)
SELECT * FROM ranked WHERE rank <= 4
"""

LATEST_PAIRING_TOTALS_SQL = f"""{_WITH_FACT}
SELECT pairing_id, snapshot_date, label_id, genre, total_views, total_likes, total_comments, views_delta_1d, comments_delta_1d
FROM (SELECT *, row_number() OVER (PARTITION BY pairing_id
      ORDER BY snapshot_date DESC NULLS LAST, label_id DESC NULLS LAST, genre DESC NULLS LAST) AS rn
    FROM fact WHERE pairing_id IS NOT NULL) WHERE rn = 1
"""


def _leaders_sql(delta: str, total: str) -> str:
    return f"""{_WITH_FACT}
SELECT * FROM (
  SELECT snapshot_date, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY {delta} DESC,
           pairing_id NULLS FIRST, label_id NULLS FIRST, genre NULLS FIRST) AS INTEGER) AS rank,
         pairing_id, label_id, genre, {delta}, {total}
  FROM fact WHERE snapshot_date IS NOT NULL AND {delta} IS NOT NULL) WHERE rank <= 10
"""


DAILY_GROWTH_LEADERS_SQL = _leaders_sql("views_delta_1d", "total_views")
COMMENT_VELOCITY_LEADERS_SQL = _leaders_sql("comments_delta_1d", "total_comments")

ENGAGEMENT_RATE_DAILY_SQL = f"""{_WITH_FACT}
SELECT snapshot_date, pairing_id, label_id, genre,
       CASE WHEN total_views <> 0 THEN CAST(total_likes + total_comments AS DOUBLE) / total_views END AS engagement_rate
FROM fact
"""

DAILY_VIEW_VELOCITY_SQL = f"""{_WITH_FACT},
prev AS (SELECT *, CAST(snapshot_date - lag(snapshot_date) OVER (PARTITION BY pairing_id
           ORDER BY snapshot_date NULLS FIRST, label_id NULLS FIRST, genre NULLS FIRST) AS INTEGER) AS days_since_previous
         FROM fact)
SELECT snapshot_date, pairing_id, label_id, genre, days_since_previous,
       CASE WHEN days_since_previous <> 0 THEN CAST(views_delta_1d AS DOUBLE) / days_since_previous END AS views_per_day
FROM prev
"""

ROLLING_VIEW_GROWTH_7D_SQL = f"""{_WITH_FACT}
SELECT a.snapshot_date, a.pairing_id, a.label_id, a.genre,
  CASE WHEN a.snapshot_date IS NOT NULL THEN (SELECT CAST(sum(b.views_delta_1d) AS BIGINT) FROM fact b
     WHERE b.pairing_id IS NOT DISTINCT FROM a.pairing_id AND b.snapshot_date BETWEEN a.snapshot_date - 6 AND a.snapshot_date) END AS views_growth_7d,
  CASE WHEN a.snapshot_date IS NOT NULL THEN (SELECT CAST(sum(b.comments_delta_1d) AS BIGINT) FROM fact b
     WHERE b.pairing_id IS NOT DISTINCT FROM a.pairing_id AND b.snapshot_date BETWEEN a.snapshot_date - 6 AND a.snapshot_date) END AS comments_growth_7d
FROM fact a
"""

CALENDAR_GAP_REPORT_SQL = f"""{_WITH_FACT},
days AS (SELECT DISTINCT pairing_id, snapshot_date FROM fact WHERE pairing_id IS NOT NULL AND snapshot_date IS NOT NULL),
prev AS (SELECT pairing_id, snapshot_date, lag(snapshot_date) OVER (PARTITION BY pairing_id ORDER BY snapshot_date) AS p FROM days)
SELECT pairing_id, CAST(p + 1 AS DATE) AS gap_start, CAST(snapshot_date - 1 AS DATE) AS gap_end,
       CAST(snapshot_date - p - 1 AS INTEGER) AS gap_days
FROM prev WHERE snapshot_date - p > 1
"""

GAP_FILLED_DAILY_TOTALS_SQL = f"""{_WITH_FACT}, {_DAY_TOTALS},
span AS (SELECT pairing_id, min(snapshot_date) AS f, max(snapshot_date) AS l FROM day_totals GROUP BY 1),
cal AS (SELECT pairing_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM span),
src AS (SELECT c.pairing_id, c.snapshot_date,
          (SELECT max(d.snapshot_date) FROM day_totals d WHERE d.pairing_id = c.pairing_id AND d.snapshot_date <= c.snapshot_date) AS src_date
        FROM cal c)
SELECT s.pairing_id, s.snapshot_date, d.views AS total_views, d.likes AS total_likes, d.comments AS total_comments,
       s.snapshot_date <> s.src_date AS filled
FROM src s JOIN day_totals d ON d.pairing_id = s.pairing_id AND d.snapshot_date = s.src_date
"""

WEEKLY_ENGAGEMENT_ROLLUP_SQL = f"""{_WITH_FACT}, {_DAY_TOTALS},
wk AS (SELECT *, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start FROM day_totals),
last_day AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pairing_id, week_start ORDER BY snapshot_date DESC) AS rn FROM wk) WHERE rn = 1)
SELECT pairing_id, week_start, snapshot_date AS last_snapshot_date, views AS total_views, comments AS total_comments,
       views - lag(views) OVER w AS views_change, comments - lag(comments) OVER w AS comments_change
FROM last_day WINDOW w AS (PARTITION BY pairing_id ORDER BY week_start)
"""

COMMENT_VIEW_LEAD_LAG_SQL = f"""{_WITH_FACT}, {_DAY_TOTALS},
cd AS (SELECT a.pairing_id, a.snapshot_date, a.comments - b.comments AS c FROM day_totals a JOIN day_totals b
       ON a.pairing_id = b.pairing_id AND b.snapshot_date = a.snapshot_date - 1 WHERE a.comments IS NOT NULL AND b.comments IS NOT NULL),
vd AS (SELECT a.pairing_id, a.snapshot_date, a.views - b.views AS v FROM day_totals a JOIN day_totals b
       ON a.pairing_id = b.pairing_id AND b.snapshot_date = a.snapshot_date - 1 WHERE a.views IS NOT NULL AND b.views IS NOT NULL),
pairs AS (SELECT cd.pairing_id, k.k AS lag_days, cd.c, vd.v FROM cd CROSS JOIN range(0, 8) k(k)
          JOIN vd ON vd.pairing_id = cd.pairing_id AND vd.snapshot_date = cd.snapshot_date + CAST(k.k AS INTEGER))
SELECT pairing_id, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND var_pop(c) > 0 AND var_pop(v) > 0 THEN corr(c, v) END AS correlation
FROM pairs GROUP BY 1, 2
"""

SEARCH_VIEW_LEAD_LAG_SQL = f"""{_WITH_FACT}, {_DAY_TOTALS}, dedup AS ({SEARCH_INTEREST_DEDUP_SQL}),
sc AS (SELECT pairing_id, keyword, snapshot_date, max(interest_score) AS s FROM dedup
       WHERE snapshot_date IS NOT NULL AND pairing_id IS NOT NULL AND keyword IS NOT NULL GROUP BY 1, 2, 3 HAVING max(interest_score) IS NOT NULL),
vd AS (SELECT a.pairing_id, a.snapshot_date, a.views - b.views AS v FROM day_totals a JOIN day_totals b
       ON a.pairing_id = b.pairing_id AND b.snapshot_date = a.snapshot_date - 1 WHERE a.views IS NOT NULL AND b.views IS NOT NULL),
pairs AS (SELECT sc.pairing_id, sc.keyword, k.k AS lag_days, sc.s, vd.v FROM sc CROSS JOIN range(0, 8) k(k)
          JOIN vd ON vd.pairing_id = sc.pairing_id AND vd.snapshot_date = sc.snapshot_date + CAST(k.k AS INTEGER))
SELECT pairing_id, keyword, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n_pairs,
       CASE WHEN count(*) >= 3 AND var_pop(s) > 0 AND var_pop(v) > 0 THEN corr(s, v) END AS correlation
FROM pairs GROUP BY 1, 2, 3
"""

VIEW_GROWTH_ANOMALIES_SQL = f"""{_WITH_FACT},
r AS (SELECT * FROM fact WHERE pairing_id IS NOT NULL AND views_delta_1d IS NOT NULL),
m AS (SELECT pairing_id, median(views_delta_1d::DOUBLE) AS m, count(*) AS n FROM r GROUP BY 1),
mad AS (SELECT r.pairing_id, median(abs(r.views_delta_1d - m.m)) AS mad FROM r JOIN m USING (pairing_id) GROUP BY 1),
z AS (SELECT r.snapshot_date, r.pairing_id, r.label_id, r.genre, r.views_delta_1d,
             (r.views_delta_1d - m.m) / (1.4826 * mad.mad) AS robust_z, m.n, mad.mad
      FROM r JOIN m USING (pairing_id) JOIN mad USING (pairing_id))
SELECT snapshot_date, pairing_id, label_id, genre, views_delta_1d, robust_z FROM z
WHERE n >= 7 AND mad <> 0 AND abs(robust_z) > 5
"""

INTEREST_VS_ENGAGEMENT_DAILY_SQL = f"""{_WITH_FACT}, dedup AS ({SEARCH_INTEREST_DEDUP_SQL})
SELECT f.snapshot_date, f.pairing_id, f.label_id, f.genre, s.keyword, s.country, s.interest_score,
       f.total_views, f.views_delta_1d, f.comments_delta_1d
FROM fact f JOIN dedup s ON f.snapshot_date = s.snapshot_date AND f.pairing_id = s.pairing_id
"""

LABEL_GENRE_COMPARISON_SQL = f"""{_WITH_SILVER},
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, genre, label_id, video_id
        ORDER BY ingested_at_ict DESC NULLS LAST, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
                 comment_count DESC NULLS LAST, pairing_id ASC NULLS LAST) AS rn FROM silver) WHERE rn = 1),
t AS (SELECT snapshot_date, genre, label_id, CAST(sum(view_count) AS BIGINT) AS total_views,
             CAST(sum(like_count) AS BIGINT) AS total_likes, CAST(sum(comment_count) AS BIGINT) AS total_comments,
             count(*) AS n_videos FROM v GROUP BY ALL),
p AS (SELECT snapshot_date, genre, label_id, count(DISTINCT pairing_id) AS n_pairings FROM silver GROUP BY ALL)
SELECT t.*, p.n_pairings FROM t JOIN p ON t.snapshot_date IS NOT DISTINCT FROM p.snapshot_date
  AND t.genre IS NOT DISTINCT FROM p.genre AND t.label_id IS NOT DISTINCT FROM p.label_id
"""

LABEL_SHARE_OF_VIEWS_SQL = f"""WITH lg AS ({LABEL_GENRE_COMPARISON_SQL})
SELECT snapshot_date, genre, label_id, total_views,
       CASE WHEN sum(total_views) OVER w <> 0 THEN total_views / sum(total_views) OVER w END AS view_share
FROM lg WINDOW w AS (PARTITION BY snapshot_date, genre)
"""

VIDEO_DAILY_ENGAGEMENT_SQL = f"""{_WITH_SILVER},
s AS (SELECT * FROM silver WHERE video_id IS NOT NULL),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, video_id
        ORDER BY ingested_at_ict DESC NULLS LAST, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
                 comment_count DESC NULLS LAST, pairing_id ASC NULLS LAST) AS rn FROM s) WHERE rn = 1),
p AS (SELECT snapshot_date, video_id, count(DISTINCT pairing_id) AS n_pairings FROM s GROUP BY ALL)
SELECT v.snapshot_date, v.video_id, v.view_count, v.like_count, v.comment_count, p.n_pairings
FROM v JOIN p ON v.snapshot_date IS NOT DISTINCT FROM p.snapshot_date AND v.video_id = p.video_id
"""

FIRST_SEEN_VIDEOS_SQL = f"""{_WITH_SILVER},
s AS (SELECT * FROM silver WHERE video_id IS NOT NULL AND snapshot_date IS NOT NULL),
f AS (SELECT video_id, min(snapshot_date) AS d FROM s GROUP BY 1)
SELECT f.video_id, f.d AS first_snapshot_date,
       coalesce(list_sort(list_distinct(list(s.pairing_id) FILTER (WHERE s.pairing_id IS NOT NULL))), []) AS pairing_ids,
       max(s.view_count) AS first_view_count
FROM f JOIN s ON s.video_id = f.video_id AND s.snapshot_date = f.d GROUP BY 1, 2
"""

VIDEO_LIFETIME_GROWTH_SQL = f"""{_WITH_SILVER},
s AS (SELECT * FROM silver WHERE pairing_id IS NOT NULL AND video_id IS NOT NULL AND snapshot_date IS NOT NULL),
g AS (SELECT pairing_id, video_id, min(snapshot_date) AS f, max(snapshot_date) AS l, count(*) AS n FROM s GROUP BY 1, 2)
SELECT g.pairing_id, g.video_id, g.f AS first_snapshot_date, g.l AS last_snapshot_date,
       a.view_count AS first_view_count, b.view_count AS last_view_count, b.view_count - a.view_count AS view_growth,
       g.n AS n_snapshots
FROM g JOIN s a ON a.pairing_id = g.pairing_id AND a.video_id = g.video_id AND a.snapshot_date = g.f
       JOIN s b ON b.pairing_id = g.pairing_id AND b.video_id = g.video_id AND b.snapshot_date = g.l
"""

VIDEO_VIEW_MILESTONES_SQL = f"""{_WITH_SILVER},
s AS (SELECT * FROM silver WHERE video_id IS NOT NULL AND snapshot_date IS NOT NULL AND view_count IS NOT NULL),
t AS (SELECT unnest([100000, 1000000, 10000000, 100000000, 1000000000]::BIGINT[]) AS threshold)
SELECT s.video_id, t.threshold, min(s.snapshot_date) AS reached_date
FROM s JOIN t ON s.view_count >= t.threshold GROUP BY 1, 2
"""

COUNTER_REGRESSION_REPORT_SQL = f"""{_WITH_SILVER},
s AS (SELECT pairing_id, video_id, snapshot_date, view_count,
             lag(snapshot_date) OVER w AS prev_snapshot_date, lag(view_count) OVER w AS prev_view_count
      FROM silver WHERE pairing_id IS NOT NULL AND video_id IS NOT NULL AND snapshot_date IS NOT NULL AND view_count IS NOT NULL
      WINDOW w AS (PARTITION BY pairing_id, video_id ORDER BY snapshot_date))
SELECT pairing_id, video_id, snapshot_date, prev_snapshot_date, prev_view_count, view_count,
       prev_view_count - view_count AS view_drop
FROM s WHERE view_count < prev_view_count
"""

ARTIST_DAILY_ENGAGEMENT_SQL = f"""{_WITH_SILVER},
a AS (SELECT DISTINCT artist, pairing_id FROM (
        SELECT regexp_replace(artist_1, '^\\s+|\\s+$', '', 'g') AS artist, pairing_id FROM pairing_registry
        UNION ALL SELECT regexp_replace(artist_2, '^\\s+|\\s+$', '', 'g'), pairing_id FROM pairing_registry)
      WHERE artist IS NOT NULL AND artist <> '' AND pairing_id IS NOT NULL),
r AS (SELECT a.artist, s.* FROM silver s JOIN a ON s.pairing_id = a.pairing_id
      WHERE s.snapshot_date IS NOT NULL AND s.video_id IS NOT NULL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date, artist, video_id
        ORDER BY ingested_at_ict DESC NULLS LAST, view_count DESC NULLS LAST, pairing_id ASC) AS rn FROM r) WHERE rn = 1),
t AS (SELECT snapshot_date, artist, CAST(sum(view_count) AS BIGINT) AS total_views, count(*) AS n_videos FROM k GROUP BY ALL),
p AS (SELECT snapshot_date, artist, count(DISTINCT pairing_id) AS n_pairings FROM r GROUP BY ALL)
SELECT t.*, p.n_pairings FROM t JOIN p USING (snapshot_date, artist)
"""

REGISTRY_DRIFT_SQL = f"""{_WITH_SILVER},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pairing_id ORDER BY snapshot_date DESC,
        ingested_at_ict DESC NULLS LAST, label_id ASC NULLS FIRST, genre ASC NULLS FIRST) AS rn
      FROM silver WHERE snapshot_date IS NOT NULL AND pairing_id IS NOT NULL) WHERE rn = 1)
SELECT r.pairing_id, r.label_id AS registry_label_id, l.label_id AS bronze_label_id, r.genre AS registry_genre,
       l.genre AS bronze_genre, l.snapshot_date AS last_snapshot_date
FROM pairing_registry r JOIN l ON r.pairing_id = l.pairing_id
WHERE r.label_id IS DISTINCT FROM l.label_id OR r.genre IS DISTINCT FROM l.genre
"""

BRONZE_DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM engagement_bronze),
k AS (SELECT snapshot_date, video_id, pairing_id, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_ingest_times,
             min(view_count) AS min_view_count, max(view_count) AS max_view_count
      FROM engagement_bronze GROUP BY ALL HAVING count(*) >= 2),
n AS (SELECT snapshot_date, video_id, pairing_id, count(*) AS n_distinct_rows FROM d GROUP BY ALL)
SELECT k.snapshot_date, k.video_id, k.pairing_id, k.n_rows, n.n_distinct_rows, k.n_ingest_times, k.min_view_count, k.max_view_count
FROM k JOIN n ON k.snapshot_date IS NOT DISTINCT FROM n.snapshot_date AND k.video_id IS NOT DISTINCT FROM n.video_id
  AND k.pairing_id IS NOT DISTINCT FROM n.pairing_id
"""

BRONZE_DAILY_ROW_COUNTS_SQL = """
SELECT 'engagement_bronze' AS table_name, snapshot_date, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows
FROM (SELECT snapshot_date, count(*) AS c FROM engagement_bronze
      GROUP BY snapshot_date, pairing_id, label_id, genre, video_id, view_count, like_count, comment_count, ingested_at) GROUP BY 1, 2
UNION ALL
SELECT 'search_bronze', snapshot_date, CAST(sum(c) AS BIGINT), count(*)
FROM (SELECT snapshot_date, count(*) AS c FROM search_bronze
      GROUP BY snapshot_date, pairing_id, label_id, genre, keyword, country, interest_score, ingested_at) GROUP BY 1, 2
"""

BRONZE_QUALITY_SCORECARD_SQL = """
WITH r AS (SELECT snapshot_date, count(*) AS n_rows,
             count(*) FILTER (WHERE video_id IS NULL) AS n_null_video,
             count(*) FILTER (WHERE pairing_id IS NULL) AS n_null_pairing,
             count(*) FILTER (WHERE view_count IS NULL OR like_count IS NULL OR comment_count IS NULL) AS n_null_counter,
             count(*) FILTER (WHERE CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) > snapshot_date) AS n_late
           FROM engagement_bronze GROUP BY 1),
d AS (SELECT snapshot_date, count(*) AS n FROM (SELECT DISTINCT * FROM engagement_bronze) GROUP BY 1),
k AS (SELECT snapshot_date, count(*) AS n FROM (SELECT DISTINCT snapshot_date, video_id, pairing_id FROM engagement_bronze) GROUP BY 1)
SELECT r.snapshot_date, r.n_rows, r.n_rows - d.n AS n_repeated, r.n_rows - k.n AS n_superseded,
       r.n_null_video, r.n_null_pairing, r.n_null_counter, r.n_late
FROM r JOIN d ON r.snapshot_date IS NOT DISTINCT FROM d.snapshot_date JOIN k ON r.snapshot_date IS NOT DISTINCT FROM k.snapshot_date
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT snapshot_date, CAST(CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) - snapshot_date AS INTEGER) AS lag_days,
       count(*) AS n_rows, count(DISTINCT pairing_id) AS n_pairings
FROM engagement_bronze WHERE snapshot_date IS NOT NULL AND ingested_at IS NOT NULL GROUP BY 1, 2
"""

FREQUENT_BRONZE_PAIRINGS_SQL = """
SELECT pairing_id, count(*) AS est_rows FROM engagement_bronze WHERE pairing_id IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM engagement_bronze WHERE pairing_id IS NOT NULL)
"""

PAIRING_FRESHNESS_SQL = """
WITH b AS (SELECT pairing_id, max(snapshot_date) AS l, count(DISTINCT snapshot_date) AS n FROM engagement_bronze
           WHERE snapshot_date IS NOT NULL GROUP BY 1)
SELECT r.registry_pos, r.pairing_id, b.l AS last_snapshot_date,
       CAST((SELECT max(snapshot_date) FROM engagement_bronze) - b.l AS INTEGER) AS days_behind, coalesce(b.n, 0) AS n_snapshot_days
FROM pairing_registry r LEFT JOIN b ON r.pairing_id = b.pairing_id
"""

REGISTRY_VIDEO_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT registry_pos, pairing_id, unnest(youtube_video_ids) AS video_id FROM pairing_registry),
seen AS (SELECT pairing_id, video_id, max(snapshot_date) AS d FROM engagement_bronze GROUP BY 1, 2)
SELECT l.registry_pos, l.pairing_id, count(*) AS n_listed, count(seen.video_id) AS n_seen, max(seen.d) AS last_seen_date
FROM l LEFT JOIN seen ON seen.pairing_id = l.pairing_id AND seen.video_id = l.video_id
WHERE l.video_id IS NOT NULL GROUP BY 1, 2
"""

REGISTRY_RELATIONSHIP_AUDIT_SQL = """
SELECT 'registry_label_unknown' AS check_name, label_id AS bad_value, count(*) AS n_rows FROM pairing_registry
WHERE label_id IS NOT NULL AND label_id NOT IN (SELECT label_id FROM studio_labels WHERE label_id IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'registry_pairing_repeated', pairing_id, count(*) FROM pairing_registry WHERE pairing_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
UNION ALL SELECT 'bronze_pairing_unregistered', pairing_id, count(*) FROM engagement_bronze
  WHERE pairing_id IS NOT NULL AND pairing_id NOT IN (SELECT pairing_id FROM pairing_registry WHERE pairing_id IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'response_pairing_unregistered', pairing_id, count(*) FROM video_responses
  WHERE pairing_id IS NOT NULL AND pairing_id NOT IN (SELECT pairing_id FROM pairing_registry WHERE pairing_id IS NOT NULL) GROUP BY 1, 2
UNION ALL SELECT 'search_pairing_unregistered', pairing_id, count(*) FROM search_bronze
  WHERE pairing_id IS NOT NULL AND pairing_id NOT IN (SELECT pairing_id FROM pairing_registry WHERE pairing_id IS NOT NULL) GROUP BY 1, 2
"""

INTEREST_SERIES_QUALITY_SQL = """
WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, keyword ORDER BY point_ts DESC) AS rn
                             FROM interest_points) WHERE rn = 1)
SELECT l.run_id, d.snapshot_date, count(*) AS n_series,
       count(*) FILTER (WHERE score IS NOT NULL AND NOT (CAST(score AS VARCHAR) ILIKE '%nan%')) AS n_scored,
       count(*) FILTER (WHERE score IS NULL) AS n_null_last,
       count(*) FILTER (WHERE CAST(score AS VARCHAR) ILIKE '%nan%') AS n_nan_last,
       count(*) FILTER (WHERE score IS NOT NULL AND NOT (CAST(score AS VARCHAR) ILIKE '%nan%') AND trunc(score) = 0) AS n_zero
FROM last l JOIN (SELECT run_id, min(snapshot_date) AS snapshot_date FROM interest_points GROUP BY 1) d USING (run_id)
GROUP BY 1, 2
"""

SEARCH_COVERAGE_GAPS_SQL = f"""WITH owners AS ({KEYWORD_OWNERS_SQL})
SELECT o.pairing_id, o.keyword, count(DISTINCT s.snapshot_date) AS n_days_scored, max(s.snapshot_date) AS last_scored_date
FROM owners o LEFT JOIN search_bronze s ON s.keyword = o.keyword AND s.pairing_id = o.pairing_id
GROUP BY 1, 2
"""

KEYWORD_INTEREST_TREND_SQL = """
WITH d AS (SELECT keyword, snapshot_date, interest_score FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword, snapshot_date ORDER BY ingested_at DESC NULLS LAST, interest_score DESC NULLS LAST) AS rn
    FROM search_bronze WHERE snapshot_date IS NOT NULL AND keyword IS NOT NULL) WHERE rn = 1)
SELECT a.keyword, a.snapshot_date, a.interest_score, avg(b.interest_score) AS avg_7d, CAST(count(*) AS INTEGER) AS n_days
FROM d a JOIN d b ON a.keyword = b.keyword AND b.snapshot_date BETWEEN a.snapshot_date - 6 AND a.snapshot_date
GROUP BY 1, 2, 3
"""

PAIRING_VIDEOS_SQL = """
SELECT registry_pos, pairing_id, CAST(generate_subscripts(youtube_video_ids, 1) - 1 AS INTEGER) AS pos,
       unnest(youtube_video_ids) AS video_id
FROM pairing_registry
"""

VIDEO_ID_BATCHES_SQL = """
WITH b AS (SELECT registry_pos, pairing_id, youtube_video_ids AS l,
                  unnest(range(0, CAST(ceil(len(youtube_video_ids) / 50.0) AS BIGINT))) AS batch_no
           FROM pairing_registry WHERE len(youtube_video_ids) > 0)
SELECT registry_pos, pairing_id, CAST(batch_no AS INTEGER) AS batch_no,
       array_to_string(list_transform(l[batch_no * 50 + 1: batch_no * 50 + 50], lambda x: coalesce(x, '')), ',') AS ids,
       CAST(len(l[batch_no * 50 + 1: batch_no * 50 + 50]) AS INTEGER) AS n_ids
FROM b
"""

KEYWORD_COLLISION_REPORT_SQL = """
WITH c AS (SELECT registry_pos, pairing_id, coalesce(trend_keyword, artist_1 || ' ' || artist_2) AS keyword FROM pairing_registry)
SELECT keyword, count(*) AS n_pairings, arg_max(pairing_id, registry_pos) AS winner_pairing_id,
       list(pairing_id ORDER BY registry_pos) FILTER (WHERE registry_pos <> (SELECT max(registry_pos) FROM c c2 WHERE c2.keyword = c.keyword)) AS losing_pairing_ids
FROM c WHERE keyword IS NOT NULL GROUP BY keyword HAVING count(*) >= 2
"""

SHARED_VIDEO_PAIRINGS_SQL = """
WITH l AS (SELECT pairing_id, label_id, unnest(youtube_video_ids) AS video_id FROM pairing_registry WHERE pairing_id IS NOT NULL)
SELECT video_id, count(DISTINCT pairing_id) AS n_pairings, list_sort(list_distinct(list(pairing_id))) AS pairing_ids,
       count(DISTINCT label_id) AS n_labels
FROM l WHERE video_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT pairing_id) >= 2
"""

LABEL_ROSTER_SUMMARY_SQL = """
WITH ids AS (SELECT label_id FROM studio_labels UNION SELECT label_id FROM pairing_registry),
c AS (SELECT label_id, count(*) AS n_pairings, count(*) FILTER (WHERE genre = 'GL') AS n_gl,
             count(*) FILTER (WHERE genre = 'BL') AS n_bl, count(*) FILTER (WHERE len(youtube_video_ids) > 0) AS n_with_videos
      FROM pairing_registry GROUP BY 1),
v AS (SELECT label_id, count(DISTINCT video_id) AS n_videos FROM (SELECT label_id, unnest(youtube_video_ids) AS video_id FROM pairing_registry) GROUP BY 1)
SELECT ids.label_id, s.label_name, coalesce(c.n_pairings, 0) AS n_pairings, coalesce(c.n_gl, 0) AS n_gl, coalesce(c.n_bl, 0) AS n_bl,
       coalesce(c.n_with_videos, 0) AS n_with_videos, coalesce(v.n_videos, 0) AS n_videos
FROM ids LEFT JOIN studio_labels s ON s.label_id = ids.label_id
LEFT JOIN c ON c.label_id IS NOT DISTINCT FROM ids.label_id LEFT JOIN v ON v.label_id IS NOT DISTINCT FROM ids.label_id
"""


# Models without a fixed output: clusters and forecasts.


def franchise_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairings grouped into components connected through shared videos."""
    from reelpulse.operators import clusters

    return clusters.franchise_clusters(_t(spark, tables_dir, "pairing_registry"))


def next_day_views_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pairing's total views forecast for the day after its last snapshot."""
    from reelpulse.operators import forecast

    daily = engagement.pairing_day_totals(_fact(spark, tables_dir), ["total_views"])
    return forecast.next_day_forecast(daily)


def engagement_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairings clustered by the shape of their view and comment growth."""
    from reelpulse.operators import clusters

    daily = engagement.pairing_day_totals(_fact(spark, tables_dir))
    return clusters.profile_clusters(clusters.growth_profiles(daily))

CALENDAR_DIMENSION_SQL = f"""{_WITH_FACT},
days AS (SELECT snapshot_date, count(DISTINCT pairing_id) AS n FROM fact WHERE snapshot_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS d FROM days)
SELECT cal.d AS calendar_date, CAST(year(cal.d) AS INTEGER) AS year, CAST(quarter(cal.d) AS INTEGER) AS quarter,
       CAST(month(cal.d) AS INTEGER) AS month, CAST(weekofyear(cal.d) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', cal.d) AS DATE) AS week_start, CAST(isodow(cal.d) AS INTEGER) AS iso_day_of_week,
       isodow(cal.d) IN (6, 7) AS is_weekend, coalesce(days.n, 0) AS n_pairings
FROM cal LEFT JOIN days ON days.snapshot_date = cal.d
"""

LABEL_DAILY_GROWTH_SQL = f"""WITH lg AS ({LABEL_GENRE_COMPARISON_SQL})
SELECT snapshot_date, genre, label_id, total_views, total_comments,
       CAST(snapshot_date - lag(snapshot_date) OVER w AS INTEGER) AS days_since_previous,
       total_views - lag(total_views) OVER w AS views_growth,
       total_comments - lag(total_comments) OVER w AS comments_growth
FROM lg WHERE snapshot_date IS NOT NULL
WINDOW w AS (PARTITION BY genre, label_id ORDER BY snapshot_date)
"""

FAILED_RUN_REPORT_SQL = f"""
SELECT request_id, run_id, snapshot_date, pairing_id, status, failure AS reason
FROM ({RESPONSE_CHECKS_SQL}) c WHERE failure IS NOT NULL
"""

INGEST_RUN_SUMMARY_SQL = f"""
WITH c AS ({RESPONSE_CHECKS_SQL})
SELECT run_id, min(snapshot_date) AS snapshot_date, count(*) AS n_responses, count(DISTINCT pairing_id) AS n_pairings,
       NOT bool_or(failure IS NOT NULL) AS loaded,
       CASE WHEN bool_or(failure IS NOT NULL) THEN CAST(0 AS BIGINT)
            ELSE CAST(sum(CASE WHEN pairing_id IN (SELECT pairing_id FROM pairing_registry) THEN coalesce(len(items), 0) ELSE 0 END) AS BIGINT)
       END AS n_rows
FROM c GROUP BY run_id
"""

CATCH_UP_RUNS_SQL = f"""
WITH s AS ({INGEST_RUN_SUMMARY_SQL}),
f AS (SELECT run_id, CAST(make_timestamp(epoch_us(min(fetched_at))) AS DATE) AS fetch_date FROM video_responses GROUP BY run_id)
SELECT s.run_id, s.snapshot_date, f.fetch_date, CAST(f.fetch_date - s.snapshot_date AS INTEGER) AS days_late,
       s.n_responses, s.loaded, s.n_rows
FROM s JOIN f USING (run_id) WHERE s.snapshot_date < f.fetch_date
"""

RESPONSE_PAYLOAD_PROFILE_SQL = f"""
WITH c AS ({RESPONSE_CHECKS_SQL}),
runs AS (SELECT run_id FROM c GROUP BY run_id HAVING NOT bool_or(failure IS NOT NULL)),
x AS (SELECT c.snapshot_date, unnest(c.items) AS x FROM c JOIN runs USING (run_id) WHERE c.items IS NOT NULL)
SELECT snapshot_date, count(*) AS n_items,
       count(*) FILTER (WHERE coalesce(json_type(x, '$.statistics'), 'NULL') = 'NULL') AS n_no_statistics,
       count(*) FILTER (WHERE json_type(x, '$.statistics') = 'OBJECT'
                        AND coalesce(json_type(x, '$.statistics.likeCount'), 'NULL') = 'NULL') AS n_no_likes,
       count(*) FILTER (WHERE json_type(x, '$.statistics') = 'OBJECT'
                        AND coalesce(json_type(x, '$.statistics.commentCount'), 'NULL') = 'NULL') AS n_no_comments,
       count(*) FILTER (WHERE {' OR '.join(f"coalesce({counter_value_sql('x', k)}, 0) > 2147483647" for k in COUNTER_KEYS_SQL)}) AS n_over_int32
FROM x GROUP BY snapshot_date
"""

VANISHED_VIDEO_REPORT_SQL = f"""
WITH c AS ({RESPONSE_CHECKS_SQL}),
runs AS (SELECT run_id, min(snapshot_date) AS snapshot_date FROM c GROUP BY run_id HAVING NOT bool_or(failure IS NOT NULL)),
asked AS (SELECT DISTINCT c.run_id, c.pairing_id FROM c JOIN runs USING (run_id)),
got AS (SELECT c.run_id, c.pairing_id, json_extract_string(unnest(c.items), '$.id') AS video_id
        FROM c JOIN runs USING (run_id) WHERE c.items IS NOT NULL),
listed AS (SELECT DISTINCT pairing_id, unnest(youtube_video_ids) AS video_id FROM pairing_registry)
SELECT a.run_id, a.pairing_id, l.video_id, runs.snapshot_date
FROM asked a JOIN listed l ON l.pairing_id = a.pairing_id JOIN runs ON runs.run_id = a.run_id
WHERE l.video_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM got g WHERE g.run_id = a.run_id AND g.pairing_id = a.pairing_id AND g.video_id = l.video_id)
"""

# Reachability over pairings that share a video; the component's smallest id names it.
FRANCHISE_CLUSTERS_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT pairing_id FROM pairing_registry WHERE pairing_id IS NOT NULL),
links AS (SELECT DISTINCT pairing_id, video_id FROM (
            SELECT pairing_id, unnest(youtube_video_ids) AS video_id FROM pairing_registry WHERE pairing_id IS NOT NULL)
          WHERE video_id IS NOT NULL),
edges AS (SELECT DISTINCT a.pairing_id AS src, b.pairing_id AS dst FROM links a JOIN links b ON a.video_id = b.video_id),
reach(src, dst) AS (
  SELECT pairing_id, pairing_id FROM nodes
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst),
comp AS (SELECT src AS pairing_id, min(dst) AS cluster_id FROM reach GROUP BY src),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM comp GROUP BY cluster_id),
videos AS (SELECT c.cluster_id, count(DISTINCT l.video_id) AS n_videos FROM comp c JOIN links l USING (pairing_id) GROUP BY c.cluster_id)
SELECT c.pairing_id, c.cluster_id, s.cluster_size, coalesce(v.n_videos, 0) AS n_videos
FROM comp c JOIN sizes s USING (cluster_id) LEFT JOIN videos v USING (cluster_id)
"""

SEARCH_KEYWORD_HEALTH_SQL = f"""
WITH last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, keyword ORDER BY point_ts DESC) AS rn
                             FROM interest_points) WHERE rn = 1),
k AS (SELECT keyword, count(*) AS n_fetched,
             count(*) FILTER (WHERE score IS NOT NULL AND NOT (CAST(score AS VARCHAR) ILIKE '%nan%')) AS n_usable,
             max(snapshot_date) FILTER (WHERE score IS NOT NULL AND NOT (CAST(score AS VARCHAR) ILIKE '%nan%')) AS last_usable_date
      FROM last GROUP BY keyword),
owners AS ({KEYWORD_OWNERS_SQL}),
runs AS (SELECT count(DISTINCT run_id) AS n FROM interest_points)
SELECT o.keyword, o.pairing_id, runs.n AS n_runs, coalesce(k.n_usable, 0) AS n_usable,
       coalesce(k.n_fetched, 0) - coalesce(k.n_usable, 0) AS n_unusable, runs.n - coalesce(k.n_fetched, 0) AS n_missing,
       k.last_usable_date
FROM owners o CROSS JOIN runs LEFT JOIN k ON k.keyword = o.keyword
"""

VIDEO_GROWTH_LEADERS_SQL = f"""WITH vd AS ({VIDEO_DAILY_ENGAGEMENT_SQL}),
g AS (SELECT snapshot_date, video_id, view_count,
             view_count - lag(view_count) OVER w AS view_growth,
             CAST(snapshot_date - lag(snapshot_date) OVER w AS INTEGER) AS days_since_previous
      FROM vd WHERE snapshot_date IS NOT NULL AND view_count IS NOT NULL
      WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date))
SELECT snapshot_date, rank, video_id, view_growth, days_since_previous, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY view_growth DESC, video_id) AS INTEGER) AS rank
  FROM g WHERE view_growth IS NOT NULL) WHERE rank <= 10
"""

GROWTH_STREAKS_SQL = f"""{_WITH_FACT}, {_DAY_TOTALS},
d AS (SELECT a.pairing_id, a.snapshot_date, a.views - b.views AS delta FROM day_totals a JOIN day_totals b
      ON a.pairing_id = b.pairing_id AND b.snapshot_date = a.snapshot_date - 1
      WHERE a.views IS NOT NULL AND b.views IS NOT NULL),
g AS (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY pairing_id ORDER BY snapshot_date) AS INTEGER) AS island
      FROM d WHERE delta > 0)
SELECT pairing_id, min(snapshot_date) AS streak_start, max(snapshot_date) AS streak_end,
       CAST(count(*) AS INTEGER) AS streak_days, CAST(sum(delta) AS BIGINT) AS views_gained
FROM g GROUP BY pairing_id, island HAVING count(*) >= 3
"""
