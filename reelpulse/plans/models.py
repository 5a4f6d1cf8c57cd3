"""Ingestion and the bronze -> silver -> gold models, read from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import engagement, interest, quality, registry, responses
from reelpulse.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def ingest_video_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement bronze rows from every landed statistics run that has no failing response."""
    return responses.ingest_engagement(_t(spark, tables_dir, "video_responses"), _t(spark, tables_dir, "pairing_registry"))


def ingest_search_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search bronze rows: last usable point of each landed series, attributed to the keyword's owner."""
    return interest.ingest_search_interest(_t(spark, tables_dir, "interest_points"), _t(spark, tables_dir, "pairing_registry"))


def silver_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest engagement load per day, video and pairing, load time in Bangkok wall clock."""
    return engagement.silver_engagement(_t(spark, tables_dir, "engagement_bronze"))


def content_engagement_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: daily totals per pairing with view and comment growth since its previous snapshot."""
    return engagement.content_engagement_from_bronze(_t(spark, tables_dir, "engagement_bronze"))


def recent_search_interest(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most recently ingested search bronze rows, repeats included, ranked 1..n.

    A sort-and-limit is planned as a top-k (each task keeps ``n`` rows), and
    the rank is numbered over those rows only.
    """
    from pyspark.sql import Window

    search = _t(spark, tables_dir, "search_bronze")
    order = [F.col("ingested_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_first()
        for c in ("snapshot_date", "pairing_id", "label_id", "genre", "keyword", "country", "interest_score")
    ]
    top = search.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *search.columns)


def source_not_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five not-null checks over bronze, silver and gold (silver and gold counts derived from bronze).

    Every scan here is filtered or reduced to a count at once, so bronze is
    read as planned.
    """
    bronze = read_table(spark, tables_dir, "engagement_bronze")
    return quality.not_null_audit_from_bronze(bronze, _t(spark, tables_dir, "search_bronze"))


def registry_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated registry rows, unchanged, with their label name."""
    return registry.registry_with_labels(_t(spark, tables_dir, "pairing_registry"), _t(spark, tables_dir, "studio_labels"))


def search_interest_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest search load per day, pairing, keyword and country."""
    return interest.search_interest_dedup(_t(spark, tables_dir, "search_bronze"))


def resolve_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per search keyword with the pairing that owns it (latest in registry order)."""
    return registry.keyword_owners(_t(spark, tables_dir, "pairing_registry"))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver counters summed per day, pairing, label and genre, before growth is added."""
    return engagement.daily_totals(engagement.silver_engagement(_t(spark, tables_dir, "engagement_bronze")))


def interest_frame_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword points of every landed wide frame, for requested keywords that came back."""
    return interest.unpivot_interest_frames(read_table(spark, tables_dir, "interest_frames"))


def latest_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable last point of every landed series, before keyword attribution."""
    return interest.latest_interest(_t(spark, tables_dir, "interest_points"))


def parse_video_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned item of every response, counters parsed, with its response's failure reason.

    Counters that do not parse are null here (their run fails as a whole);
    absent counters are 0, as in bronze.
    """
    parsed = responses.parse_responses(_t(spark, tables_dir, "video_responses"))
    return responses.parsed_items(parsed)

# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what each job above returns; tests compare the jobs with it.

SILVER_ENGAGEMENT_SQL = """
SELECT snapshot_date, pairing_id, label_id, genre, video_id, view_count, like_count, comment_count,
       make_timestamp(epoch_us(ingested_at) + 25200000000) AS ingested_at_ict
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY snapshot_date, video_id, pairing_id
      ORDER BY ingested_at DESC NULLS LAST, view_count DESC NULLS LAST, like_count DESC NULLS LAST,
               comment_count DESC NULLS LAST, label_id DESC NULLS LAST, genre DESC NULLS LAST) AS rn
  FROM engagement_bronze) ranked
WHERE rn = 1
"""

CONTENT_ENGAGEMENT_FACT_SQL = f"""
WITH silver AS ({SILVER_ENGAGEMENT_SQL}),
daily AS (
  SELECT snapshot_date, pairing_id, label_id, genre,
         CAST(sum(view_count) AS BIGINT) AS total_views,
         CAST(sum(like_count) AS BIGINT) AS total_likes,
         CAST(sum(comment_count) AS BIGINT) AS total_comments
  FROM silver GROUP BY ALL)
SELECT *,
  total_views - lag(total_views) OVER w AS views_delta_1d,
  total_comments - lag(total_comments) OVER w AS comments_delta_1d
FROM daily
WINDOW w AS (PARTITION BY pairing_id ORDER BY snapshot_date ASC NULLS FIRST, label_id ASC NULLS FIRST, genre ASC NULLS FIRST)
"""

RECENT_SEARCH_INTEREST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC NULLS LAST, snapshot_date NULLS FIRST, pairing_id NULLS FIRST,
         label_id NULLS FIRST, genre NULLS FIRST, keyword NULLS FIRST, country NULLS FIRST, interest_score NULLS FIRST) AS INTEGER) AS rank,
       *
FROM search_bronze
ORDER BY rank
LIMIT 20
"""

SOURCE_NOT_NULL_AUDIT_SQL = f"""
WITH silver AS ({SILVER_ENGAGEMENT_SQL}),
gold AS ({CONTENT_ENGAGEMENT_FACT_SQL}),
counts AS (
  SELECT 'engagement_bronze' AS table_name, 'snapshot_date' AS column_name, count(*) FILTER (WHERE snapshot_date IS NULL) AS failures FROM engagement_bronze
  UNION ALL SELECT 'engagement_bronze', 'video_id', count(*) FILTER (WHERE video_id IS NULL) FROM engagement_bronze
  UNION ALL SELECT 'search_bronze', 'snapshot_date', count(*) FILTER (WHERE snapshot_date IS NULL) FROM search_bronze
  UNION ALL SELECT 'silver_engagement', 'video_id', count(*) FILTER (WHERE video_id IS NULL) FROM silver
  UNION ALL SELECT 'content_engagement_fact', 'pairing_id', count(*) FILTER (WHERE pairing_id IS NULL) FROM gold)
SELECT table_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""

REGISTRY_LOAD_SQL = """
SELECT r.*, l.label_name
FROM pairing_registry r LEFT JOIN studio_labels l ON r.label_id = l.label_id
"""

SEARCH_INTEREST_DEDUP_SQL = """
SELECT snapshot_date, pairing_id, label_id, genre, keyword, country, interest_score, ingested_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY snapshot_date, pairing_id, keyword, country
      ORDER BY ingested_at DESC NULLS LAST, interest_score DESC NULLS LAST, label_id DESC NULLS LAST, genre DESC NULLS LAST) AS rn
  FROM search_bronze) ranked
WHERE rn = 1
"""

# A keyword's owner is the claiming pairing with the greatest registry_pos.
KEYWORD_OWNERS_SQL = """
SELECT keyword, pairing_id, label_id, genre
FROM (SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY registry_pos DESC) AS rn
      FROM (SELECT registry_pos, pairing_id, label_id, genre,
                   coalesce(trend_keyword, artist_1 || ' ' || artist_2) AS keyword
            FROM pairing_registry) claims
      WHERE keyword IS NOT NULL) ranked
WHERE rn = 1
"""

INGEST_SEARCH_INTEREST_SQL = f"""
WITH last_point AS (
  SELECT run_id, keyword, score, snapshot_date,
         max(fetched_at) OVER (PARTITION BY run_id, keyword) AS fetched_at,
         row_number() OVER (PARTITION BY run_id, keyword ORDER BY point_ts DESC) AS rn
  FROM interest_points),
owners AS ({KEYWORD_OWNERS_SQL})
SELECT p.snapshot_date, o.pairing_id, o.label_id, o.genre, p.keyword, 'TH' AS country,
       CASE WHEN NOT (CAST(p.score AS VARCHAR) ILIKE '%nan%') THEN CAST(trunc(p.score) AS BIGINT) END AS interest_score, p.fetched_at AS ingested_at
FROM last_point p JOIN owners o ON p.keyword = o.keyword
WHERE p.rn = 1 AND p.score IS NOT NULL AND NOT (CAST(p.score AS VARCHAR) ILIKE '%nan%')
"""

DAILY_TOTALS_SQL = f"""
WITH silver AS ({SILVER_ENGAGEMENT_SQL})
SELECT snapshot_date, pairing_id, label_id, genre,
       CAST(sum(view_count) AS BIGINT) AS total_views,
       CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum(comment_count) AS BIGINT) AS total_comments
FROM silver GROUP BY ALL
"""

RESOLVE_KEYWORDS_SQL = KEYWORD_OWNERS_SQL

LATEST_INTEREST_SQL = """
SELECT run_id, snapshot_date, fetched_at, keyword,
       CASE WHEN NOT (CAST(score AS VARCHAR) ILIKE '%nan%') THEN CAST(trunc(score) AS BIGINT) END AS interest_score
FROM (SELECT run_id, keyword, score, snapshot_date,
             max(fetched_at) OVER (PARTITION BY run_id, keyword) AS fetched_at,
             row_number() OVER (PARTITION BY run_id, keyword ORDER BY point_ts DESC) AS rn
      FROM interest_points) p
WHERE rn = 1 AND score IS NOT NULL AND NOT (CAST(score AS VARCHAR) ILIKE '%nan%')
"""


def _counter_text_sql(item: str, key: str) -> str:
    path = f"'$.statistics.{key}'"
    return (
        f"trim(CASE WHEN json_type({item}, {path}) = 'VARCHAR' THEN json_extract_string({item}, {path}) "
        f"ELSE CAST(json_extract({item}, {path}) AS VARCHAR) END, ' ')"
    )


def _counter_ok_sql(item: str, key: str) -> str:
    text = _counter_text_sql(item, key)
    kind = f"json_type({item}, '$.statistics.{key}')"
    return (
        f"({kind} IS NULL OR {kind} = 'NULL' OR "
        f"(regexp_full_match({text}, '[+-]?[0-9]+') AND TRY_CAST({text} AS BIGINT) IS NOT NULL))"
    )


def counter_value_sql(item: str, key: str) -> str:
    text = _counter_text_sql(item, key)
    return f"CASE WHEN {_counter_ok_sql(item, key)} THEN coalesce(TRY_CAST({text} AS BIGINT), 0) END"


COUNTER_KEYS_SQL = ("viewCount", "likeCount", "commentCount")

# Every response with its items (as JSON values) and its first failing reason.
RESPONSE_CHECKS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM video_responses),
i AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY'
                     THEN CAST(json_extract(j, '$.items') AS JSON[]) END AS items FROM r)
SELECT *,
  CASE
    WHEN status IS NULL OR status <> 200 THEN 'status'
    WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty_body'
    WHEN j IS NULL OR json_type(j) <> 'OBJECT'
         OR coalesce(json_type(j, '$.items'), 'NULL') NOT IN ('ARRAY', 'NULL')
         OR coalesce(list_bool_or(list_transform(coalesce(items, CAST([] AS JSON[])), lambda x:
              json_type(x) NOT IN ('OBJECT', 'NULL')
              OR coalesce(json_type(x, '$.statistics'), 'NULL') NOT IN ('OBJECT', 'NULL'))), false) THEN 'malformed_json'
    WHEN coalesce(list_bool_or(list_transform(coalesce(items, CAST([] AS JSON[])), lambda x:
              coalesce(json_type(x, '$.id'), 'MISSING') <> 'VARCHAR')), false) THEN 'missing_id'
    WHEN coalesce(list_bool_or(list_transform(coalesce(items, CAST([] AS JSON[])), lambda x:
              NOT ({' AND '.join(_counter_ok_sql('x', k) for k in COUNTER_KEYS_SQL)}))), false) THEN 'bad_counter'
  END AS failure
FROM i
"""


PARSE_VIDEO_STATS_SQL = f"""
WITH c AS ({RESPONSE_CHECKS_SQL}),
x AS (SELECT request_id, run_id, snapshot_date, pairing_id, failure, unnest(items) AS x FROM c WHERE items IS NOT NULL)
SELECT request_id, run_id, snapshot_date, pairing_id, json_extract_string(x, '$.id') AS video_id,
       {counter_value_sql('x', 'viewCount')} AS view_count,
       {counter_value_sql('x', 'likeCount')} AS like_count,
       {counter_value_sql('x', 'commentCount')} AS comment_count,
       failure AS response_failure
FROM x
"""

INGEST_VIDEO_ENGAGEMENT_SQL = f"""
WITH c AS ({RESPONSE_CHECKS_SQL}),
runs AS (SELECT run_id, bool_or(failure IS NOT NULL) AS failed FROM c GROUP BY run_id),
x AS (SELECT c.snapshot_date, c.pairing_id, c.fetched_at, unnest(c.items) AS x
      FROM c JOIN runs USING (run_id) WHERE NOT runs.failed AND c.items IS NOT NULL)
SELECT x.snapshot_date, x.pairing_id, p.label_id, p.genre, json_extract_string(x.x, '$.id') AS video_id,
       {counter_value_sql('x.x', 'viewCount')} AS view_count,
       {counter_value_sql('x.x', 'likeCount')} AS like_count,
       {counter_value_sql('x.x', 'commentCount')} AS comment_count,
       x.fetched_at AS ingested_at
FROM x JOIN pairing_registry p ON p.pairing_id = x.pairing_id
"""
