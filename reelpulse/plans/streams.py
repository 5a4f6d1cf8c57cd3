"""Streaming jobs over a tables folder: each processes all landed files and returns its result.

Each stream keeps its checkpoint and output in a folder under the shared
checkpoint root named after the source folder, so a later call resumes
where the previous one stopped and processes only files that landed since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from reelpulse.plans.models import INGEST_SEARCH_INTEREST_SQL, INGEST_VIDEO_ENGAGEMENT_SQL, SILVER_ENGAGEMENT_SQL
from reelpulse.session import workspace
from reelpulse.sources.tables import read_table
from reelpulse.streaming import ingest, silver, volume

# Version of the folders' layout; a change of layout starts new folders.
STATE_VERSION = "v2"


def stream_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The stable folder of one stream over one source folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return workspace(spark, job, key=f"{STATE_VERSION}-{digest}")


def table_files(tables_dir: str, name: str) -> str:
    """A pattern for one table that a stream reads in full, be it a single file or a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def engagement_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement bronze rows released by the statistics-response stream."""
    root = stream_root(spark, "engagement_stream_ingest", tables_dir)
    pairings = read_table(spark, tables_dir, "pairing_registry")
    ingest.ingest_engagement_stream(spark, table_files(tables_dir, "video_responses"), pairings, root)
    return ingest.released_engagement(spark, root)


def search_interest_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search bronze rows released by the interest-point stream."""
    root = stream_root(spark, "search_interest_stream_ingest", tables_dir)
    ingest.ingest_search_stream(spark, table_files(tables_dir, "interest_points"), root)
    return ingest.released_search_interest(spark, root, read_table(spark, tables_dir, "pairing_registry"))


def silver_engagement_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver maintained from the engagement bronze stream."""
    root = stream_root(spark, "silver_engagement_stream", tables_dir)
    silver.maintain_silver_stream(spark, table_files(tables_dir, "engagement_bronze"), root)
    return silver.stored_silver(spark, root)


def hourly_ingest_volume_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, pairings and videos ingested per UTC hour, from the engagement bronze stream."""
    root = stream_root(spark, "hourly_ingest_volume_stream", tables_dir)
    volume.monitor_hourly_volume(spark, table_files(tables_dir, "engagement_bronze"), root)
    return volume.hourly_report(spark, root)


# Reference SQL: once all input is processed, each stream equals its batch job.
ENGAGEMENT_STREAM_INGEST_SQL = INGEST_VIDEO_ENGAGEMENT_SQL
SEARCH_INTEREST_STREAM_INGEST_SQL = INGEST_SEARCH_INTEREST_SQL
SILVER_ENGAGEMENT_STREAM_SQL = SILVER_ENGAGEMENT_SQL
HOURLY_INGEST_VOLUME_STREAM_SQL = """
SELECT to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS window_start, count(*) AS n_rows,
       count(DISTINCT pairing_id) AS n_pairings, count(DISTINCT video_id) AS n_videos
FROM engagement_bronze WHERE ingested_at IS NOT NULL GROUP BY 1
"""
