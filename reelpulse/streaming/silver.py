"""Silver maintained from engagement bronze read as a stream.

Each batch reduces its rows to the winning row per (snapshot_date, video_id,
pairing_id) and merges them into a stored, date-partitioned silver table,
rewriting only the dates the batch touches. The merge keeps the winner of
old and new rows, so late or repeated loads settle to the batch result and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas
from reelpulse.operators.engagement import SILVER_KEYS, SILVER_ORDER, silver_engagement
from reelpulse.sources import storage
from reelpulse.streaming.runner import file_stream, run_available

_ORDER = ["ingested_at_ict"] + [c for c in SILVER_ORDER if c != "ingested_at"]


def maintain_silver_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Fold all bronze rows landed so far into the stored silver table under ``root``."""
    table = f"{root}/silver"
    storage.ensure_path_table(spark, table, schemas.SILVER_ENGAGEMENT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        storage.upsert_latest_path(spark, table, silver_engagement(batch), schemas.SILVER_ENGAGEMENT, SILVER_KEYS, _ORDER)

    stream = file_stream(spark, source_dir, schemas.ENGAGEMENT_BRONZE, file_glob, max_files_per_trigger)
    return run_available(stream, f"{root}/_checkpoint", handle, processing_time)


def stored_silver(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_path_table(spark, f"{root}/silver", schemas.SILVER_ENGAGEMENT)
