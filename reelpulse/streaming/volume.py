"""Hourly load volume from engagement bronze read as a stream.

Windows are whole UTC hours (``window`` is aligned to the epoch, whatever the
session time zone). Distinct counts are not mergeable as numbers, so each
batch writes its distinct (hour, pairing, video) combinations with row
counts; the report sums and counts distinct over all batches. Nothing is
dropped for lateness, so no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse import schemas
from reelpulse.streaming.runner import ensure_output, file_stream, read_batches, run_available, write_batch

PARTIAL = schemas._struct(
    ("window_start", schemas.TimestampType()),
    ("pairing_id", schemas.StringType()),
    ("video_id", schemas.StringType()),
    ("n_rows", schemas.LongType()),
)


#: Rows that one task counts, about: more data takes more tasks, not more memory in each.
TASK_ROWS = 250_000


def _dealt(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` together, in as many partitions as ``n_rows`` need."""
    return rows.repartition(n_rows // TASK_ROWS + 1, *keys)


def hourly_partials(bronze: DataFrame) -> DataFrame:
    """Rows per (hour, pairing, video): the mergeable partial of the hourly report."""
    keys = ["window_start", "pairing_id", "video_id"]
    hour = F.window("ingested_at", "1 hour").start.alias("window_start")
    rows = bronze.where(F.col("ingested_at").isNotNull()).select(hour, "pairing_id", "video_id")
    return _dealt(rows, bronze.count(), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def hourly_volume(partials: DataFrame) -> DataFrame:
    """Rows, pairings and videos per hour; each hour's ids are counted by many tasks."""
    ids = F.array(
        F.struct(F.lit(False).alias("is_video"), F.col("pairing_id").alias("id"), "n_rows"),
        F.struct(F.lit(True).alias("is_video"), F.col("video_id").alias("id"), F.lit(0).cast("bigint").alias("n_rows")),
    )
    keys = ["window_start", "is_video", "id"]
    distinct = _dealt(partials.select("window_start", F.inline(ids)), 2 * partials.count(), *keys).groupBy(*keys).agg(F.sum("n_rows").alias("n_rows"))
    return distinct.groupBy("window_start").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(~F.col("is_video") & F.col("id").isNotNull()).alias("n_pairings"),
        F.count_if(F.col("is_video") & F.col("id").isNotNull()).alias("n_videos"),
    )


def monitor_hourly_volume(
    spark: SparkSession,
    source_dir: str,
    root: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    ensure_output(spark, root, "partials", PARTIAL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(hourly_partials(batch).select(*PARTIAL.fieldNames()), root, "partials", batch_id)

    stream = file_stream(spark, source_dir, schemas.ENGAGEMENT_BRONZE, file_glob, max_files_per_trigger)
    return run_available(stream, f"{root}/_checkpoint", handle, processing_time)


def hourly_report(spark: SparkSession, root: str) -> DataFrame:
    return hourly_volume(read_batches(spark, root, "partials", PARTIAL))
