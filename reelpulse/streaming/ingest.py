"""Continuous ingestion of landed statistics responses and interest points.

Engagement: a run fails if any of its responses fails, and a bad response
may arrive after the run's good ones. Each batch therefore stages the rows
of every registered response together with the run id, and quarantines its
failing responses; the bronze rows released are the staged rows of runs
with no quarantined response. A late failure withdraws its run.

Search: the last point of a series decides its score, and a later-arriving
point may be the last. Each batch keeps only its own last point per series;
the released rows take the last point over all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse import schemas
from reelpulse.operators import interest, responses
from reelpulse.streaming.runner import ensure_output, file_stream, read_batches, run_available, write_batch

STAGED = schemas._struct(*[(f.name, f.dataType) for f in schemas.ENGAGEMENT_BRONZE.fields], ("run_id", schemas.LongType()))
QUARANTINED = schemas._struct(
    ("request_id", schemas.LongType()),
    ("run_id", schemas.LongType()),
    ("snapshot_date", schemas.DateType()),
    ("pairing_id", schemas.StringType()),
    ("status", schemas.IntegerType()),
    ("reason", schemas.StringType()),
)


def ingest_engagement_stream(
    spark: SparkSession,
    source_dir: str,
    pairings: DataFrame,
    root: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Process all responses landed so far, resuming from ``root``'s checkpoint."""
    ensure_output(spark, root, "staged", STAGED)
    ensure_output(spark, root, "quarantine", QUARANTINED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = responses.parse_responses(batch).persist()
        try:
            staged = responses.attribute_items(responses.response_items(parsed), pairings)
            write_batch(staged.select(*STAGED.fieldNames()), root, "staged", batch_id)
            write_batch(responses.failed_responses(parsed), root, "quarantine", batch_id)
        finally:
            parsed.unpersist()

    stream = file_stream(spark, source_dir, schemas.VIDEO_RESPONSES, file_glob, max_files_per_trigger)
    return run_available(stream, f"{root}/_checkpoint", handle, processing_time)


def released_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows released so far: staged rows of runs without a quarantined response."""
    staged = read_batches(spark, root, "staged", STAGED)
    failed = read_batches(spark, root, "quarantine", QUARANTINED).select("run_id").distinct()
    return staged.join(failed, "run_id", "left_anti").select(*schemas.ENGAGEMENT_BRONZE.fieldNames())


def quarantined_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, "quarantine", QUARANTINED)


def ingest_search_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Process all interest points landed so far, resuming from ``root``'s checkpoint."""
    ensure_output(spark, root, "series", schemas.INTEREST_POINTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(interest.last_points(batch).select(*schemas.INTEREST_POINTS.fieldNames()), root, "series", batch_id)

    stream = file_stream(spark, source_dir, schemas.INTEREST_POINTS, file_glob, max_files_per_trigger)
    return run_available(stream, f"{root}/_checkpoint", handle, processing_time)


def released_search_interest(spark: SparkSession, root: str, pairings: DataFrame) -> DataFrame:
    """Search bronze rows: the last point over all batches of each series, attributed to its keyword's owner."""
    candidates = read_batches(spark, root, "series", schemas.INTEREST_POINTS)
    return interest.ingest_search_interest(candidates, pairings)


