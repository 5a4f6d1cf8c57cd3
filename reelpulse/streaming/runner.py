"""Shared plumbing: file sources, per-batch folders, available-now runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in ``source_dir`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_folder(root: str, kind: str, batch_id: int) -> str:
    return f"{root}/{kind}/batch_{batch_id:09d}"


def write_batch(df: DataFrame, root: str, kind: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replay of the batch overwrites the same folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, kind, batch_id))


def ensure_output(spark: SparkSession, root: str, kind: str, schema: StructType) -> None:
    """An empty starting folder, so the output can be read before any batch has run."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{kind}/batch_init")


def read_batches(spark: SparkSession, root: str, kind: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/{kind}/batch_*").select(*schema.fieldNames())


def run_available(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    processing_time: str | None = None,
):
    """Run the stream from ``checkpoint``.

    By default everything available now is processed and the call returns
    when done (scheduled incremental runs). With ``processing_time`` (for
    example ``"5 minutes"``) the stream keeps running and the started query
    is returned for the caller to manage.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
