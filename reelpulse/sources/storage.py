"""Writing stored tables: fixed schemas, date partitions, published views, upserts by date.

A published view is SQL text, which Spark resolves on every use, so later
appends to its tables show at once. Upserts rewrite only the dates a load touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.operators.snapshots import latest_row

PARTITION_COLUMN = "snapshot_date"


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` under ``schema``: exactly its columns, in order and type.

    A missing or extra column is an error rather than a silent null-fill or
    drop, so a changed upstream shape cannot slip into an append-only table.
    """
    want, have = schema.fieldNames(), df.columns
    if sorted(want) != sorted(have):
        raise ValueError(f"columns {have} do not match the table schema {want}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clustered_for_write(df: DataFrame, partition_by: Sequence[str] = (PARTITION_COLUMN,)) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    A ``REBALANCE`` by the partition columns lets adaptive execution pack
    small dates into one task and split a large date across several, so
    each date is written as a few files instead of one file per task, and a
    heavy day never lands in a single task.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """(Re)define a catalog view by SQL text."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")


def ensure_path_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = (PARTITION_COLUMN,)) -> None:
    """Make ``path`` a readable (possibly empty) Parquet table; existing files are kept."""
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_path_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def touched_partitions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored rows in the date partitions that ``updates`` touches.

    Dated partitions come through a plain equality semi-join, which Spark
    prunes dynamically at the scan (a null-safe join would read every
    partition); the null-date partition is pruned statically and read only
    when the updates hold null dates.
    """
    col = PARTITION_COLUMN
    touched = updates.where(F.col(col).isNotNull()).select(col).distinct()
    dated = stored.join(touched, stored[col] == touched[col], "left_semi")
    has_null = updates.where(F.col(col).isNull()).select(F.count(F.lit(1))).scalar() > 0
    undated = stored.where(F.col(col).isNull() & has_null)
    return dated.unionByName(undated)


def upsert_latest_path(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    order: Sequence[str],
) -> None:
    """Merge ``updates`` into the date-partitioned Parquet table at ``path``, latest row per key.

    Only partitions that ``updates`` touches are read and rewritten: their
    stored rows and the updates are reduced to one row per key with
    ``latest_row`` (an idempotent reduction, so merging the same load twice,
    or an older load, changes nothing). The merged rows are checkpointed
    first, cutting the lineage to the files about to be replaced, and then
    written with dynamic partition overwrite.
    """
    updates = conform(updates, schema)
    existing = touched_partitions(read_path_table(spark, path, schema), updates)
    merged = latest_row(existing.unionByName(updates), keys, order).select(*schema.fieldNames())
    merged = clustered_for_write(merged.checkpoint(eager=True))
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
