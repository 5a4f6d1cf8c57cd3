"""Scans of the stored tables under their fixed schemas.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files). Reading with the declared schema
avoids inference, keeps column order stable and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """Read one or more Parquet paths under ``schema``, columns in schema order."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a stored table of ``tables_dir`` by name."""
    return read_parquet(spark, table_path(tables_dir, name), schemas.TABLES[name])
