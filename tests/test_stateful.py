"""Streams survive stops, restarts and replays; stored tables obey their merge laws."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelpulse import schemas
from reelpulse.operators import engagement
from reelpulse.plans import maintenance, models
from reelpulse.sources import storage
from reelpulse.sources.tables import read_table
from reelpulse.streaming import ingest, silver, volume
from reelpulse.streaming.runner import batch_folder


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _land(df, folder, n_files, key):
    """Write ``df`` into ``folder`` as ``n_files`` files, split by ``key``."""
    df.repartition(n_files, key).write.mode("append").parquet(folder)


def _drop_last_commit(root):
    commits = os.path.join(root, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def test_search_stream_late_last_point_decides(spark, sf001):
    source = tempfile.mkdtemp(prefix="landed-")
    root = tempfile.mkdtemp(prefix="stream-")
    points = read_table(spark, sf001, "interest_points")
    last_ts = points.groupBy("run_id", "keyword").agg(F.max("point_ts").alias("point_ts"))
    latest = points.join(last_ts, ["run_id", "keyword", "point_ts"], "left_semi")
    _land(points.join(last_ts, ["run_id", "keyword", "point_ts"], "left_anti"), source, 3, "keyword")
    ingest.ingest_search_stream(spark, source, root, max_files_per_trigger=1)
    _land(latest, source, 2, "run_id")
    _drop_last_commit(root)
    ingest.ingest_search_stream(spark, source, root)
    pairings = read_table(spark, sf001, "pairing_registry")
    _same(ingest.released_search_interest(spark, root, pairings), models.ingest_search_interest(spark, sf001))


def test_silver_stream_settles_to_batch_silver(spark, odd):
    source = tempfile.mkdtemp(prefix="landed-")
    root = tempfile.mkdtemp(prefix="stream-")
    bronze = read_table(spark, odd, "engagement_bronze")
    early, late = bronze.randomSplit([0.6, 0.4], seed=7)
    _land(late, source, 3, "video_id")
    silver.maintain_silver_stream(spark, source, root, max_files_per_trigger=1)
    _land(early, source, 3, "pairing_id")
    _land(bronze.limit(500), source, 1, "video_id")  # repeated loads change nothing
    silver.maintain_silver_stream(spark, source, root, max_files_per_trigger=2)
    _same(silver.stored_silver(spark, root), models.silver_engagement(spark, odd))


def test_hourly_volume_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(volume, "TASK_ROWS", 10)
    rows = spark.range(95).selectExpr(
        "timestamp_seconds(id * 60) AS ingested_at", "IF(id % 5 = 0, NULL, string(id % 3)) AS pairing_id", "IF(id = 1, NULL, string(id % 40)) AS video_id"
    )
    partials = volume.hourly_partials(rows)
    assert partials.rdd.getNumPartitions() == 10
    found = volume.hourly_volume(partials.union(partials)).orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in found] == [(120, 3, 40), (70, 3, 35)]


def test_hourly_volume_counts_every_row(spark, odd):
    source = tempfile.mkdtemp(prefix="landed-")
    root = tempfile.mkdtemp(prefix="stream-")
    bronze = read_table(spark, odd, "engagement_bronze")
    _land(bronze, source, 4, "pairing_id")
    volume.monitor_hourly_volume(spark, source, root, max_files_per_trigger=1)
    got = volume.hourly_report(spark, root)
    rows = bronze.where(F.col("ingested_at").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingested_at") / 3600) * 3600)
    expected = rows.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("pairing_id").alias("n_pairings"),
        F.count_distinct("video_id").alias("n_videos"),
    )
    _same(got, expected)


def test_replayed_batch_rewrites_its_own_folder(spark, tmp_path):
    root = str(tmp_path)
    assert batch_folder(root, "staged", 3).endswith("staged/batch_000000003")


def test_silver_view_text_equals_silver_operator(spark, odd):
    bronze = read_table(spark, odd, "engagement_bronze")
    bronze.createOrReplaceTempView("bronze_for_view_test")
    _same(spark.sql(maintenance.silver_view_sql("bronze_for_view_test")), engagement.silver_engagement(bronze))


def test_upsert_is_idempotent_and_ignores_older_loads(spark, odd):
    path = tempfile.mkdtemp(prefix="silver-") + "/t"
    storage.ensure_path_table(spark, path, schemas.SILVER_ENGAGEMENT)
    bronze = read_table(spark, odd, "engagement_bronze")
    order = ["ingested_at_ict", "view_count", "like_count", "comment_count", "label_id", "genre"]
    keys = ["snapshot_date", "video_id", "pairing_id"]
    load = engagement.silver_engagement(bronze)
    storage.upsert_latest_path(spark, path, load, schemas.SILVER_ENGAGEMENT, keys, order)
    first = storage.read_path_table(spark, path, schemas.SILVER_ENGAGEMENT).checkpoint()
    older = load.withColumn("ingested_at_ict", F.col("ingested_at_ict") - F.expr("INTERVAL 1 DAY"))
    storage.upsert_latest_path(spark, path, load, schemas.SILVER_ENGAGEMENT, keys, order)
    storage.upsert_latest_path(spark, path, older, schemas.SILVER_ENGAGEMENT, keys, order)
    _same(storage.read_path_table(spark, path, schemas.SILVER_ENGAGEMENT), first)
    _same(first, load)


def test_append_rejects_a_changed_shape(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        storage.conform(df, schemas.ENGAGEMENT_BRONZE)


def test_continuous_trigger_drains_and_stops(spark, sf001):
    source = tempfile.mkdtemp(prefix="landed-")
    root = tempfile.mkdtemp(prefix="stream-")
    pairings = read_table(spark, sf001, "pairing_registry")
    _land(read_table(spark, sf001, "video_responses"), source, 3, "run_id")
    query = ingest.ingest_engagement_stream(spark, source, pairings, root, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    _same(ingest.released_engagement(spark, root), models.ingest_video_engagement(spark, sf001))
