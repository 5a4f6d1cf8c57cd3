"""Physical plans: built-in operators only, filters reach the scan, columns are pruned."""

import inspect

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import engagement, interest, quality
from reelpulse.plans import models, reports
from reelpulse.sources.tables import read_parquet, table_path
from reelpulse import schemas

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    (name, fn)
    for module in (models, reports)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    and name not in ("franchise_clusters", "engagement_profile_clusters")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_jobs_use_only_jvm_operators_and_no_pair_explosion(spark, sf001, name, job):
    plan = _plan(job(spark, sf001))
    assert not [p for p in FORBIDDEN if p in plan]


def _bronze(spark, sf001):
    return read_parquet(spark, table_path(sf001, "engagement_bronze"), schemas.ENGAGEMENT_BRONZE)


def test_pairing_filter_on_gold_reaches_the_scan(spark, sf001):
    gold = engagement.content_engagement_from_bronze(_bronze(spark, sf001)).where(F.col("pairing_id") == "x")
    plan = _plan(gold)
    assert "PushedFilters: [IsNotNull(pairing_id), EqualTo(pairing_id,x)]" in plan


def test_date_filter_on_silver_reaches_the_scan(spark, sf001):
    silver = engagement.silver_engagement(_bronze(spark, sf001)).where(F.col("snapshot_date") == "2025-12-31")
    assert "EqualTo(snapshot_date,2025-12-31)" in _plan(silver)


def test_late_arrival_report_reads_only_three_columns(spark, sf001):
    plan = _plan(reports.late_arrival_report(spark, sf001))
    assert "ReadSchema: struct<snapshot_date:date,pairing_id:string,ingested_at:timestamp>" in plan


def test_partitioning_by_pairing_gives_one_exchange_and_the_same_gold(spark, odd):
    bronze = read_parquet(spark, table_path(odd, "engagement_bronze"), schemas.ENGAGEMENT_BRONZE)
    one = engagement.content_engagement_from_bronze(bronze, by_pairing=True)
    three = engagement.content_engagement_from_bronze(bronze)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _plan(one).count("Exchange hashpartitioning") == 1
        assert _plan(three).count("Exchange hashpartitioning") == 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert one.exceptAll(three).count() == 0 and three.exceptAll(one).count() == 0


def test_quality_reports_deal_out_bronze_once(spark, odd):
    bronze = read_parquet(spark, table_path(odd, "engagement_bronze"), schemas.ENGAGEMENT_BRONZE)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _plan(quality.duplicate_report(bronze)).count("Exchange hashpartitioning") == 1
        # The second one deals out one row per task and day.
        assert _plan(quality.quality_scorecard(bronze)).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_series_quality_reads_the_points_once(spark, odd):
    points = read_parquet(spark, table_path(odd, "interest_points"), schemas.INTEREST_POINTS)
    plan = _plan(interest.series_quality(points))
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_artists_rows_are_shuffled_once(spark, sf001):
    plan = _plan(reports.artist_daily_engagement(spark, sf001))
    assert "Expand" not in plan and plan.count("hashpartitioning(snapshot_date") == 2
