"""Jobs with stored tables, called again after more has landed, equal one call over everything."""

import os

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import engagement, quality
from reelpulse.plans import incremental, maintenance, models
from reelpulse.sources.tables import read_table
from reelpulse.sources.warehouse import Warehouse
from tests.helpers import TABLE_NAMES, assert_same_rows, duck_rows

LANDED = {"video_responses": "request_id % 40 = 0", "interest_points": "day(point_ts) % 2 = 0"}
JOBS = {
    "daily_warehouse_run": (maintenance.daily_warehouse_run, maintenance.DAILY_WAREHOUSE_RUN_SQL),
    "silver_engagement_upsert": (maintenance.silver_engagement_upsert, maintenance.SILVER_ENGAGEMENT_UPSERT_SQL),
    "search_interest_merge": (maintenance.search_interest_merge, maintenance.SEARCH_INTEREST_MERGE_SQL),
    "incremental_engagement_refresh": (incremental.incremental_engagement_refresh, incremental.INCREMENTAL_ENGAGEMENT_REFRESH_SQL),
}


@pytest.fixture
def landing(odd, spark, tmp_path):
    """A tables folder in which two runs in three have landed, but for a few responses and points; and what is missing."""
    folder = str(tmp_path)
    for name in TABLE_NAMES:
        if name not in LANDED:
            os.symlink(f"{odd}/{name}.parquet", f"{folder}/{name}.parquet")
    rest = {}
    for name, late in LANDED.items():
        rows = read_table(spark, odd, name)
        rest[name] = rows.filter(f"run_id % 3 = 0 OR {late}")
        rows.filter(f"run_id % 3 != 0 AND NOT ({late})").write.parquet(f"{folder}/{name}.parquet")
    return folder, rest


def test_a_call_loads_what_landed_since_the_last(spark, odd, landing):
    folder, rest = landing
    for job, _ in JOBS.values():
        job(spark, folder)
    for name, rows in rest.items():
        rows.write.mode("append").parquet(f"{folder}/{name}.parquet")
    for job, sql in JOBS.values():
        assert_same_rows(job(spark, folder), duck_rows(sql, odd))


def test_a_call_without_news_changes_nothing(spark, odd):
    first = maintenance.search_interest_merge(spark, odd)
    again = maintenance.search_interest_merge(spark, odd)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())


def test_daily_run_publishes_quarantines_and_audits(spark, odd):
    maintenance.daily_warehouse_run(spark, odd)
    names = [*maintenance.REGISTRY, *maintenance.VIDEOS, *maintenance.SEARCH, *maintenance.MODELS]
    warehouse = maintenance.open_warehouse(spark, "daily_warehouse_run", odd, names, [*maintenance.BRONZE])
    bronze = read_table(spark, odd, "engagement_bronze").unionByName(models.ingest_video_engagement(spark, odd))
    search = read_table(spark, odd, "search_bronze").unionByName(models.ingest_search_interest(spark, odd))
    silver = engagement.silver_engagement(bronze)
    gold = engagement.content_engagement(silver)
    audit = quality.not_null_audit({"engagement_bronze": bronze, "search_bronze": search, "silver_engagement": silver, "content_engagement_fact": gold})
    expected = {
        "engagement_bronze": bronze,
        "search_bronze": search,
        "silver_engagement": silver,
        "content_engagement_fact": gold,
        "not_null_audit": audit,
        "pairing_registry": read_table(spark, odd, "pairing_registry"),
        "studio_labels": read_table(spark, odd, "studio_labels"),
    }
    for name, rows in expected.items():
        found = spark.table(warehouse.name(name))
        assert found.exceptAll(rows).isEmpty() and rows.exceptAll(found).isEmpty(), name


def test_a_load_writes_only_the_dates_it_changes(spark, sf001, tmp_path):
    load = models.ingest_video_engagement(spark, sf001)
    pairing, day = load.groupBy("pairing_id", "snapshot_date").count().orderBy(F.desc("snapshot_date"), "pairing_id").select("pairing_id", "snapshot_date").first()
    one = load.filter((F.col("pairing_id") == pairing) & (F.col("snapshot_date") == day))
    tables = {name: maintenance.TABLES[name] for name in ("engagement_bronze", incremental.SILVER, incremental.GOLD)}
    warehouse = Warehouse(spark, str(tmp_path), tables, {"engagement_bronze": f"{sf001}/engagement_bronze.parquet"})
    with warehouse.change() as changes:
        incremental.merge_load(changes, None)
    before = {f for f in warehouse.folders if f.table_name == incremental.GOLD}
    with warehouse.change() as changes:
        incremental.merge_load(changes, maintenance.Load(one.checkpoint(), set()))
    after = {f for f in warehouse.folders if f.table_name == incremental.GOLD}
    assert {f.snapshot_date for f in after - before} == {day}
    expected = engagement.content_engagement_from_bronze(read_table(spark, sf001, "engagement_bronze").unionByName(one))
    found = warehouse.table(incremental.GOLD)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_bodies_are_not_shuffled(spark, sf001):
    landed = read_table(spark, sf001, "video_responses")
    wanted = landed.select("request_id").limit(1000)
    plan = maintenance.picked_responses(landed, wanted, 1000)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
