"""The warehouse: changes count together or not at all, and later sessions find them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelpulse import schemas
from reelpulse.plans import maintenance
from reelpulse.sources.warehouse import Warehouse

DAYS = [dt.date(2026, 7, 10), dt.date(2026, 7, 11), None]
NAMES = ["engagement_bronze", "content_engagement_fact", "studio_labels", "pairing_registry"]


def _open(spark, root, attached=None):
    return Warehouse(spark, str(root), {name: maintenance.TABLES[name] for name in NAMES}, attached)


def _bronze(spark, views, days=DAYS, run=1):
    rows = [(day, "pa", "la", "GL", "v1", views, 1, 1, dt.datetime(2026, 7, 10, 1), run) for day in days]
    return spark.createDataFrame(rows, maintenance.TABLES["engagement_bronze"].schema)


def _views(df):
    return sorted((str(r["snapshot_date"]), r["view_count"]) for r in df.collect())


def test_appends_are_seen_by_later_sessions_and_by_views_on_the_table(spark, tmp_path):
    warehouse = _open(spark, tmp_path)
    assert spark.table(warehouse.name("engagement_bronze")).count() == warehouse.table("engagement_bronze").count() == 0
    spark.sql(f"CREATE VIEW {warehouse.name('silver')} AS {maintenance.silver_view_sql(warehouse.name('engagement_bronze'))}")
    with warehouse.change() as changes:
        changes.append("engagement_bronze", _bronze(spark, 100))
        changes.append("engagement_bronze", _bronze(spark, 120, DAYS[:1]))
    later = _open(spark.newSession(), tmp_path)
    expected = [("2026-07-10", 100), ("2026-07-10", 120), ("2026-07-11", 100), ("None", 100)]
    published = spark.table(warehouse.name("engagement_bronze"))
    assert published.schema.fieldNames() == schemas.ENGAGEMENT_BRONZE.fieldNames()
    assert _views(later.table("engagement_bronze")) == _views(published) == expected
    assert _views(spark.table(warehouse.name("silver"))) == expected[1:]
    assert {(f.snapshot_date, f.n_rows) for f in later.folders} == {(day, 1) for day in DAYS}


def test_a_failed_change_leaves_all_tables_as_they_were(spark, tmp_path):
    warehouse = _open(spark, tmp_path)
    with warehouse.change() as changes:
        changes.append("engagement_bronze", _bronze(spark, 5))
    before = warehouse.table("engagement_bronze")
    with pytest.raises(ZeroDivisionError), warehouse.change() as changes:
        changes.replace("engagement_bronze", _bronze(spark, 6))
        assert _views(changes.table("engagement_bronze"))[0][1] == 6
        1 / 0
    for found in (before, warehouse.table("engagement_bronze"), _open(spark, tmp_path).table("engagement_bronze"), spark.table(warehouse.name("engagement_bronze"))):
        assert _views(found) == [("2026-07-10", 5), ("2026-07-11", 5), ("None", 5)]


def test_replacing_and_withdrawing_touch_only_their_dates(spark, tmp_path):
    warehouse = _open(spark, tmp_path)
    with warehouse.change() as changes:
        changes.append("engagement_bronze", _bronze(spark, 1, run=1))
        changes.append("engagement_bronze", _bronze(spark, 2, DAYS[1:], run=2))
    reader, kept = warehouse.table("engagement_bronze"), {f for f in warehouse.folders if f.snapshot_date == DAYS[0]}
    with warehouse.change() as changes:
        gone = spark.createDataFrame([(2,)], "run_id long")
        assert changes.withdraw("engagement_bronze", gone, ["run_id"]) == {*DAYS[1:]}
        assert changes.withdraw("engagement_bronze", gone, ["run_id"]) == set()
        changes.replace("engagement_bronze", _bronze(spark, 9, [None]), [None])
    assert _views(warehouse.table("engagement_bronze")) == [("2026-07-10", 1), ("2026-07-11", 1), ("None", 9)]
    assert kept < {*warehouse.folders}
    # A query that started before still reads the files of its time.
    assert len(_views(reader)) == 5


def test_attached_data_is_not_copied_and_counted_once(spark, odd, tmp_path):
    path = f"{odd}/engagement_bronze.parquet"
    warehouse = _open(spark, tmp_path, {"engagement_bronze": path})
    given = spark.read.parquet(path)
    assert {f.snapshot_date: f.n_rows for f in warehouse.folders} == dict(given.groupBy("snapshot_date").count().collect())
    with warehouse.change() as changes:
        changes.append("engagement_bronze", _bronze(spark, 1))
    assert warehouse.table("engagement_bronze").count() == spark.table(warehouse.name("engagement_bronze")).count() == given.count() + 3
    assert spark.read.parquet(f"{tmp_path}/engagement_bronze").count() == 3


def test_an_invalid_registry_leaves_both_old_tables(spark, odd, tmp_path):
    warehouse = _open(spark, tmp_path)
    pairings, labels = [spark.read.parquet(f"{odd}/{name}.parquet") for name in ("pairing_registry", "studio_labels")]
    with warehouse.change() as changes:
        maintenance.publish_registry(changes, pairings, labels)
    number = warehouse.number
    with warehouse.change() as changes:
        maintenance.publish_registry(changes, pairings, labels)
    assert warehouse.number == number, "an unchanged registry is not written again"
    with pytest.raises(Exception, match="null or appears more than once"), warehouse.change() as changes:
        maintenance.publish_registry(changes, pairings.union(pairings.limit(1)), labels.filter(F.length("label_id") > 3))
    assert warehouse.table("studio_labels").count() == labels.count() and warehouse.table("pairing_registry").count() == pairings.count()
