"""Jobs that keep stored tables: ingestion, the daily refreshes, stored silver, merged search, the registry.

Each job has a warehouse (``reelpulse.sources.warehouse``) under the session's
shared checkpoint folder, named after the job and its source tables. A call
loads what has landed since the last one and changes all tables together. So a
job can be called as often as one likes, and a call that fails changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse import schemas
from reelpulse.functions.time import LOCAL_ZONE
from reelpulse.operators import engagement, interest, quality, registry, responses
from reelpulse.operators.engagement import SILVER_KEYS, SILVER_ORDER
from reelpulse.operators.snapshots import latest_row
from reelpulse.plans.models import (
    CONTENT_ENGAGEMENT_FACT_SQL,
    INGEST_SEARCH_INTEREST_SQL,
    INGEST_VIDEO_ENGAGEMENT_SQL,
    SEARCH_INTEREST_DEDUP_SQL,
    SILVER_ENGAGEMENT_SQL,
)
from reelpulse.session import checkpoint_root, workspace
from reelpulse.sources.storage import publish_view
from reelpulse.sources.tables import read_table, table_path
from reelpulse.sources.warehouse import ATTACHED, Changes, Table, Warehouse, on_dates

QUARANTINE = schemas._struct(
    *[(f.name, f.dataType) for f in schemas.VIDEO_RESPONSES.fields if f.name in ("request_id", "run_id", "snapshot_date", "pairing_id", "status")],
    ("reason", schemas.StringType()),
)

AUDIT = schemas._struct(
    ("table_name", schemas.StringType()),
    ("column_name", schemas.StringType()),
    ("failures", schemas.LongType()),
    ("passed", schemas.BooleanType()),
)

_RUN = ("run_id", schemas.LongType())


def _with_run(schema) -> Table:
    """A bronze table that remembers each row's run, without showing it."""
    return Table(schemas._struct(*[(f.name, f.dataType) for f in schema], _RUN), private=("run_id",))


BRONZE = {"engagement_bronze": _with_run(schemas.ENGAGEMENT_BRONZE), "search_bronze": _with_run(schemas.SEARCH_BRONZE)}
TABLES = BRONZE | {
    # Which responses have been read, and the last point known of every search series.
    "video_requests": Table(schemas._struct(("request_id", schemas.LongType()), _RUN)),
    "search_series": Table(schemas.INTEREST_POINTS),
    "video_quarantine": Table(QUARANTINE),
    "studio_labels": Table(schemas.STUDIO_LABELS),
    "pairing_registry": Table(schemas.PAIRING_REGISTRY),
    "content_engagement_fact": Table(schemas.CONTENT_ENGAGEMENT_FACT),
    "silver_engagement_stored": Table(schemas.SILVER_ENGAGEMENT),
    "search_interest_dedup": Table(schemas.SEARCH_BRONZE),
    "not_null_audit": Table(AUDIT),
}
#: Version of the stored tables; a change of their columns starts new warehouses.
VERSION = "v1"
VIDEOS = ("engagement_bronze", "video_requests", "video_quarantine")
SEARCH = ("search_bronze", "search_series")
REGISTRY = ("studio_labels", "pairing_registry")
MODELS = ("content_engagement_fact", "not_null_audit")
#: New responses that are broadcast to pick out their bodies; of more, the bodies are shuffled by request.
BROADCAST_REQUESTS = 500_000


def silver_view_sql(bronze_table: str, zone: str = LOCAL_ZONE) -> str:
    """Silver as SQL text over a bronze table: the latest row per day, video and pairing."""
    return f"""
SELECT snapshot_date, pairing_id, w.label_id AS label_id, w.genre AS genre, video_id,
       w.view_count AS view_count, w.like_count AS like_count, w.comment_count AS comment_count,
       convert_timezone('UTC', '{zone}',
         timestampadd(MICROSECOND, unix_micros(w.ingested_at), TIMESTAMP_NTZ'1970-01-01 00:00:00')) AS ingested_at_ict
FROM (
  SELECT snapshot_date, video_id, pairing_id,
         max(struct(ingested_at, view_count, like_count, comment_count, label_id, genre)) AS w
  FROM {bronze_table}
  GROUP BY snapshot_date, video_id, pairing_id)
"""


def open_warehouse(spark: SparkSession, job: str, tables_dir: str, tables: Sequence[str], attached: Sequence[str] = ()) -> Warehouse:
    """The warehouse of one job over one folder of source tables.

    Bronze tables named in ``attached`` start with the rows of the source table, read
    where they are. Stored results depend on them, so if their files change the
    job starts anew, in another folder.
    """
    checkpoint_root(spark)
    paths = {name: table_path(tables_dir, name) for name in attached}
    versions = []
    for path in paths.values():
        files = spark.read.format("binaryFile").load(path).select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
        versions.append(files.agg(F.count(F.lit(1)), F.sum("file")).first())
    key = hashlib.sha1(repr((tables_dir.rstrip("/"), versions)).encode()).hexdigest()[:16]
    warehouse = Warehouse(spark, workspace(spark, job, f"{VERSION}-{key}"), {name: TABLES[name] for name in tables}, paths)
    if "engagement_bronze" in tables:
        publish_view(spark, warehouse.name("silver_engagement"), silver_view_sql(warehouse.name("engagement_bronze")))
    return warehouse


class Load(NamedTuple):
    """What a call added to a bronze table, and the dates from which it took rows back."""

    rows: DataFrame
    withdrawn: set[dt.date | None]


def picked_responses(landed: DataFrame, wanted: DataFrame, count: int) -> DataFrame:
    """Landed responses of the ``count`` wanted requests; bodies are only shuffled for very many."""
    return landed.join(F.broadcast(wanted) if count <= BROADCAST_REQUESTS else wanted, "request_id", "left_semi")


def load_engagement(changes: Changes, landed: DataFrame, pairings: DataFrame) -> Load | None:
    """Add the statistics runs that landed since the last load to engagement bronze; None if there are none.

    A response is known by its ``request_id``. New bodies are read once, and
    what was parsed is stored without them. Failing responses go to quarantine
    and their runs, of which there are few, are left out. If a response fails
    that landed after the others of its run, their rows are taken back.
    """
    known = changes.table("video_requests").select("request_id")
    fresh = landed.select("request_id").join(known, "request_id", "left_anti").checkpoint()
    count = fresh.count()
    if not count:
        return None
    parsed = responses.parse_responses(picked_responses(landed, fresh, count)).drop("body").checkpoint()
    failures = responses.failed_responses(parsed).checkpoint()
    failed = failures.select("run_id").union(changes.table("video_quarantine").select("run_id")).distinct()
    rows = responses.attribute_items(responses.response_items(parsed.join(failed, "run_id", "left_anti")), pairings).checkpoint()
    withdrawn = changes.withdraw("engagement_bronze", failures.select("run_id").distinct(), ["run_id"])
    changes.append("engagement_bronze", rows)
    changes.append("video_quarantine", failures)
    changes.append("video_requests", parsed.select("request_id", "run_id"))
    return Load(rows.drop("run_id"), withdrawn)


def load_search_interest(changes: Changes, points: DataFrame, pairings: DataFrame) -> Load | None:
    """Add the usable last points of landed series to search bronze; None if nothing new has landed.

    The last point of every series is kept, so a later point that lands in
    another call replaces the series' earlier row, also when the points before
    it are gone from ``points``.
    """
    before = changes.table("search_series")
    last = interest.last_points(points)
    kept = before.select("run_id", "keyword", F.struct("point_ts", "score", "snapshot_date").alias("old"), F.col("fetched_at").alias("old_fetched_at"))
    found = F.struct("point_ts", "score", "snapshot_date")
    newer = F.col("old").isNull() | (found > F.col("old")) | (F.col("fetched_at") > F.col("old_fetched_at"))
    new = (
        last.join(kept, ["run_id", "keyword"], "left")
        .filter(newer)
        .select("run_id", "keyword", F.greatest(found, "old").alias("p"), F.greatest("fetched_at", "old_fetched_at").alias("fetched_at"), F.col("old").isNotNull().alias("known"))
        .select("run_id", "p.snapshot_date", "fetched_at", "p.point_ts", "keyword", "p.score", "known")
        .checkpoint()
    )
    if new.isEmpty():
        return None
    replaced, withdrawn = new.filter("known").select("run_id", "keyword"), set()
    if not replaced.isEmpty():
        changes.withdraw("search_series", replaced, ["run_id", "keyword"])
        withdrawn = changes.withdraw("search_bronze", replaced, ["run_id", "keyword"])
    rows = interest.attribute_interest(interest.latest_interest(new), pairings, keep=["run_id"]).checkpoint()
    changes.append("search_series", new.drop("known"))
    changes.append("search_bronze", rows)
    return Load(rows.drop("run_id"), withdrawn)


def publish_registry(changes: Changes, pairings: DataFrame, labels: DataFrame) -> None:
    """Publish both dimension tables, validated, if either has changed. An invalid one leaves both as they were."""
    tables = {"studio_labels": registry.validated_labels(labels), "pairing_registry": registry.validated_pairings(pairings)}
    for name, rows in tables.items():
        before, rows = changes.table(name), rows.checkpoint()
        if not (rows.exceptAll(before).isEmpty() and before.exceptAll(rows).isEmpty()):
            changes.replace(name, rows)


def rebuild_gold(changes: Changes) -> None:
    """Replace the gold table by one built from all of bronze."""
    changes.replace("content_engagement_fact", engagement.content_engagement_from_bronze(changes.table("engagement_bronze")))


def audit_tables(changes: Changes) -> None:
    """Store the five not-null checks. Bronze gives the counts of silver, the stored gold table its own."""
    gold = quality.null_counts(changes.table("content_engagement_fact"), "content_engagement_fact", ["pairing_id"])
    changes.replace("not_null_audit", quality.bronze_and_silver_audit(changes.table("engagement_bronze"), changes.table("search_bronze")).unionByName(gold))


def load_report(warehouse: Warehouse, *tables: str) -> DataFrame:
    """Per bronze table and date: ``n_loaded`` rows that loads added and ``n_rows`` in all.

    The numbers were taken from the files when they were written; no table is read.
    """
    rows = [(f.table_name, f.snapshot_date, f.n_rows if f.load != ATTACHED else 0, f.n_rows) for f in warehouse.folders if f.table_name in tables]
    folders = warehouse.spark.createDataFrame(rows, "table_name string, snapshot_date date, n_loaded long, n_rows long")
    return folders.groupBy("table_name", "snapshot_date").agg(F.sum("n_loaded").alias("n_loaded"), F.sum("n_rows").alias("n_rows"))


def _loaded(warehouse: Warehouse, name: str, schema) -> DataFrame:
    """The rows that loads added to a bronze table."""
    return warehouse.table(name, [f for f in warehouse.folders if f.load != ATTACHED]).select(*schema.fieldNames())


def ingest_video_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new statistics runs into a stored bronze table; returns all rows loaded so far."""
    warehouse = open_warehouse(spark, "ingest_video_engagement", tables_dir, VIDEOS)
    with warehouse.change() as changes:
        load_engagement(changes, read_table(spark, tables_dir, "video_responses"), read_table(spark, tables_dir, "pairing_registry"))
    return _loaded(warehouse, "engagement_bronze", schemas.ENGAGEMENT_BRONZE)


def ingest_search_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new search series into a stored bronze table; returns all rows loaded so far."""
    warehouse = open_warehouse(spark, "ingest_search_interest", tables_dir, SEARCH)
    with warehouse.change() as changes:
        load_search_interest(changes, read_table(spark, tables_dir, "interest_points"), read_table(spark, tables_dir, "pairing_registry"))
    return _loaded(warehouse, "search_bronze", schemas.SEARCH_BRONZE)


def published_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver as a view over the bronze table: later appends show without a rebuild."""
    return spark.table(open_warehouse(spark, "silver_engagement", tables_dir, ["engagement_bronze"], ["engagement_bronze"]).name("silver_engagement"))


def published_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table, written in full on each call. Readers see the old one until the new one is complete."""
    warehouse = open_warehouse(spark, "content_engagement_fact", tables_dir, ["engagement_bronze", "content_engagement_fact"], ["engagement_bronze"])
    with warehouse.change() as changes:
        rebuild_gold(changes)
    return warehouse.table("content_engagement_fact")


def published_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and pairings published as dimension tables; returns the pairings with their label's name."""
    warehouse = open_warehouse(spark, "registry_load", tables_dir, REGISTRY)
    with warehouse.change() as changes:
        publish_registry(changes, read_table(spark, tables_dir, "pairing_registry"), read_table(spark, tables_dir, "studio_labels"))
    return registry.registry_with_labels(warehouse.table("pairing_registry"), warehouse.table("studio_labels"))


def daily_engagement_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job of the statistics feed: load new runs into bronze, rebuild and audit the models; returns gold."""
    warehouse = open_warehouse(spark, "daily_engagement_refresh", tables_dir, [*VIDEOS, "search_bronze", *MODELS], [*BRONZE])
    with warehouse.change() as changes:
        load = load_engagement(changes, read_table(spark, tables_dir, "video_responses"), read_table(spark, tables_dir, "pairing_registry"))
        if load or not changes.folders_of("content_engagement_fact"):
            rebuild_gold(changes)
            audit_tables(changes)
    return warehouse.table("content_engagement_fact")


def daily_warehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run of both feeds: publish the registry, load what has landed, rebuild and audit the models.

    Returns the load report. The engagement feed is finished before the search
    feed starts, so trouble in the latter doesn't stop it. An invalid registry
    stops the run.
    """
    warehouse = open_warehouse(spark, "daily_warehouse_run", tables_dir, [*REGISTRY, *VIDEOS, *SEARCH, *MODELS], [*BRONZE])
    with warehouse.change() as changes:
        publish_registry(changes, read_table(spark, tables_dir, "pairing_registry"), read_table(spark, tables_dir, "studio_labels"))
    pairings = warehouse.table("pairing_registry")
    with warehouse.change() as changes:
        load = load_engagement(changes, read_table(spark, tables_dir, "video_responses"), pairings)
        if load or not changes.folders_of("content_engagement_fact"):
            rebuild_gold(changes)
            audit_tables(changes)
    with warehouse.change() as changes:
        if load_search_interest(changes, read_table(spark, tables_dir, "interest_points"), pairings):
            audit_tables(changes)
    return load_report(warehouse, *BRONZE)


def dates_of(df: DataFrame) -> set[dt.date | None]:
    """The snapshot dates of a load."""
    return {row[0] for row in df.select("snapshot_date").distinct().collect()}


def merge_silver(changes: Changes, load: Load | None) -> None:
    """Bring stored silver up to date with a load, writing only the dates it touches.

    Dates from which rows were taken back are ranked anew from bronze. Bangkok
    wall clock is a fixed offset from UTC, so both times rank loads alike.
    """
    name, order = "silver_engagement_stored", ["ingested_at_ict"] + [c for c in SILVER_ORDER if c != "ingested_at"]
    if not changes.folders_of(name):
        changes.replace(name, engagement.silver_engagement(changes.table("engagement_bronze")))
    elif load:
        if load.withdrawn:
            changes.replace(name, engagement.silver_engagement(changes.table("engagement_bronze", load.withdrawn)), load.withdrawn)
        dates = dates_of(load.rows) - load.withdrawn
        both = changes.table(name, dates).unionByName(engagement.silver_engagement(load.rows.filter(on_dates(dates))))
        changes.replace(name, latest_row(both, SILVER_KEYS, order).select(*schemas.SILVER_ENGAGEMENT.fieldNames()), dates)


def silver_engagement_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver, brought up to date with the runs that landed since the last call."""
    warehouse = open_warehouse(spark, "silver_engagement_upsert", tables_dir, [*VIDEOS, "silver_engagement_stored"], ["engagement_bronze"])
    with warehouse.change() as changes:
        merge_silver(changes, load_engagement(changes, read_table(spark, tables_dir, "video_responses"), read_table(spark, tables_dir, "pairing_registry")))
    return warehouse.table("silver_engagement_stored")


def merge_search(changes: Changes, load: Load | None) -> None:
    """Bring the de-duplicated search table up to date with a load, as ``merge_silver`` does for silver."""
    name = "search_interest_dedup"
    if not changes.folders_of(name):
        changes.replace(name, interest.search_interest_dedup(changes.table("search_bronze")))
    elif load:
        if load.withdrawn:
            changes.replace(name, interest.search_interest_dedup(changes.table("search_bronze", load.withdrawn)), load.withdrawn)
        dates = dates_of(load.rows) - load.withdrawn
        both = changes.table(name, dates).unionByName(load.rows.filter(on_dates(dates)))
        changes.replace(name, interest.search_interest_dedup(both), dates)


def search_interest_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated search table, brought up to date with the series that landed since the last call."""
    warehouse = open_warehouse(spark, "search_interest_merge", tables_dir, [*SEARCH, "search_interest_dedup"], ["search_bronze"])
    with warehouse.change() as changes:
        merge_search(changes, load_search_interest(changes, read_table(spark, tables_dir, "interest_points"), read_table(spark, tables_dir, "pairing_registry")))
    return warehouse.table("search_interest_dedup")


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the jobs above return: the models over bronze plus the
# rows the landed responses or series produce.

_ALL_BRONZE = f"""all_bronze AS (
  SELECT * FROM engagement_bronze
  UNION ALL SELECT * FROM ({INGEST_VIDEO_ENGAGEMENT_SQL}) landed)"""

DAILY_ENGAGEMENT_REFRESH_SQL = f"""WITH {_ALL_BRONZE}
SELECT * FROM ({CONTENT_ENGAGEMENT_FACT_SQL.replace("FROM engagement_bronze", "FROM all_bronze")}) gold
"""

SILVER_ENGAGEMENT_UPSERT_SQL = f"""WITH {_ALL_BRONZE}
SELECT * FROM ({SILVER_ENGAGEMENT_SQL.replace("FROM engagement_bronze", "FROM all_bronze")}) silver
"""

SEARCH_INTEREST_MERGE_SQL = f"""WITH all_search AS (
  SELECT * FROM search_bronze UNION ALL SELECT * FROM ({INGEST_SEARCH_INTEREST_SQL}) landed)
SELECT * FROM ({SEARCH_INTEREST_DEDUP_SQL.replace("FROM search_bronze", "FROM all_search")}) dedup
"""

DAILY_WAREHOUSE_RUN_SQL = f"""
WITH rows_of AS (
  SELECT 'engagement_bronze' AS table_name, snapshot_date, 0 AS loaded FROM engagement_bronze
  UNION ALL SELECT 'search_bronze', snapshot_date, 0 FROM search_bronze
  UNION ALL SELECT 'engagement_bronze', snapshot_date, 1 FROM ({INGEST_VIDEO_ENGAGEMENT_SQL}) videos
  UNION ALL SELECT 'search_bronze', snapshot_date, 1 FROM ({INGEST_SEARCH_INTEREST_SQL}) series)
SELECT table_name, snapshot_date, CAST(sum(loaded) AS BIGINT) AS n_loaded, count(*) AS n_rows
FROM rows_of GROUP BY ALL
"""
