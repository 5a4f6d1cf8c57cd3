"""Approximate queries stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import engagement
from reelpulse.plans import reports
from reelpulse.sources.tables import read_table


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_distinct_video_estimates_within_five_percent(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    silver = engagement.silver_engagement(read_table(spark, tables_dir, "engagement_bronze"))
    exact = silver.groupBy("snapshot_date", "label_id").agg(F.count_distinct("video_id").alias("exact"))
    est = reports.approx_distinct_videos_per_label(spark, tables_dir)
    keys = [exact["snapshot_date"].eqNullSafe(est["snapshot_date"]), exact["label_id"].eqNullSafe(est["label_id"])]
    rows = exact.join(est, keys, "full").select("exact", "n_videos").collect()
    assert rows and all(r.exact is not None and r.n_videos is not None for r in rows)
    for r in rows:
        assert abs(r.n_videos - r.exact) <= max(1, 0.05 * r.exact)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_growth_quantiles_fall_within_rank_tolerance(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    fact = engagement.content_engagement_from_bronze(read_table(spark, tables_dir, "engagement_bronze"))
    groups = (
        fact.where(F.col("views_delta_1d").isNotNull())
        .groupBy("snapshot_date", "label_id")
        .agg(F.sort_array(F.collect_list("views_delta_1d")).alias("values"))
    )
    est = reports.approx_view_growth_quantiles(spark, tables_dir)
    keys = [groups["snapshot_date"].eqNullSafe(est["snapshot_date"]), groups["label_id"].eqNullSafe(est["label_id"])]
    for r in groups.join(est, keys, "inner").select("values", "n", "p50", "p90", "p99").collect():
        values = r["values"]
        assert r.n == len(values)
        slack = max(1, 0.01 * r.n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * r.n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_heavy_pairings_meet_the_share_bounds(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    bronze = read_table(spark, tables_dir, "engagement_bronze").where(F.col("pairing_id").isNotNull())
    n = bronze.count()
    exact = {r.pairing_id: r["count"] for r in bronze.groupBy("pairing_id").count().collect()}
    got = {r.pairing_id: r.est_rows for r in reports.frequent_bronze_pairings(spark, tables_dir).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, e in got.items():
        assert abs(e - exact[pid]) <= 0.001 * n
