"""Queries whose result has no SQL statement: checked by brute force or held-out accuracy."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelpulse.operators import engagement, forecast
from reelpulse.plans import reports
from reelpulse.sources.tables import read_table
from tests.helpers import assert_same_rows


def _union_find_clusters(tables_dir):
    reg = pq.read_table(os.path.join(tables_dir, "pairing_registry.parquet")).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    lists = {}
    for r in reg:
        if r["pairing_id"] is None:
            continue
        parent.setdefault(r["pairing_id"], r["pairing_id"])
        lists.setdefault(r["pairing_id"], set()).update(v for v in (r["youtube_video_ids"] or []) if v is not None)
    owner = {}
    for p, vids in lists.items():
        for v in vids:
            if v in owner:
                a, b = find(p), find(owner[v])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[v] = p
    members = {}
    for p in parent:
        members.setdefault(find(p), []).append(p)
    rows = []
    for ps in members.values():
        cid = min(p.encode() for p in ps).decode()
        vids = set().union(*[lists[p] for p in ps])
        rows += [(p, cid, len(ps), len(vids)) for p in ps]
    return rows


def test_franchise_clusters_match_union_find(spark, sf001, odd):
    for tables_dir in (sf001, odd):
        assert_same_rows(reports.franchise_clusters(spark, tables_dir), _union_find_clusters(tables_dir))


def test_forecast_beats_last_value_on_held_out_days(spark, sf001):
    """Rolling origin: each of a pairing's last seven days is forecast from the days before it."""
    from pyspark.sql import Window

    fact = engagement.content_engagement_from_bronze(read_table(spark, sf001, "engagement_bronze"))
    daily = engagement.pairing_day_totals(fact, ["total_views"]).where(F.col("total_views").isNotNull())
    ranked = daily.withColumn("_back", F.row_number().over(Window.partitionBy("pairing_id").orderBy(F.col("snapshot_date").desc())))
    scored = None
    for k in range(1, 8):
        history = ranked.where(F.col("_back") > k).drop("_back")
        truth = ranked.where(F.col("_back") == k).select(
            "pairing_id", F.col("snapshot_date").alias("forecast_date"), F.col("total_views").alias("actual")
        )
        part = forecast.next_day_forecast(history).join(truth, ["pairing_id", "forecast_date"])
        scored = part if scored is None else scored.unionByName(part)
    errors = scored.select(
        F.abs(F.col("forecast_views") - F.col("actual")).alias("model"),
        F.abs(F.col("last_total_views") - F.col("actual")).alias("naive"),
    ).agg(
        F.median("model").alias("model"),
        F.median("naive").alias("naive"),
        F.avg((F.col("model") < F.col("naive")).cast("double")).alias("win_rate"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert errors.n >= 50
    assert errors.model < errors.naive
    assert errors.win_rate > 0.6


def test_profile_clusters_assign_each_pairing_to_its_nearest_centre(spark, sf001):
    out = reports.engagement_profile_clusters(spark, sf001).collect()
    assert len({r.pairing_id for r in out}) == len(out)
    assert {r.cluster for r in out} <= set(range(4))
    feats = ["mean_view_growth", "view_growth_volatility", "comment_to_view_growth", "negative_day_share", "growth_acceleration"]
    means = {f: sum(getattr(r, f) for r in out) / len(out) for f in feats}
    sds = {f: (sum((getattr(r, f) - means[f]) ** 2 for r in out) / (len(out) - 1)) ** 0.5 or 1.0 for f in feats}
    z = {r.pairing_id: [(getattr(r, f) - means[f]) / sds[f] for f in feats] for r in out}
    centres = {}
    for r in out:
        centres.setdefault(r.cluster, []).append(z[r.pairing_id])
    centre = {c: [sum(col) / len(col) for col in zip(*vs)] for c, vs in centres.items()}
    for r in out:
        d = {c: sum((a - b) ** 2 for a, b in zip(z[r.pairing_id], m)) for c, m in centre.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6
