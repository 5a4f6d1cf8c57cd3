"""Video-statistics ingestion: brute-force comparison and hand-made edge cases."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from reelpulse import schemas
from reelpulse.plans import models, reports
from tests.helpers import assert_same_rows

COUNTERS = ("viewCount", "likeCount", "commentCount")


def _reason(r):
    """First failing reason of one response, following the run-validation rules literally."""
    if r["status"] != 200:
        return "status"
    body = r["body"]
    if body is None or body.strip() == "":
        return "empty_body"
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    items = doc.get("items")
    if items is None:
        return None
    if not isinstance(items, list):
        return "malformed_json"
    for item in items:
        if not isinstance(item, dict) or not isinstance(item.get("id"), str):
            return "missing_id"
    for item in items:
        stats = item.get("statistics")
        if stats is None:
            continue
        for k in COUNTERS:
            v = stats.get(k)
            if v is None:
                continue
            text = (v if isinstance(v, str) else json.dumps(v)).strip(" ")
            if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
                return "bad_counter"
    return None


def _count(stats, k):
    v = (stats or {}).get(k)
    return 0 if v is None else int(str(v).strip(" "))


def brute_force(tables_dir):
    resp = pq.read_table(os.path.join(tables_dir, "video_responses.parquet")).to_pylist()
    reg = pq.read_table(os.path.join(tables_dir, "pairing_registry.parquet")).to_pylist()
    dims = {r["pairing_id"]: r for r in reg}
    reasons = {r["request_id"]: _reason(r) for r in resp}
    failed_runs = {r["run_id"] for r in resp if reasons[r["request_id"]]}
    rows = []
    for r in resp:
        if r["run_id"] in failed_runs or r["pairing_id"] not in dims:
            continue
        items = (json.loads(r["body"]) or {}).get("items") or []
        p = dims[r["pairing_id"]]
        for item in items:
            stats = item.get("statistics")
            rows.append(
                (r["snapshot_date"], r["pairing_id"], p["label_id"], p["genre"], item["id"],
                 _count(stats, "viewCount"), _count(stats, "likeCount"), _count(stats, "commentCount"),
                 r["fetched_at"])
            )
    return rows, reasons, failed_runs, resp


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_ingest_matches_brute_force(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    rows, _, _, _ = brute_force(tables_dir)
    assert_same_rows(models.ingest_video_engagement(spark, tables_dir), rows)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_failed_run_report_matches_brute_force(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, reasons, _, resp = brute_force(tables_dir)
    expected = [
        (r["request_id"], r["run_id"], r["snapshot_date"], r["pairing_id"], r["status"], reasons[r["request_id"]])
        for r in resp
        if reasons[r["request_id"]]
    ]
    assert_same_rows(reports.failed_run_report(spark, tables_dir), expected)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_run_summary_matches_brute_force(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    rows, _, failed_runs, resp = brute_force(tables_dir)
    reg = {r["pairing_id"] for r in pq.read_table(os.path.join(tables_dir, "pairing_registry.parquet")).to_pylist()}
    expected = []
    for run_id in {r["run_id"] for r in resp}:
        mine = [r for r in resp if r["run_id"] == run_id]
        n_rows = 0
        if run_id not in failed_runs:
            for r in mine:
                if r["pairing_id"] in reg:
                    n_rows += len((json.loads(r["body"]) or {}).get("items") or [])
        expected.append(
            (run_id, min(r["snapshot_date"] for r in mine), len(mine), len({r["pairing_id"] for r in mine}),
             run_id not in failed_runs, n_rows)
        )
    assert_same_rows(reports.ingest_run_summary(spark, tables_dir), expected)


def _responses(spark, bodies, run_ids=None, statuses=None):
    t0 = dt.datetime(2026, 1, 1, 1, 0, 0)
    rows = []
    for i, body in enumerate(bodies):
        rows.append(
            Row(
                request_id=i,
                run_id=(run_ids or [i] * len(bodies))[i],
                snapshot_date=dt.date(2026, 1, 1),
                pairing_id="pa",
                batch_no=0,
                fetched_at=t0 + dt.timedelta(seconds=i),
                status=(statuses or [200] * len(bodies))[i],
                body=body,
            )
        )
    return spark.createDataFrame(rows, schemas.VIDEO_RESPONSES)


def _registry(spark, ids=("pa",)):
    rows = [
        Row(registry_pos=i, pairing_id=p, label_id="la", genre="GL", artist_1="a", artist_2="b",
            trend_keyword=None, series=None, youtube_video_ids=["v1"])
        for i, p in enumerate(ids)
    ]
    return spark.createDataFrame(rows, schemas.PAIRING_REGISTRY)


def test_null_registry_pairing_fails_search_ingest(spark):
    from reelpulse.operators import interest

    points = spark.createDataFrame(
        [(1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 1), dt.datetime(2025, 12, 31, 17), "a b", 5.0)],
        schemas.INTEREST_POINTS,
    )
    with pytest.raises(Exception, match="is null or appears more than once"):
        interest.ingest_search_interest(points, _registry(spark, ("pa", None))).collect()


def _utc_date(ts):
    return (ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts).date()


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_vanished_videos_match_brute_force(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, _, failed_runs, resp = brute_force(tables_dir)
    reg = pq.read_table(os.path.join(tables_dir, "pairing_registry.parquet")).to_pylist()
    lists = {r["pairing_id"]: {v for v in (r["youtube_video_ids"] or []) if v is not None} for r in reg}
    run_date = {}
    returned = {}
    for r in resp:
        run_date[r["run_id"]] = min(run_date.get(r["run_id"], r["snapshot_date"]), r["snapshot_date"])
        if r["run_id"] in failed_runs:
            continue
        got = returned.setdefault((r["run_id"], r["pairing_id"]), set())
        got.update(i["id"] for i in ((json.loads(r["body"]) or {}).get("items") or []))
    expected = [
        (run_id, pid, v, run_date[run_id])
        for (run_id, pid), got in returned.items()
        if pid in lists
        for v in lists[pid] - got
    ]
    assert_same_rows(reports.vanished_video_report(spark, tables_dir), expected)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_catch_up_runs_match_brute_force(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    summary = {r.run_id: r for r in reports.ingest_run_summary(spark, tables_dir).collect()}
    _, _, _, resp = brute_force(tables_dir)
    expected = []
    for run_id in {r["run_id"] for r in resp}:
        mine = [r for r in resp if r["run_id"] == run_id]
        fetch = _utc_date(min(r["fetched_at"] for r in mine))
        snap = min(r["snapshot_date"] for r in mine)
        if snap < fetch:
            s = summary[run_id]
            expected.append((run_id, snap, fetch, (fetch - snap).days, len(mine), s.loaded, s.n_rows))
    assert_same_rows(reports.catch_up_runs(spark, tables_dir), expected)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_payload_profile_matches_brute_force(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, _, failed_runs, resp = brute_force(tables_dir)
    per_day = {}
    for r in resp:
        if r["run_id"] in failed_runs:
            continue
        for item in (json.loads(r["body"]) or {}).get("items") or []:
            c = per_day.setdefault(r["snapshot_date"], [0, 0, 0, 0, 0])
            stats = item.get("statistics")
            c[0] += 1
            c[1] += stats is None
            c[2] += stats is not None and stats.get("likeCount") is None
            c[3] += stats is not None and stats.get("commentCount") is None
            c[4] += any(_count(stats, k) > 2147483647 for k in COUNTERS)
    expected = [(d, *c) for d, c in per_day.items()]
    assert_same_rows(reports.response_payload_profile(spark, tables_dir), expected)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_parsed_items_match_brute_force(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    _, reasons, _, resp = brute_force(tables_dir)

    def counter(stats, k):
        v = (stats or {}).get(k)
        if v is None:
            return 0
        text = (v if isinstance(v, str) else json.dumps(v)).strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
            return int(text)
        return None

    expected = []
    for r in resp:
        try:
            doc = json.loads(r["body"]) if r["body"] and r["body"].strip() else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
            continue
        for item in doc["items"]:
            stats = item.get("statistics") if isinstance(item, dict) else None
            expected.append(
                (r["request_id"], r["run_id"], r["snapshot_date"], r["pairing_id"],
                 item.get("id") if isinstance(item, dict) else None,
                 counter(stats, "viewCount"), counter(stats, "likeCount"), counter(stats, "commentCount"),
                 reasons[r["request_id"]])
            )
    assert_same_rows(models.parse_video_stats(spark, tables_dir), expected)
