"""Edge cases of registry planning, keyword ownership, last points and audits (all inputs made up)."""

import datetime as dt

import pytest

from reelpulse import schemas
from reelpulse.operators import interest, quality, registry


def _registry(spark, rows):
    full = [
        (i, pid, "la", "GL", a1, a2, kw, None, ids)
        for i, (pid, a1, a2, kw, ids) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.PAIRING_REGISTRY)


def test_batches_of_fifty_never_span_pairings(spark):
    sizes = [0, 1, 50, 51, 101]
    rows = [(f"p{n}", "a", "b", None, [f"v{n}_{i}" for i in range(n)]) for n in sizes] + [("pnull", "a", "b", None, None)]
    out = registry.video_id_batches(_registry(spark, rows)).collect()
    counts = {}
    for r in out:
        counts[r.pairing_id] = counts.get(r.pairing_id, 0) + 1
        assert r.n_ids == len(r.ids.split(","))
        assert r.n_ids <= 50
    assert counts == {"p1": 1, "p50": 1, "p51": 2, "p101": 3}
    last = [r for r in out if r.pairing_id == "p101" and r.batch_no == 2][0]
    assert last.ids == "v101_100" and last.n_ids == 1


def test_null_element_is_empty_text_in_a_batch(spark):
    out = registry.video_id_batches(_registry(spark, [("p", "a", "b", None, ["x", None, "y"])])).first()
    assert out.ids == "x,,y" and out.n_ids == 3


def test_pairing_videos_keep_positions_and_repeats(spark):
    reg = _registry(spark, [("p", "a", "b", None, ["x", "x", None]), ("q", "a", "b", None, []), ("r", "a", "b", None, None)])
    out = sorted((r.pairing_id, r.pos, r.video_id) for r in registry.pairing_videos(reg).collect())
    assert out == [("p", 0, "x"), ("p", 1, "x"), ("p", 2, None)]


def test_later_pairing_wins_a_shared_keyword_and_artists_fill_in(spark):
    reg = _registry(
        spark,
        [
            ("first", "a", "b", "kw", []),
            ("second", "c", "d", "kw", []),
            ("fallback", "Aom ", " Chom", None, []),
            ("nameless", None, "x", None, []),
            ("blank", "e", "f", "", []),
        ],
    )
    owners = {r.keyword: r.pairing_id for r in registry.keyword_owners(reg).collect()}
    assert owners == {"kw": "second", "Aom   Chom": "fallback", "": "blank"}
    collisions = registry.keyword_collisions(reg).collect()
    assert [(c.keyword, c.n_pairings, c.winner_pairing_id, c.losing_pairing_ids) for c in collisions] == [
        ("kw", 2, "second", ["first"])
    ]


@pytest.mark.parametrize(
    "series,expected",
    [([5.0, 0.0], 0), ([5.0, 41.9], 41), ([5.0, None], None), ([5.0, float("nan")], None)],
)
def test_last_point_decides_and_never_falls_back(spark, series, expected):
    t0 = dt.datetime(2026, 1, 1, 17)
    rows = [
        (1, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 1), t0 + dt.timedelta(days=i), "kw", v)
        for i, v in enumerate(series)
    ]
    points = spark.createDataFrame(rows, schemas.INTEREST_POINTS)
    got = [r.interest_score for r in interest.latest_interest(points).collect()]
    assert got == ([] if expected is None else [expected])


def test_empty_tables_pass_the_not_null_audit(spark):
    empty = spark.createDataFrame([], schemas.ENGAGEMENT_BRONZE)
    out = quality.null_counts(empty, "engagement_bronze", ["snapshot_date", "video_id"]).collect()
    assert [(r.failures, r.passed) for r in out] == [(0, True), (0, True)]


def test_one_null_in_each_audited_column_is_one_failure(spark):
    rows = [
        (None, "p", "l", "GL", "v", 1, 1, 1, dt.datetime(2026, 1, 1)),
        (dt.date(2026, 1, 1), "p", "l", "GL", None, 1, 1, 1, dt.datetime(2026, 1, 1)),
    ]
    bronze = spark.createDataFrame(rows, schemas.ENGAGEMENT_BRONZE)
    out = {r.column_name: r.failures for r in quality.null_counts(bronze, "engagement_bronze", ["snapshot_date", "video_id"]).collect()}
    assert out == {"snapshot_date": 1, "video_id": 1}


def test_repeated_label_id_fails_the_registry_load(spark):
    reg = _registry(spark, [("p", "a", "b", None, [])])
    labels = spark.createDataFrame([("la", "A", None, None), ("la", "B", None, None)], schemas.STUDIO_LABELS)
    with pytest.raises(Exception, match="label_id is null or appears more than once"):
        registry.registry_with_labels(reg, labels).collect()


def test_stamp_snapshot_orders_columns_and_keeps_the_run_date(spark):
    from reelpulse.operators import loads

    fetched = dt.datetime(2026, 1, 3, 23, 30)
    rows = spark.createDataFrame(
        [("p", "l", "GL", "v", 1, 2, 3, fetched)],
        "pairing_id string, label_id string, genre string, video_id string, view_count long, like_count long, comment_count long, fetched_at timestamp",
    )
    out = loads.stamp_snapshot(rows, "2025-12-30", "fetched_at").first()
    assert list(out.asDict()) == schemas.ENGAGEMENT_BRONZE.fieldNames()
    assert out.snapshot_date == dt.date(2025, 12, 30)
    assert out.ingested_at == fetched
    now = loads.stamp_snapshot(rows, dt.date(2026, 1, 1)).first()
    assert now.ingested_at is not None


def test_search_stamp_adds_the_country(spark):
    from reelpulse.operators import loads

    rows = spark.createDataFrame([("p", "l", "GL", "kw", 7)], "pairing_id string, label_id string, genre string, keyword string, interest_score long")
    out = loads.stamp_search_snapshot(rows, "2026-01-02").first()
    assert out.country == "TH" and out.interest_score == 7


def test_combined_loads_keep_duplicates_and_silver_reconciles_them(spark):
    from reelpulse.operators import engagement, loads

    row = (dt.date(2026, 1, 1), "p", "l", "GL", "v", 1, 1, 1, dt.datetime(2026, 1, 1, 1))
    later = (dt.date(2026, 1, 1), "p", "l", "GL", "v", 2, 1, 1, dt.datetime(2026, 1, 1, 5))
    a = spark.createDataFrame([row], schemas.ENGAGEMENT_BRONZE)
    b = spark.createDataFrame([row, later], schemas.ENGAGEMENT_BRONZE)
    combined = loads.combine_loads(a, b)
    assert combined.count() == 3
    assert [tuple(r) for r in loads.load_summary(combined).collect()] == [(dt.date(2026, 1, 1), 3)]
    assert [r.view_count for r in engagement.silver_engagement(combined).collect()] == [2]
