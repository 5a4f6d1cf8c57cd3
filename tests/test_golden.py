"""Hand-made bronze rows with known silver and gold, and properties of the models."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelpulse import schemas
from reelpulse.functions.time import to_local_time
from reelpulse.operators import engagement

D = dt.date
T = dt.datetime

# Made-up loads of one July: replacements, a shared video, gaps, a late load.
GOLDEN_BRONZE = [
    (D(2026, 7, 10), "pa", "la", "GL", "v1", 100, 10, 1, T(2026, 7, 10, 1, 0, 0)),
    (D(2026, 7, 10), "pa", "la", "GL", "v1", 120, 12, 2, T(2026, 7, 10, 18, 30, 0)),
    (D(2026, 7, 10), "pa", "la", "GL", "vs", 1000, 50, 20, T(2026, 7, 10, 1, 0, 1)),
    (D(2026, 7, 10), "pb", "la", "GL", "vs", 1001, 50, 20, T(2026, 7, 10, 1, 0, 2)),
    (D(2026, 7, 11), "pa", "la", "GL", "v1", 150, 15, 5, T(2026, 7, 11, 1, 0, 0)),
    (D(2026, 7, 11), "pa", "la", "GL", "vs", 1100, 55, 26, T(2026, 7, 11, 1, 0, 1)),
    (D(2026, 7, 11), "pb", "la", "GL", "vs", 1100, 55, 26, T(2026, 7, 11, 1, 0, 2)),
    (D(2026, 7, 11), "pb", "la", "GL", "vs", 1090, 55, 0, T(2026, 7, 11, 2, 0, 0)),
    (D(2026, 7, 14), "pa", "la", "GL", "v1", 400, 30, 9, T(2026, 7, 14, 1, 0, 0)),
    (D(2026, 7, 10), "pc", "lb", "GL", "v3", 10, 1, 0, T(2026, 7, 10, 1, 0, 3)),
    (D(2026, 7, 13), "pc", "lb", "GL", "v3", 70, 4, 3, T(2026, 7, 13, 1, 0, 0)),
    (D(2026, 7, 10), "pd", "la", "BL", "v4", 5, 0, 0, T(2026, 7, 12, 9, 0, 0)),
]

GOLDEN_GOLD = [
    (D(2026, 7, 10), "pa", "la", "GL", 1120, 62, 22, None, None),
    (D(2026, 7, 11), "pa", "la", "GL", 1250, 70, 31, 130, 9),
    (D(2026, 7, 14), "pa", "la", "GL", 400, 30, 9, -850, -22),
    (D(2026, 7, 10), "pb", "la", "GL", 1001, 50, 20, None, None),
    (D(2026, 7, 11), "pb", "la", "GL", 1090, 55, 0, 89, -20),
    (D(2026, 7, 10), "pc", "lb", "GL", 10, 1, 0, None, None),
    (D(2026, 7, 13), "pc", "lb", "GL", 70, 4, 3, 60, 3),
    (D(2026, 7, 10), "pd", "la", "BL", 5, 0, 0, None, None),
]


def _bronze(spark, rows):
    return spark.createDataFrame(rows, schemas.ENGAGEMENT_BRONZE)


def test_golden_gold(spark):
    gold = engagement.content_engagement_from_bronze(_bronze(spark, GOLDEN_BRONZE))
    assert sorted(tuple(r) for r in gold.collect()) == sorted(GOLDEN_GOLD)


def test_golden_silver_drops_superseded_loads_and_shows_local_time(spark):
    silver = engagement.silver_engagement(_bronze(spark, GOLDEN_BRONZE)).collect()
    assert len(silver) == 10
    late = [r for r in silver if r.pairing_id == "pa" and r.video_id == "v1" and r.snapshot_date == D(2026, 7, 10)]
    assert late[0].view_count == 120
    assert late[0].ingested_at_ict == T(2026, 7, 11, 1, 30, 0)
    lower = [r for r in silver if r.pairing_id == "pb" and r.snapshot_date == D(2026, 7, 11)]
    assert lower[0].view_count == 1090


def test_equal_load_times_prefer_more_views_and_null_time_loses(spark):
    rows = [
        (D(2026, 7, 1), "p", "l", "GL", "v", 5, 0, 0, T(2026, 7, 1, 1)),
        (D(2026, 7, 1), "p", "l", "GL", "v", 9, 0, 0, T(2026, 7, 1, 1)),
        (D(2026, 7, 2), "p", "l", "GL", "v", 1, 0, 0, None),
        (D(2026, 7, 2), "p", "l", "GL", "v", 0, 0, 0, T(2026, 7, 2, 1)),
    ]
    silver = {r.snapshot_date: r.view_count for r in engagement.silver_engagement(_bronze(spark, rows)).collect()}
    assert silver == {D(2026, 7, 1): 9, D(2026, 7, 2): 0}


def test_all_null_counters_give_null_totals_and_deltas(spark):
    rows = [
        (D(2026, 7, 1), "p", "l", "GL", "v", 5, 1, 1, T(2026, 7, 1, 1)),
        (D(2026, 7, 2), "p", "l", "GL", "v", None, None, None, T(2026, 7, 2, 1)),
        (D(2026, 7, 3), "p", "l", "GL", "v", 8, 1, 1, T(2026, 7, 3, 1)),
    ]
    gold = engagement.content_engagement_from_bronze(_bronze(spark, rows)).orderBy("snapshot_date").collect()
    assert [r.total_views for r in gold] == [5, None, 8]
    assert [r.views_delta_1d for r in gold] == [None, None, None]


def test_label_change_continues_the_series(spark):
    rows = [
        (D(2026, 7, 1), "p", "la", "GL", "v", 5, 0, 0, T(2026, 7, 1, 1)),
        (D(2026, 7, 2), "p", "lb", "GL", "v", 8, 0, 0, T(2026, 7, 2, 1)),
    ]
    gold = engagement.content_engagement_from_bronze(_bronze(spark, rows)).orderBy("snapshot_date").collect()
    assert [r.views_delta_1d for r in gold] == [None, 3]


def test_local_time_is_independent_of_the_session_zone(spark):
    df = spark.createDataFrame([(T(2024, 11, 3, 6, 30),)], "ts timestamp")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            # The instant 2024-11-03 06:30 UTC, built zone-independently.
            instant = df.select(F.timestamp_seconds(F.lit(1730615400)).alias("ts"))
            assert instant.select(to_local_time("ts")).first()[0] == T(2024, 11, 3, 13, 30)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "America/New_York")


_rows = st.lists(
    st.tuples(
        st.sampled_from([D(2026, 7, 1), D(2026, 7, 2), D(2026, 7, 4), None]),
        st.sampled_from(["pa", "pb", None]),
        st.sampled_from(["la", "lb", None]),
        st.sampled_from(["GL", "BL", None]),
        st.sampled_from(["v1", "v2", None]),
        st.one_of(st.none(), st.integers(0, 10**12)),
        st.one_of(st.none(), st.integers(0, 10**6)),
        st.one_of(st.none(), st.integers(0, 10**6)),
        st.one_of(st.none(), st.sampled_from([T(2026, 7, 1, h) for h in (1, 2, 23)])),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=_rows)
def test_silver_ignores_repeats_and_order(spark, rows):
    once = engagement.silver_engagement(_bronze(spark, rows))
    twice = engagement.silver_engagement(_bronze(spark, list(reversed(rows)) + rows).repartition(3))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=_rows)
def test_deltas_telescope_to_last_minus_first(spark, rows):
    gold = engagement.content_engagement_from_bronze(_bronze(spark, rows)).collect()
    by_pairing = {}
    for r in gold:
        by_pairing.setdefault(r.pairing_id, []).append(r)
    for pid, rs in by_pairing.items():
        rs.sort(key=lambda r: tuple((x is not None, x) for x in (r.snapshot_date, r.label_id, r.genre)))
        if all(r.total_views is not None for r in rs):
            assert sum(r.views_delta_1d or 0 for r in rs[1:]) == rs[-1].total_views - rs[0].total_views


_search_rows = st.lists(
    st.tuples(
        st.sampled_from([D(2026, 7, 1), D(2026, 7, 2), None]),
        st.sampled_from(["pa", None]),
        st.sampled_from(["la", "lb", None]),
        st.sampled_from(["GL", None]),
        st.sampled_from(["kw", "Kw", "kw "]),
        st.sampled_from(["TH", None]),
        st.integers(0, 100),
        st.sampled_from([T(2026, 7, 1, h) for h in (1, 2)]),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=_search_rows)
def test_search_dedup_ignores_repeats_and_order(spark, rows):
    from reelpulse.operators import interest

    once = interest.search_interest_dedup(spark.createDataFrame(rows, schemas.SEARCH_BRONZE))
    again = interest.search_interest_dedup(spark.createDataFrame(rows[::-1] + rows, schemas.SEARCH_BRONZE).repartition(3))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    keys = [(r.snapshot_date, r.pairing_id, r.keyword, r.country) for r in once.collect()]
    assert len(keys) == len(set(keys))


_silver_rows = st.lists(
    st.tuples(
        st.sampled_from([D(2026, 7, 1), None]),
        st.sampled_from(["pa", "pb", None]),
        st.sampled_from(["la", None]),
        st.sampled_from(["GL", None]),
        st.sampled_from(["v1", "v2", None]),
        st.one_of(st.none(), st.integers(0, 1000)),
        st.one_of(st.none(), st.integers(0, 10)),
        st.one_of(st.none(), st.integers(0, 10)),
        st.one_of(st.none(), st.sampled_from([T(2026, 7, 1, h) for h in (1, 2)])),
    ),
    min_size=1,
    max_size=20,
)


def _label_totals_by_hand(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[3], r[2]), []).append(r)
    out = []
    for (day, genre, label), rs in groups.items():
        by_video = {}
        for r in rs:
            # Winner: latest load time, then larger counters (nulls lose), then smaller pairing.
            key = tuple((x is not None, x) for x in (r[8], r[5], r[6], r[7]))
            best = by_video.get(r[4])
            if best is None or key > best[0]:
                by_video[r[4]] = (key, r)
        kept = [r for _, r in by_video.values()]

        def total(i):
            vals = [r[i] for r in kept if r[i] is not None]
            return sum(vals) if vals else None

        pairings = {r[1] for r in rs if r[1] is not None}
        out.append((day, genre, label, total(5), total(6), total(7), len(kept), len(pairings)))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=_silver_rows)
def test_label_totals_count_each_video_once(spark, rows):
    from reelpulse.operators import analysis

    silver = spark.createDataFrame(rows, schemas.SILVER_ENGAGEMENT)
    got = [tuple(r) for r in analysis.label_genre_totals(silver).collect()]
    assert sorted(got, key=repr) == sorted(_label_totals_by_hand(rows), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    days=st.lists(
        st.tuples(st.integers(0, 12), st.sampled_from(["pa", "pb"]), st.one_of(st.none(), st.integers(0, 100))),
        min_size=1,
        max_size=12,
        unique_by=lambda t: (t[0], t[1]),
    )
)
def test_gap_fill_carries_the_last_observed_day(spark, days):
    from reelpulse.operators import analysis

    base = D(2026, 7, 1)
    rows = [(base + dt.timedelta(days=d), p, "la", "GL", v, v, v, None, None) for d, p, v in days]
    fact = spark.createDataFrame(rows, schemas.CONTENT_ENGAGEMENT_FACT)
    got = sorted(tuple(r) for r in analysis.gap_filled_totals(fact).collect())
    expected = []
    for p in {p for _, p, _ in days}:
        seen = {d: v for d, q, v in days if q == p}
        last = None
        for d in range(min(seen), max(seen) + 1):
            if d in seen:
                last = seen[d]
            expected.append((p, base + dt.timedelta(days=d), last, last, last, d not in seen))
    assert got == sorted(expected)
