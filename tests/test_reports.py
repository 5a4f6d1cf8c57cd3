"""Report and analytics jobs against their reference SQL, on regular and odd data."""

import pytest

from reelpulse.plans import reports
from tests.helpers import assert_same_rows, duck_rows

NAMES = [
    "top_pairings_per_label",
    "latest_pairing_totals",
    "daily_growth_leaders",
    "comment_velocity_leaders",
    "engagement_rate_daily",
    "daily_view_velocity",
    "rolling_view_growth_7d",
    "calendar_gap_report",
    "gap_filled_daily_totals",
    "weekly_engagement_rollup",
    "comment_view_lead_lag",
    "search_view_lead_lag",
    "view_growth_anomalies",
    "interest_vs_engagement_daily",
    "label_genre_comparison",
    "label_share_of_views",
    "video_daily_engagement",
    "first_seen_videos",
    "video_lifetime_growth",
    "video_view_milestones",
    "counter_regression_report",
    "artist_daily_engagement",
    "registry_drift",
    "bronze_duplicate_report",
    "bronze_daily_row_counts",
    "bronze_quality_scorecard",
    "late_arrival_report",
    "frequent_bronze_pairings",
    "pairing_freshness",
    "registry_video_coverage",
    "registry_relationship_audit",
    "interest_series_quality",
    "search_coverage_gaps",
    "keyword_interest_trend",
    "pairing_videos",
    "video_id_batches",
    "keyword_collision_report",
    "shared_video_pairings",
    "label_roster_summary",
    "calendar_dimension",
    "label_daily_growth",
    "failed_run_report",
    "ingest_run_summary",
    "catch_up_runs",
    "response_payload_profile",
    "vanished_video_report",
    "franchise_clusters",
    "search_keyword_health",
    "video_growth_leaders",
    "growth_streaks",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, data, name):
    tables_dir = request.getfixturevalue(data)
    job = getattr(reports, name)
    sql = getattr(reports, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, tables_dir), duck_rows(sql, tables_dir), float_tol=1e-6)
