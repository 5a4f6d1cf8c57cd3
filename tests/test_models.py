"""Ingestion and bronze -> silver -> gold models against their reference SQL."""

import pytest

from reelpulse.plans import models
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (models.silver_engagement, models.SILVER_ENGAGEMENT_SQL),
    (models.content_engagement_fact, models.CONTENT_ENGAGEMENT_FACT_SQL),
    (models.recent_search_interest, models.RECENT_SEARCH_INTEREST_SQL),
    (models.source_not_null_audit, models.SOURCE_NOT_NULL_AUDIT_SQL),
    (models.registry_load, models.REGISTRY_LOAD_SQL),
    (models.search_interest_dedup, models.SEARCH_INTEREST_DEDUP_SQL),
    (models.ingest_search_interest, models.INGEST_SEARCH_INTEREST_SQL),
    (models.resolve_keywords, models.RESOLVE_KEYWORDS_SQL),
    (models.daily_totals, models.DAILY_TOTALS_SQL),
    (models.latest_interest, models.LATEST_INTEREST_SQL),
    (models.ingest_video_engagement, models.INGEST_VIDEO_ENGAGEMENT_SQL),
    (models.parse_video_stats, models.PARSE_VIDEO_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, data, job, sql):
    tables_dir = request.getfixturevalue(data)
    assert_same_rows(job(spark, tables_dir), duck_rows(sql, tables_dir))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_audit_from_bronze_equals_audit_of_built_models(spark, request, data):
    from reelpulse.operators import engagement, quality
    from reelpulse.sources.tables import read_table

    tables_dir = request.getfixturevalue(data)
    bronze = read_table(spark, tables_dir, "engagement_bronze")
    search = read_table(spark, tables_dir, "search_bronze")
    silver = engagement.silver_engagement(bronze)
    built = quality.not_null_audit(
        {
            "engagement_bronze": bronze,
            "search_bronze": search,
            "silver_engagement": silver,
            "content_engagement_fact": engagement.content_engagement(silver),
        }
    )
    derived = quality.not_null_audit_from_bronze(bronze, search)
    assert sorted(built.collect()) == sorted(derived.collect())
