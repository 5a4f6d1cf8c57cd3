"""Fixed schemas of every stored table.

Bronze tables are append-only and are always read and written under these
schemas, never inferred. Every column is nullable: null keys are audited
downstream, not rejected at load time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The four dimension columns that lead every engagement and search table.
DIMENSIONS = ("snapshot_date", "pairing_id", "label_id", "genre")

ENGAGEMENT_BRONZE = _struct(
    ("snapshot_date", DateType()),
    ("pairing_id", StringType()),
    ("label_id", StringType()),
    ("genre", StringType()),
    ("video_id", StringType()),
    ("view_count", LongType()),
    ("like_count", LongType()),
    ("comment_count", LongType()),
    ("ingested_at", TimestampType()),
)

SEARCH_BRONZE = _struct(
    ("snapshot_date", DateType()),
    ("pairing_id", StringType()),
    ("label_id", StringType()),
    ("genre", StringType()),
    ("keyword", StringType()),
    ("country", StringType()),
    ("interest_score", LongType()),
    ("ingested_at", TimestampType()),
)

SILVER_ENGAGEMENT = _struct(
    ("snapshot_date", DateType()),
    ("pairing_id", StringType()),
    ("label_id", StringType()),
    ("genre", StringType()),
    ("video_id", StringType()),
    ("view_count", LongType()),
    ("like_count", LongType()),
    ("comment_count", LongType()),
    ("ingested_at_ict", TimestampNTZType()),
)

CONTENT_ENGAGEMENT_FACT = _struct(
    ("snapshot_date", DateType()),
    ("pairing_id", StringType()),
    ("label_id", StringType()),
    ("genre", StringType()),
    ("total_views", LongType()),
    ("total_likes", LongType()),
    ("total_comments", LongType()),
    ("views_delta_1d", LongType()),
    ("comments_delta_1d", LongType()),
)

STUDIO_LABELS = _struct(
    ("label_id", StringType()),
    ("label_name", StringType()),
    ("has_mascot_program", BooleanType()),
    ("mascot_note", StringType()),
)

PAIRING_REGISTRY = _struct(
    ("registry_pos", LongType()),
    ("pairing_id", StringType()),
    ("label_id", StringType()),
    ("genre", StringType()),
    ("artist_1", StringType()),
    ("artist_2", StringType()),
    ("trend_keyword", StringType()),
    ("series", StringType()),
    ("youtube_video_ids", ArrayType(StringType())),
)

VIDEO_RESPONSES = _struct(
    ("request_id", LongType()),
    ("run_id", LongType()),
    ("snapshot_date", DateType()),
    ("pairing_id", StringType()),
    ("batch_no", IntegerType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

INTEREST_POINTS = _struct(
    ("run_id", LongType()),
    ("snapshot_date", DateType()),
    ("fetched_at", TimestampType()),
    ("point_ts", TimestampType()),
    ("keyword", StringType()),
    ("score", DoubleType()),
)

INTEREST_FRAMES = _struct(
    ("frame_id", LongType()),
    ("run_id", LongType()),
    ("snapshot_date", DateType()),
    ("fetched_at", TimestampType()),
    ("requested", ArrayType(StringType())),
    ("columns", ArrayType(StringType())),
    ("points", ArrayType(_struct(("point_ts", TimestampType()), ("scores", ArrayType(DoubleType()))))),
)

# Shape of a statistics response body: only the three counters are read from
# each item's statistics. Counters stay text so that a value which is not an
# integer can be reported instead of silently nulled (any JSON value is read
# as its text); an absent counter and a JSON null both read as null. The
# corrupt-record column captures bodies that are not a JSON object.
CORRUPT_BODY_COLUMN = "_corrupt_body"
RESPONSE_BODY = StructType(
    [
        StructField(
            "items",
            ArrayType(
                StructType(
                    [
                        StructField("id", StringType(), True),
                        StructField(
                            "statistics",
                            StructType([StructField(k, StringType(), True) for k in ("viewCount", "likeCount", "commentCount")]),
                            True,
                        ),
                    ]
                )
            ),
            True,
        ),
        StructField(CORRUPT_BODY_COLUMN, StringType(), True),
    ]
)

TABLES = {
    "engagement_bronze": ENGAGEMENT_BRONZE,
    "search_bronze": SEARCH_BRONZE,
    "studio_labels": STUDIO_LABELS,
    "pairing_registry": PAIRING_REGISTRY,
    "video_responses": VIDEO_RESPONSES,
    "interest_points": INTEREST_POINTS,
    "interest_frames": INTEREST_FRAMES,
}
