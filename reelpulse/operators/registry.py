"""The pairing registry as dimension tables, and what derives from it.

The registry lists tracked pairings in a significant order (``registry_pos``)
with their label, genre, artists, search keyword and video list. Operators
here validate it, expand the lists, plan statistics requests and resolve
which pairing owns each search keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.text import clean_artist, pairing_keyword

# Largest number of video ids the statistics service accepts per request.
MAX_IDS_PER_REQUEST = 50


def require_unique_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Pass ``df`` through, failing the job if ``key`` is null or repeated.

    The number of offending keys is a scalar subquery over the whole table
    (a pre-aggregating count per key), and every row passes through a filter
    that raises when it is positive. Because the subquery is planned on its
    own, filters that a later join infers (such as ``key IS NOT NULL``) can
    never remove the offending rows before they are counted.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    offending = per_key.where(F.col(key).isNull() | (F.col("_rows") > 1)).select(F.count(F.lit(1))).scalar()
    message = f"{what}: {key} is null or appears more than once"
    return df.where(F.when(offending > 0, F.raise_error(F.lit(message))).otherwise(F.lit(True)))


def validated_pairings(pairings: DataFrame) -> DataFrame:
    """The registry, failing the job on a null or repeated ``pairing_id``."""
    return require_unique_key(pairings, "pairing_id", "pairing_registry")


def validated_labels(labels: DataFrame) -> DataFrame:
    """The label list, failing the job on a null or repeated ``label_id``."""
    return require_unique_key(labels, "label_id", "studio_labels")


def registry_with_labels(pairings: DataFrame, labels: DataFrame) -> DataFrame:
    """Validated registry rows, unchanged, with the exactly matching ``label_name``.

    Unknown labels (another case, or not listed) give a null name; they are
    reported by the relationship audit, not rejected.
    """
    names = validated_labels(labels).select("label_id", "label_name")
    return validated_pairings(pairings).join(names, "label_id", "left").select(
        *pairings.columns, "label_name"
    )


def pairing_videos(pairings: DataFrame) -> DataFrame:
    """One row per list element: registry_pos, pairing_id, 0-based pos, video_id.

    Null and empty lists give no rows; repeats give one row each.
    """
    return pairings.select(
        "registry_pos",
        "pairing_id",
        F.posexplode("youtube_video_ids").alias("pos", "video_id"),
    )


def video_id_batches(pairings: DataFrame, size: int = MAX_IDS_PER_REQUEST) -> DataFrame:
    """Cut each pairing's list, in order, into comma-joined groups of at most ``size``.

    A group never spans two pairings; a null element is written as empty text.
    """
    ids = F.col("youtube_video_ids")
    n = F.size(ids)
    return (
        pairings.where(n > 0)
        .select(
            "registry_pos",
            "pairing_id",
            ids.alias("ids_list"),
            F.explode(F.sequence(F.lit(0), F.floor((n - 1) / size).cast("int"))).alias("batch_no"),
        )
        .withColumn("group", F.slice("ids_list", F.col("batch_no") * size + 1, size))
        .select(
            "registry_pos",
            "pairing_id",
            F.col("batch_no").cast("int").alias("batch_no"),
            F.array_join("group", ",", "").alias("ids"),
            F.size("group").cast("int").alias("n_ids"),
        )
    )


def keyword_claims(pairings: DataFrame) -> DataFrame:
    """Every registry row's keyword claim (rows whose keyword is null claim nothing)."""
    return pairings.select(
        "registry_pos",
        "pairing_id",
        "label_id",
        "genre",
        pairing_keyword().alias("keyword"),
    ).where(F.col("keyword").isNotNull())


def keyword_owners(pairings: DataFrame) -> DataFrame:
    """One row per keyword: the claiming pairing with the greatest ``registry_pos``.

    Keywords compare exactly (case, spaces, Unicode form). The registry is
    validated first, so a repeated pairing fails the job instead of
    attributing scores twice.
    """
    claims = keyword_claims(validated_pairings(pairings))
    winner = F.max_by(F.struct("pairing_id", "label_id", "genre"), "registry_pos").alias("w")
    return claims.groupBy("keyword").agg(winner).select(
        "keyword", "w.pairing_id", "w.label_id", "w.genre"
    )


def keyword_collisions(pairings: DataFrame) -> DataFrame:
    """Keywords claimed by two or more registry rows, with the winner and the losers.

    Losers are listed in ascending registry order. The claimant list is the
    output itself, so it is built once per colliding keyword.
    """
    claims = keyword_claims(pairings)
    agg = claims.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("n_pairings"),
        F.max_by("pairing_id", "registry_pos").alias("winner_pairing_id"),
        F.max("registry_pos").alias("_top"),
        F.sort_array(F.collect_list(F.struct("registry_pos", "pairing_id"))).alias("_claims"),
    )
    return agg.where(F.col("n_pairings") >= 2).select(
        "keyword",
        "n_pairings",
        "winner_pairing_id",
        F.transform(
            F.filter("_claims", lambda c: c["registry_pos"] != F.col("_top")),
            lambda c: c["pairing_id"],
        ).alias("losing_pairing_ids"),
    )


def shared_videos(pairings: DataFrame) -> DataFrame:
    """Videos listed by two or more distinct pairings, with those pairings and their labels."""
    links = pairings.where(F.col("pairing_id").isNotNull()).select(
        "pairing_id", "label_id", F.explode("youtube_video_ids").alias("video_id")
    ).where(F.col("video_id").isNotNull())
    agg = links.groupBy("video_id").agg(
        F.count_distinct("pairing_id").alias("n_pairings"),
        F.sort_array(F.collect_set("pairing_id")).alias("pairing_ids"),
        F.count_distinct("label_id").alias("n_labels"),
    )
    return agg.where(F.col("n_pairings") >= 2).select("video_id", "n_pairings", "pairing_ids", "n_labels")


def artist_pairings(pairings: DataFrame) -> DataFrame:
    """Distinct (artist, pairing_id): each pairing under both of its cleaned artist names."""
    return (
        pairings.select(
            "pairing_id",
            F.explode(F.array(clean_artist("artist_1"), clean_artist("artist_2"))).alias("artist"),
        )
        .where(F.col("artist").isNotNull() & F.col("pairing_id").isNotNull())
        .distinct()
    )


def label_roster(pairings: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label (listed or used by the registry): pairings by genre, with videos, distinct videos."""
    per_row = pairings.select(
        "label_id",
        "genre",
        (F.size("youtube_video_ids") > 0).alias("has_videos"),
    )
    counts = per_row.groupBy("label_id").agg(
        F.count(F.lit(1)).alias("n_pairings"),
        F.count_if(F.col("genre") == "GL").alias("n_gl"),
        F.count_if(F.col("genre") == "BL").alias("n_bl"),
        F.count_if(F.coalesce("has_videos", F.lit(False))).alias("n_with_videos"),
    )
    videos = (
        pairings.select("label_id", F.explode("youtube_video_ids").alias("video_id"))
        .groupBy("label_id")
        .agg(F.count_distinct("video_id").alias("n_videos"))
    )
    all_labels = labels.select("label_id").union(pairings.select("label_id")).distinct()
    names = labels.select(F.col("label_id").alias("_lid"), "label_name")
    out = (
        all_labels.join(counts, all_labels["label_id"].eqNullSafe(counts["label_id"]), "left")
        .drop(counts["label_id"])
        .join(videos, all_labels["label_id"].eqNullSafe(videos["label_id"]), "left")
        .drop(videos["label_id"])
        .join(names, all_labels["label_id"] == names["_lid"], "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        all_labels["label_id"],
        "label_name",
        *[F.coalesce(c, zero).alias(c) for c in ("n_pairings", "n_gl", "n_bl", "n_with_videos", "n_videos")],
    )
