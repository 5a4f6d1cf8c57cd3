"""Pairing-level analytics over the gold engagement fact.

The fact holds one row per day, pairing, label and genre, so windows
partitioned by pairing stay bounded by the length of the history, however
many raw loads a popular pairing produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.engagement import gold_order, pairing_day_totals
from reelpulse.operators.snapshots import first_rows, latest_row

FACT_KEYS = ("snapshot_date", "pairing_id", "label_id", "genre")
MAX_LAG_DAYS = 7


def latest_pairing_rows(fact: DataFrame) -> DataFrame:
    """Each non-null pairing's last fact row in (snapshot_date, label_id, genre) order.

    "Last with nulls first" is the greatest with nulls smallest, which is how
    structs compare, so this is one pre-aggregating ``max(struct)``.
    """
    rest = [c for c in fact.columns if c not in ("pairing_id", "snapshot_date", "label_id", "genre")]
    return latest_row(
        fact.where(F.col("pairing_id").isNotNull()),
        ["pairing_id"],
        ["snapshot_date", "label_id", "genre"],
        rest,
    )


def top_pairings_per_label(fact: DataFrame, n: int = 4) -> DataFrame:
    """The ``n`` pairings with most views per label, by each pairing's latest row."""
    latest = latest_pairing_rows(fact)
    ranked = first_rows(
        latest,
        ["label_id"],
        [F.col("total_views").desc_nulls_last(), F.col("pairing_id").asc()],
        n,
    )
    return ranked.select("label_id", "rank", "pairing_id", "snapshot_date", "genre", "total_views")


def daily_leaders(fact: DataFrame, delta: str, total: str, n: int = 10) -> DataFrame:
    """Per snapshot date, the ``n`` rows with the largest ``delta`` (ties by keys, nulls first)."""
    rows = fact.where(F.col("snapshot_date").isNotNull() & F.col(delta).isNotNull())
    ranked = first_rows(
        rows,
        ["snapshot_date"],
        [F.col(delta).desc()] + [F.col(c).asc_nulls_first() for c in ("pairing_id", "label_id", "genre")],
        n,
    )
    return ranked.select("snapshot_date", "rank", "pairing_id", "label_id", "genre", delta, total)


def engagement_rate(fact: DataFrame) -> DataFrame:
    """(likes + comments) / views per fact row; null when a total is null or views are 0."""
    views = F.col("total_views")
    rate = F.when(views != 0, (F.col("total_likes") + F.col("total_comments")).cast("double") / views.cast("double"))
    return fact.select(*FACT_KEYS, rate.alias("engagement_rate"))


def view_velocity(fact: DataFrame) -> DataFrame:
    """Days since the pairing's previous row and view growth per elapsed day."""
    w = Window.partitionBy("pairing_id").orderBy(*gold_order())
    days = F.datediff(F.col("snapshot_date"), F.lag("snapshot_date").over(w)).cast("int")
    out = fact.withColumn("days_since_previous", days)
    per_day = F.when(
        F.col("days_since_previous") != 0,
        F.col("views_delta_1d").cast("double") / F.col("days_since_previous").cast("double"),
    )
    return out.select(*FACT_KEYS, "days_since_previous", per_day.alias("views_per_day"))


def rolling_growth(fact: DataFrame, days: int = 7) -> DataFrame:
    """Sum of the pairing's deltas over the trailing ``days`` calendar days, per fact row.

    A range frame over the day number includes every row of those days
    (other labels or genres too); sums skip nulls.
    """
    w = Window.partitionBy("pairing_id").orderBy(F.unix_date("snapshot_date")).rangeBetween(-(days - 1), 0)
    dated = F.col("snapshot_date").isNotNull()
    return fact.select(
        *FACT_KEYS,
        F.when(dated, F.sum("views_delta_1d").over(w)).alias("views_growth_7d"),
        F.when(dated, F.sum("comments_delta_1d").over(w)).alias("comments_growth_7d"),
    )


def calendar_gaps(fact: DataFrame) -> DataFrame:
    """Runs of missing calendar days between each pairing's first and last snapshot."""
    days = fact.where(F.col("pairing_id").isNotNull() & F.col("snapshot_date").isNotNull()).select(
        "pairing_id", "snapshot_date"
    ).distinct()
    w = Window.partitionBy("pairing_id").orderBy("snapshot_date")
    prev = F.lag("snapshot_date").over(w)
    with_prev = days.withColumn("_prev", prev).where(F.datediff("snapshot_date", "_prev") > 1)
    return with_prev.select(
        "pairing_id",
        F.date_add("_prev", 1).alias("gap_start"),
        F.date_sub("snapshot_date", 1).alias("gap_end"),
        (F.datediff("snapshot_date", "_prev") - 1).cast("int").alias("gap_days"),
    )


def gap_filled_totals(fact: DataFrame) -> DataFrame:
    """Every calendar day from each pairing's first to last date, missing days carrying the last known totals.

    Each observed day expands to itself and the missing days up to the next
    observed one (a lead window), so the calendar is built without a join.
    """
    cols = ("total_views", "total_likes", "total_comments")
    daily = pairing_day_totals(fact, cols)
    w = Window.partitionBy("pairing_id").orderBy("snapshot_date")
    until = F.coalesce(F.date_sub(F.lead("snapshot_date").over(w), 1), F.col("snapshot_date"))
    expanded = daily.withColumn("_until", until).select(
        "pairing_id",
        F.col("snapshot_date").alias("_observed"),
        *cols,
        F.explode(F.sequence(F.col("snapshot_date"), F.col("_until"))).alias("snapshot_date"),
    )
    return expanded.select(
        "pairing_id",
        "snapshot_date",
        *cols,
        (F.col("snapshot_date") != F.col("_observed")).alias("filled"),
    )


def weekly_rollup(fact: DataFrame) -> DataFrame:
    """Per pairing and Monday-started week: totals of the week's last day and change since the previous week."""
    daily = pairing_day_totals(fact).withColumn("week_start", F.trunc("snapshot_date", "week"))
    last_day = latest_row(daily, ["pairing_id", "week_start"], ["snapshot_date"], ["total_views", "total_comments"])
    w = Window.partitionBy("pairing_id").orderBy("week_start")
    return last_day.select(
        "pairing_id",
        "week_start",
        F.col("snapshot_date").alias("last_snapshot_date"),
        "total_views",
        "total_comments",
        (F.col("total_views") - F.lag("total_views").over(w)).alias("views_change"),
        (F.col("total_comments") - F.lag("total_comments").over(w)).alias("comments_change"),
    )


def one_day_deltas(daily: DataFrame, value: str) -> DataFrame:
    """``value(d) - value(d-1)`` for days d where both days exist with non-null values.

    One window pass over the pairing's days: the previous row counts only
    when it is exactly the day before, so a gap never produces a delta.
    """
    rows = daily.where(F.col(value).isNotNull())
    w = Window.partitionBy("pairing_id").orderBy("snapshot_date")
    adjacent = F.datediff("snapshot_date", F.lag("snapshot_date").over(w)) == 1
    return rows.select(
        "pairing_id",
        "snapshot_date",
        F.when(adjacent, F.col(value) - F.lag(value).over(w)).alias(f"{value}_delta"),
    ).where(F.col(f"{value}_delta").isNotNull())


def _lagged_pairs(lead: DataFrame, follower: DataFrame, keys: list[str], lead_col: str, follow_col: str) -> DataFrame:
    """Pairs (lead on d, follower on d+k) for k = 0..7, as an equi-join on the shifted day."""
    shifted = lead.select(
        *keys,
        "snapshot_date",
        lead_col,
        F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG_DAYS))).alias("lag_days"),
    ).withColumn("_target", F.date_add("snapshot_date", F.col("lag_days")))
    target = follower.select("pairing_id", F.col("snapshot_date").alias("_target"), follow_col)
    return shifted.join(target, ["pairing_id", "_target"], "inner")


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation; null below three pairs or when either side has zero variance.

    Built from population covariance and variances so that a constant side
    yields null instead of a division by zero.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    vx, vy = F.var_pop(xd), F.var_pop(yd)
    ok = (F.count(F.lit(1)) >= 3) & (vx > 0) & (vy > 0)
    return F.when(ok, F.try_divide(F.covar_pop(xd, yd), F.sqrt(vx * vy)))


def comment_view_lead_lag(fact: DataFrame) -> DataFrame:
    """Per pairing and lag k in 0..7: Pearson correlation of comment growth on d with view growth on d+k.

    One pass over the pairing-day table: a lag window gives both one-day
    deltas, and a look-ahead frame of the next seven calendar days collects
    the view deltas that pair with each day's comment delta, so nothing is
    joined back to itself.
    """
    daily = pairing_day_totals(fact)
    w = Window.partitionBy("pairing_id").orderBy("snapshot_date")
    adjacent = F.datediff("snapshot_date", F.lag("snapshot_date").over(w)) == 1
    deltas = daily.select(
        "pairing_id",
        "snapshot_date",
        F.when(adjacent, F.col("total_comments") - F.lag("total_comments").over(w)).alias("c"),
        F.when(adjacent, F.col("total_views") - F.lag("total_views").over(w)).alias("v"),
    )
    ahead = Window.partitionBy("pairing_id").orderBy(F.unix_date("snapshot_date")).rangeBetween(0, MAX_LAG_DAYS)
    future = F.collect_list(F.when(F.col("v").isNotNull(), F.struct(F.col("snapshot_date").alias("d"), "v"))).over(ahead)
    pairs = (
        deltas.withColumn("_future", future)
        .where(F.col("c").isNotNull())
        .select("pairing_id", "snapshot_date", "c", F.explode("_future").alias("_f"))
        .select(
            "pairing_id",
            F.datediff("_f.d", "snapshot_date").cast("int").alias("lag_days"),
            F.col("c").alias("total_comments_delta"),
            F.col("_f.v").alias("total_views_delta"),
        )
    )
    return pairs.groupBy("pairing_id", "lag_days").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        _correlation("total_comments_delta", "total_views_delta").alias("correlation"),
    )


def search_view_lead_lag(dedup_search: DataFrame, fact: DataFrame) -> DataFrame:
    """Per pairing, keyword and lag k: correlation of the day's interest score with view growth on d+k."""
    scores = (
        dedup_search.where(
            F.col("snapshot_date").isNotNull() & F.col("pairing_id").isNotNull() & F.col("keyword").isNotNull()
        )
        .groupBy("pairing_id", "keyword", "snapshot_date")
        .agg(F.max("interest_score").alias("interest_score"))
        .where(F.col("interest_score").isNotNull())
    )
    views = one_day_deltas(pairing_day_totals(fact, ["total_views"]), "total_views")
    pairs = _lagged_pairs(scores, views, ["pairing_id", "keyword"], "interest_score", "total_views_delta")
    return pairs.groupBy("pairing_id", "keyword", "lag_days").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        _correlation("interest_score", "total_views_delta").alias("correlation"),
    ).select("pairing_id", "keyword", F.col("lag_days").cast("int").alias("lag_days"), "n_pairs", "correlation")


def growth_anomalies(fact: DataFrame, threshold: float = 5.0, min_points: int = 7) -> DataFrame:
    """Rows whose view growth has |robust z| > ``threshold`` against the pairing's own deltas.

    robust z = (delta - median) / (1.4826 * MAD). The exact median is a
    per-pairing aggregate over at most one value per fact row.
    """
    rows = fact.where(F.col("pairing_id").isNotNull() & F.col("views_delta_1d").isNotNull())
    w = Window.partitionBy("pairing_id")
    d = F.col("views_delta_1d").cast("double")
    with_m = rows.withColumn("_m", F.median(d).over(w)).withColumn("_n", F.count(F.lit(1)).over(w))
    with_mad = with_m.withColumn("_mad", F.median(F.abs(d - F.col("_m"))).over(w))
    z = (d - F.col("_m")) / (F.lit(1.4826) * F.col("_mad"))
    return (
        with_mad.where((F.col("_n") >= min_points) & (F.col("_mad") != 0))
        .withColumn("robust_z", z)
        .where(F.abs("robust_z") > threshold)
        .select(*FACT_KEYS, "views_delta_1d", "robust_z")
    )


def label_genre_totals(silver: DataFrame) -> DataFrame:
    """Per day, genre and label: totals counting each video once, and distinct pairings.

    The video's row is the latest-loaded one, then the larger counters;
    rows that tie on all of these carry equal counters, so which pairing
    supplied them does not change the totals. Video winners and distinct
    pairings come from one grouping-sets aggregation, so silver is computed
    once.
    """
    group = ["snapshot_date", "genre", "label_id"]
    winner = F.struct("ingested_at_ict", "view_count", "like_count", "comment_count")
    return two_level_totals(silver, group, "video_id", winner, ["view_count", "like_count", "comment_count"]).select(
        *group,
        F.col("total_view_count").alias("total_views"),
        F.col("total_like_count").alias("total_likes"),
        F.col("total_comment_count").alias("total_comments"),
        "n_videos",
        "n_pairings",
    )


def two_level_totals(rows: DataFrame, group: list[str], item: str, winner, summed: list[str]) -> DataFrame:
    """Per ``group``: sums of ``summed`` over one winning row per ``item``, item count and distinct pairings.

    Grouping sets (group + item) and (group + pairing_id) are aggregated in a
    single pass (one Expand, one shuffle): the first set picks each item's
    winner with ``max(winner)``, the second enumerates distinct pairings.
    A second aggregate folds both per group.
    """
    keyed = rows.select(*group, item, "pairing_id", winner.alias("_w"))
    sets = keyed.groupingSets([[*group, item], [*group, "pairing_id"]], *group, item, "pairing_id").agg(
        F.max("_w").alias("_w"), F.grouping_id().alias("_gid")
    )
    is_item = F.col("_gid") == 1
    is_pairing = (F.col("_gid") == 2) & F.col("pairing_id").isNotNull()
    return sets.groupBy(*group).agg(
        *[F.sum(F.when(is_item, F.col(f"_w.{c}"))).alias(f"total_{c}") for c in summed],
        F.count_if(is_item).alias("n_videos"),
        F.count_if(is_pairing).alias("n_pairings"),
    )


def label_view_share(label_totals: DataFrame) -> DataFrame:
    """Each label's share of its (day, genre) views."""
    w = Window.partitionBy("snapshot_date", "genre")
    total = F.sum("total_views").over(w)
    share = F.when(total != 0, F.col("total_views").cast("double") / total.cast("double"))
    return label_totals.select("snapshot_date", "genre", "label_id", "total_views", share.alias("view_share"))


def interest_beside_engagement(dedup_search: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows beside de-duplicated search rows of the same day and pairing (inner)."""
    f = fact.where(F.col("snapshot_date").isNotNull() & F.col("pairing_id").isNotNull())
    s = dedup_search.where(F.col("snapshot_date").isNotNull() & F.col("pairing_id").isNotNull()).select(
        "snapshot_date", "pairing_id", "keyword", "country", "interest_score"
    )
    return f.join(s, ["snapshot_date", "pairing_id"], "inner").select(
        "snapshot_date",
        "pairing_id",
        "label_id",
        "genre",
        "keyword",
        "country",
        "interest_score",
        "total_views",
        "views_delta_1d",
        "comments_delta_1d",
    )


def approx_growth_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day and label: row count and approximate 50/90/99th percentiles of view growth.

    ``percentile_approx`` keeps a bounded summary per group, whose rank error
    is at most n / accuracy, and returns values that occur in the group.
    """
    rows = fact.where(F.col("views_delta_1d").isNotNull())
    q = F.percentile_approx("views_delta_1d", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("snapshot_date", "label_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "snapshot_date",
        "label_id",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def calendar_dimension(fact: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last snapshot, with date parts and coverage.

    ``n_pairings`` counts pairings with a fact row that day, so days the
    feed missed entirely show 0.
    """
    dated = fact.where(F.col("snapshot_date").isNotNull())
    per_day = dated.groupBy("snapshot_date").agg(F.count_distinct("pairing_id").alias("n_pairings"))
    w = Window.orderBy("snapshot_date")
    until = F.coalesce(F.date_sub(F.lead("snapshot_date").over(w), 1), F.col("snapshot_date"))
    expanded = per_day.withColumn("_until", until).select(
        F.col("snapshot_date").alias("_observed"),
        "n_pairings",
        F.explode(F.sequence(F.col("snapshot_date"), F.col("_until"))).alias("calendar_date"),
    )
    d = F.col("calendar_date")
    return expanded.select(
        "calendar_date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("iso_week"),
        F.trunc(d, "week").alias("week_start"),
        ((F.dayofweek(d) + 5) % 7 + 1).alias("iso_day_of_week"),
        (F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
        F.when(d == F.col("_observed"), F.col("n_pairings")).otherwise(F.lit(0).cast("bigint")).alias("n_pairings"),
    )


def label_growth(label_totals: DataFrame) -> DataFrame:
    """Per genre and label: views and comments growth since the label's previous observed day.

    Label totals count a shared video once, so this growth is not the sum
    of the pairings' growth.
    """
    rows = label_totals.where(F.col("snapshot_date").isNotNull())
    w = Window.partitionBy("genre", "label_id").orderBy("snapshot_date")
    return rows.select(
        "snapshot_date",
        "genre",
        "label_id",
        "total_views",
        "total_comments",
        F.datediff("snapshot_date", F.lag("snapshot_date").over(w)).cast("int").alias("days_since_previous"),
        (F.col("total_views") - F.lag("total_views").over(w)).alias("views_growth"),
        (F.col("total_comments") - F.lag("total_comments").over(w)).alias("comments_growth"),
    )


def growth_streaks(fact: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive calendar days on which a pairing's views grew.

    A growth day has a one-day view delta above zero (the day and the one
    before both observed). Consecutive growth days share ``day - rank``, so
    each run is one group (gaps and islands), found with a window and one
    aggregate.
    """
    grew = one_day_deltas(pairing_day_totals(fact, ["total_views"]), "total_views").where(
        F.col("total_views_delta") > 0
    )
    w = Window.partitionBy("pairing_id").orderBy("snapshot_date")
    islands = grew.withColumn("_island", F.date_sub("snapshot_date", F.row_number().over(w)))
    runs = islands.groupBy("pairing_id", "_island").agg(
        F.min("snapshot_date").alias("streak_start"),
        F.max("snapshot_date").alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("streak_days"),
        F.sum("total_views_delta").alias("views_gained"),
    )
    return runs.where(F.col("streak_days") >= min_days).select(
        "pairing_id", "streak_start", "streak_end", "streak_days", "views_gained"
    )
