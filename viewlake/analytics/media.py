"""Reports on current media performance and on trends over time.

Current-state reports take the latest statistics, such as the gold or silver media table. Trend
reports take the snapshot history, which may contain duplicates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    collect_list,
    datediff,
    desc,
    get,
    inline,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from viewlake.functions import metrics
from viewlake.functions.metrics import total
from viewlake.functions.times import start_of_day
from viewlake.layers.gold import with_media_classes
from viewlake.operators.latest import latest_by_time, top_per_key
from viewlake.operators.sequence import Ordering, with_previous
from viewlake.schemas import SNAPSHOT_KEY

CLASS_NAMES = ["play_rate_class", "hours_class", "engagement_class"]


def media_summary(current: DataFrame) -> DataFrame:
    """Aggregate plays, watch hours, mean play rate and hours per play by media."""
    return (
        current.filter(col("media_id").isNotNull())
        .groupBy("media_id")
        .agg(
            total("play_count").alias("total_plays"),
            total("hours_watched").alias("total_watch_time"),
            avg("play_rate").alias("avg_play_rate"),
        )
        .withColumn(
            "avg_watch_time_per_play", try_divide("total_watch_time", "total_plays")
        )
    )


def _with_engagement_class(statistics: DataFrame) -> DataFrame:
    label = metrics.engagement_class(col("play_count"), col("play_rate"))
    return statistics.withColumn("engagement_class", label)


def media_classification(current: DataFrame) -> DataFrame:
    """Return each media's engagement class with its play count, play rate and watch hours."""
    return _with_engagement_class(
        current.select("media_id", "play_count", "play_rate", "hours_watched")
    )


def account_kpis(current: DataFrame, tracked_media: DataFrame) -> DataFrame:
    """Aggregate KPIs per account and overall (`is_total`). Untracked media have a null account."""
    account_media = current.join(tracked_media, "media_id", "left").withColumn(
        "media", lit(1)
    )
    measures = {
        "media": "media",
        "loads": "load_count",
        "plays": "play_count",
        "hours": "hours_watched",
    }
    accounts = account_media.groupBy("account_id").agg(
        lit(False).alias("is_total"),
        *(total(source).alias(n) for n, source in measures.items()),
    )
    overall = accounts.agg(
        lit(True).alias("is_total"), *(total(n).alias(n) for n in measures)
    )
    return accounts.unionByName(overall, allowMissingColumns=True).select(
        "is_total",
        "account_id",
        *measures,
        try_divide("plays", "loads").alias("plays_per_load"),
        try_divide("hours", "plays").alias("hours_per_play"),
    )


def _daily_deltas(snapshots: DataFrame, delta_cols: dict[str, str]) -> DataFrame:
    """Compute deltas between each media's consecutive end-of-day snapshots.

    Snapshots are deduplicated first, so a window partition has at most one row per calendar day.
    """
    dated = snapshots.withColumn("day", to_date("snapshot_ts"))
    end_of_day = latest_by_time(dated, ["media_id", "day"], "snapshot_ts")
    window = Window.partitionBy("media_id").orderBy("day")
    return end_of_day.select(
        "media_id",
        "day",
        datediff("day", lag("day").over(window)).alias("days_covered"),
        *(
            (col(src) - lag(src).over(window)).alias(name)
            for name, src in delta_cols.items()
        ),
    )


def daily_activity(snapshots: DataFrame) -> DataFrame:
    """Compute the loads, plays and hours gained between consecutive days that have a snapshot."""
    return _daily_deltas(
        snapshots,
        {
            "loads_gained": "load_count",
            "plays_gained": "play_count",
            "hours_gained": "hours_watched",
        },
    )


def play_spikes(
    snapshots: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
    min_gain: int = 20,
    factor: float = 3.0,
) -> DataFrame:
    """Find days on which a media's new plays exceed `factor` times its trailing daily median."""
    with_plays = snapshots.filter(col("play_count").isNotNull())
    gains = _daily_deltas(with_plays, {"plays_gained": "play_count"}).filter(
        "days_covered = 1"
    )
    baseline_window = (
        Window.partitionBy("media_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    days = array_size("baseline")
    gain = col("plays_gained")
    lower, upper = (get("baseline", (n / 2).cast("int")) for n in (days - 1, days))
    return (
        gains.withColumn(
            "baseline", sort_array(collect_list(gain).over(baseline_window))
        )
        .withColumns({"baseline_days": days, "median_gain": (lower + upper) / 2})
        .filter(col("baseline_days") >= min_baseline_days)
        .filter((gain >= min_gain) & (gain > factor * col("median_gain")))
        .drop("baseline", "days_covered")
    )


def _plays_before(day: date) -> Column:
    eligible_ts = when(col("snapshot_ts") < start_of_day(day), col("snapshot_ts"))
    return zeroifnull(max_by("play_count", eligible_ts))


def trending(
    snapshots: DataFrame, tracked_media: DataFrame, as_of: date, top_n: int = 10
) -> DataFrame:
    """Rank each account's top media by week-over-week play growth in the week before `as_of`."""
    latest, week_ago, two_weeks_ago = (
        _plays_before(as_of - timedelta(weeks=n)) for n in range(3)
    )
    growing_media = (
        snapshots.filter(
            col("play_count").isNotNull() & (col("snapshot_ts") < start_of_day(as_of))
        )
        .groupBy("media_id")
        .agg(
            (latest - week_ago).alias("week_plays"),
            (week_ago - two_weeks_ago).alias("previous_week_plays"),
        )
        .withColumn("growth", col("week_plays") - col("previous_week_plays"))
        .filter("week_plays > 0 AND growth > 0")
        .join(tracked_media, "media_id")
    )
    return top_per_key(
        growing_media, ["account_id"], [desc("growth"), "media_id"], top_n
    ).select(
        "account_id", "rank", "media_id", "week_plays", "previous_week_plays", "growth"
    )


def class_transitions(snapshots: DataFrame) -> DataFrame:
    """Return one row per class label that changed between a media's consecutive snapshots."""
    labelled = (
        _with_engagement_class(
            with_media_classes(snapshots.dropDuplicates(SNAPSHOT_KEY))
        )
        .withColumn("labels", struct(*CLASS_NAMES))
        .select(*SNAPSHOT_KEY, "labels")
    )
    transitions = [
        struct(
            lit(name).alias("class_name"),
            col("labels_before")[name].alias("from_label"),
            col("labels")[name].alias("to_label"),
        )
        for name in CLASS_NAMES
    ]
    return (
        with_previous(labelled, Ordering.by_hour(["media_id"], "snapshot_ts"), "labels")
        .select(*SNAPSHOT_KEY, inline(array(*transitions)))
        .filter("from_label <> to_label")
    )
