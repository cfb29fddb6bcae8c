"""Media, retention and audience reports over the history in a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewlake.analytics import activity, audience, estimates, media, retention
from viewlake.plans import common
from viewlake.plans.common import AS_OF, HISTORY_CLOCK
from viewlake.schemas import CURVES, MEDIA, VISITORS
from viewlake.sources.inputs import read_input

MONTH_START = date(2025, 9, 1)


def media_performance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare media by plays, watch time, play rate and watch time per play."""
    return media.media_summary(common.read_latest_media(spark, data_dir))


def media_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each media item by engagement."""
    return media.media_classification(common.read_latest_media(spark, data_dir))


def account_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per account and for the whole catalogue."""
    tracked_media_df = read_input(spark, data_dir, "tracked_media")
    return media.account_kpis(
        common.read_latest_media(spark, data_dir), tracked_media_df
    )


def media_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily increases in loads, plays and watch hours per media item."""
    return media.daily_activity(common.history(spark, data_dir, MEDIA))


def media_play_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each media item's daily plays."""
    return media.play_spikes(common.history(spark, data_dir, MEDIA))


def trending_media(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each account's top ten media by week-over-week play growth."""
    tracked_media_df = read_input(spark, data_dir, "tracked_media")
    return media.trending(
        common.history(spark, data_dir, MEDIA), tracked_media_df, as_of
    )


def media_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every engagement class transition for each media item."""
    return media.class_transitions(common.history(spark, data_dir, MEDIA))


def retention_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each video's initial audience retained at each playback quartile."""
    return retention.retention_quartiles(common.read_latest_curves(spark, data_dir))


def drop_off_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three largest per-second drops in views for each video."""
    return retention.drop_off_points(common.read_latest_curves(spark, data_dir))


def rewatch_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequently rewatched segments of each video."""
    return retention.rewatch_hotspots(common.read_latest_curves(spark, data_dir))


def retention_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention benchmarks for short, medium and long videos."""
    return retention.retention_benchmark(common.read_latest_curves(spark, data_dir))


def period_engagement_curve(
    spark: SparkSession, data_dir: str, start: date = MONTH_START, end: date = AS_OF
) -> DataFrame:
    """Compute the views gained at each second of each video between `start` and `end`."""
    return retention.period_curves(common.history(spark, data_dir, CURVES), start, end)


def platform_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor counts and shares by platform."""
    return audience.distribution(common.audience(spark, data_dir), "platform")


def browser_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor counts and shares by browser."""
    return audience.distribution(common.audience(spark, data_dir), "browser")


def rf_segment_distribution(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Count visitors in the Active, Infrequent and Dormant segments."""
    return audience.rf_segment_distribution(common.audience(spark, data_dir, now))


def rf_segment_preview(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Return the first 100 visitors with their recency, frequency and segment."""
    return audience.rf_preview(common.audience(spark, data_dir, now))


def top_visitors(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Return the top ten visitors by loads and plays."""
    return audience.top_visitors(common.audience(spark, data_dir, now))


def rf_quintile_scores(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Score each visitor's recency and frequency by quintile (1-5) across the whole audience."""
    return audience.rf_scores(common.audience(spark, data_dir, now))


def audience_device_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitors, loads and plays over a cube of platform, browser and mobile."""
    return audience.device_cube(common.audience(spark, data_dir))


def visitor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visitor funnel per platform: load, play and email submission."""
    return audience.funnel(common.audience(spark, data_dir))


def org_engagement(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Aggregate identified visitors by organisation."""
    return audience.org_engagement(common.audience(spark, data_dir, now))


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning visitors per day."""
    return activity.daily_active_visitors(common.history(spark, data_dir, VISITORS))


def visitor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new visitors."""
    return activity.cohort_retention(common.history(spark, data_dir, VISITORS))


def rf_segment_migration(
    spark: SparkSession, data_dir: str, start: date = MONTH_START, end: date = AS_OF
) -> DataFrame:
    """Report visitor segment transitions between `start` and `end`."""
    return activity.rf_segment_migration(
        common.history(spark, data_dir, VISITORS), start, end
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor keys that are linked by shared email addresses."""
    return activity.identity_groups(common.history(spark, data_dir, VISITORS))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per day and over the trailing 7 and 28 days."""
    return estimates.rolling_reach(common.history(spark, data_dir, VISITORS))


def approx_audience_quantiles(
    spark: SparkSession, data_dir: str, now: datetime = HISTORY_CLOCK
) -> DataFrame:
    """Estimate recency and frequency quantiles per platform."""
    return estimates.audience_quantiles(common.audience(spark, data_dir, now))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent keys, emails, organisations and browser versions in raw data."""
    return estimates.frequent_values(common.history(spark, data_dir, VISITORS))
