"""Queries that fit and apply models using the history in a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewlake.analytics.audience import top_visitors
from viewlake.models import forecast, shapes, visitors
from viewlake.plans import common
from viewlake.schemas import MEDIA, VISITORS


def retention_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's retention decay rate with an exponential fit."""
    return shapes.fit_exponential_decay(common.read_latest_curves(spark, data_dir))


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video to one of five clusters by retention curve shape."""
    return shapes.cluster_shapes(common.read_latest_curves(spark, data_dir))


def approx_similar_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's five approximate nearest neighbours by retention curve shape."""
    return shapes.find_similar_media(common.read_latest_curves(spark, data_dir))


def media_play_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 9, 24)
) -> DataFrame:
    """Return forecast and actual plays per media item for the week starting at `cutoff`."""
    return forecast.forecast_plays(common.history(spark, data_dir, MEDIA), cutoff)


def visitor_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 9, 3)
) -> DataFrame:
    """Predict each visitor's return probability within four weeks of `cutoff`, with actuals."""
    return visitors.predict_return_probability(
        common.history(spark, data_dir, VISITORS), cutoff
    )


def automated_visitor_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each visitor key behaves like a bot or shared kiosk, with the reason."""
    return visitors.detect_automated_visitors(common.history(spark, data_dir, VISITORS))


def top_human_visitors(
    spark: SparkSession, data_dir: str, now: datetime = common.HISTORY_CLOCK
) -> DataFrame:
    """Return the top ten visitors by loads and plays, excluding bots and kiosks."""
    detections_df = automated_visitor_detection(spark, data_dir)
    return top_visitors(
        visitors.exclude_automated_visitors(
            common.audience(spark, data_dir, now), detections_df
        )
    )
