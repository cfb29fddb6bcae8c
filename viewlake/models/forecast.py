"""Forecasting of next week's plays for each media."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    expm1,
    greatest,
    lag,
    lit,
    log1p,
    row_number,
)

from viewlake.models.regression import fit_linear_predictor
from viewlake.operators.latest import latest_per_key_weekly
from viewlake.session import materialize

# Number of lagged weekly gains used as features.
_LAGS = 4


def forecast_plays(
    snapshots: DataFrame, cutoff: date, training_weeks: int = 8
) -> DataFrame:
    """Forecast plays for the week from `cutoff`, with prior-week and, once known, actual plays.

    A single log-scale regression over the whole catalogue predicts each week's gain from the
    preceding weeks. It is trained on weeks that ended by the cutoff, so later snapshots
    only affect `actual_plays`.
    """
    training_start = cutoff - timedelta(weeks=training_weeks)
    gains = materialize(
        _weekly_gains(snapshots, training_start, cutoff), "weekly-plays"
    )
    log_plays = fit_linear_predictor(
        gains.filter(col("as_of") < cutoff),
        _build_features(),
        log1p("gain_0"),
        lit(1),
        "gaussian",
    )
    forecast = col("gain_1") if log_plays is None else expm1(log_plays)
    return gains.filter(col("as_of") == cutoff).select(
        "media_id",
        col("gain_1").alias("last_week_plays"),
        col("gain_0").alias("actual_plays"),
        greatest(forecast, lit(0.0)).alias("forecast_plays"),
    )


def _weekly_gains(snapshots: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Compute play gains per media and `as_of`: `gain_0` is next week, `gain_1` last week, etc."""
    counts = snapshots.select("media_id", "snapshot_ts", "play_count").dropna(
        subset="play_count"
    )
    start = first_date - timedelta(weeks=_LAGS)
    end = last_date + timedelta(weeks=1)
    weekly = latest_per_key_weekly(counts, ["media_id"], "snapshot_ts", start, end)
    media_window = Window.partitionBy("media_id").orderBy("as_of")

    def lag_plays(weeks_ago: int) -> Column:
        return lag("play_count", weeks_ago, 0).over(media_window)

    gains = {
        f"gain_{n}": greatest(lag_plays(n - 1) - lag_plays(n), lit(0))
        for n in range(_LAGS + 1)
    }
    return weekly.withColumns(
        {**gains, "weeks_known": row_number().over(media_window)}
    ).filter(col("as_of").between(first_date, last_date))


def _build_features() -> list[Column]:
    features = [log1p(f"gain_{n}") for n in range(1, _LAGS + 1)]
    features.append(log1p(greatest("play_count", lit(0))))
    features.append(log1p(datediff("as_of", "snapshot_ts")))
    # A media's first gain covers a partial week or its full history, so it gets its own weight.
    for week in (1, 2):
        is_first = (col("weeks_known") == week).cast("double")
        features += [is_first, is_first * log1p(f"gain_{week}")]
    return features
