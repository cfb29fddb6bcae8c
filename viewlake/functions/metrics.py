"""Business metrics and classifications. Null inputs match no condition; labels are never null."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    isnan,
    lit,
    nullif,
    to_date,
    trim,
    try_add,
    when,
)

# Inclusive lower bounds of the top two classes for each metric, highest first.
PLAY_RATE_LIMITS = (0.2, 0.1)
HOURS_LIMITS = (500, 100)
FREQUENCY_LIMITS = (5, 2)
# Engagement classes: the play count range for Medium, and the play rate that High must exceed.
MEDIUM_PLAYS = (500, 1000)
HIGH_PLAY_RATE = 0.2
# Recency/frequency segments: maximum recency for Active, and minimum frequency for Infrequent.
ACTIVE_DAYS = 7
LAPSED_FREQUENCY = 3


def _classify_by_thresholds(
    value: Column, limits: tuple[float, float], labels: tuple[str, str, str]
) -> Column:
    upper, lower = limits
    high, medium, low = labels
    return when(value >= upper, high).when(value >= lower, medium).otherwise(low)


def play_rate_class(
    rate: Column, limits: tuple[float, float] = PLAY_RATE_LIMITS
) -> Column:
    """Classify play rate, the fraction of loads that led to a play, as High, Medium or Low."""
    return _classify_by_thresholds(rate, limits, ("High", "Medium", "Low"))


def hours_class(hours: Column, limits: tuple[float, float] = HOURS_LIMITS) -> Column:
    """Classify hours watched as High, Medium or Low."""
    return _classify_by_thresholds(hours, limits, ("High", "Medium", "Low"))


def visitor_segment(
    visits: Column, limits: tuple[int, int] = FREQUENCY_LIMITS
) -> Column:
    """Classify a visitor as Frequent, Occasional or Rare by frequency."""
    return _classify_by_thresholds(visits, limits, ("Frequent", "Occasional", "Rare"))


def engagement_class(
    plays: Column,
    rate: Column,
    medium_plays: tuple[int, int] = MEDIUM_PLAYS,
    high_rate: float = HIGH_PLAY_RATE,
) -> Column:
    """Classify engagement. Plays above the medium range are High at a high rate, otherwise Low."""
    min_plays, max_plays = medium_plays
    return (
        when((plays > max_plays) & (rate > high_rate) & ~isnan(rate), "High Engagement")
        .when(plays.between(min_plays, max_plays), "Medium Engagement")
        .otherwise("Low Engagement")
    )


def rf_segment(
    recency: Column,
    visits: Column,
    active_days: int = ACTIVE_DAYS,
    lapsed_frequency: int = LAPSED_FREQUENCY,
) -> Column:
    """Classify recent visitors as Active, lapsed regulars as Infrequent and the rest as Dormant."""
    return (
        when(recency <= active_days, "Active")
        .when(visits >= lapsed_frequency, "Infrequent")
        .otherwise("Dormant")
    )


def recency_days(last_active: Column | str, as_of: date) -> Column:
    """Count calendar days from `last_active` to `as_of`; negative for dates after `as_of`."""
    return datediff(lit(as_of), to_date(last_active))


def frequency(loads: Column | str, plays: Column | str) -> Column:
    """Return loads plus plays, or null if either is null."""
    return try_add(loads, plays)


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def normalized(text: Column | str) -> Column:
    """Trim and lowercase an email or name, returning null if the result is empty."""
    return F.lower(nullif(trim(text), lit("")))
