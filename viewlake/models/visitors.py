"""Visitor behaviour models: return prediction and detection of bots and shared devices."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    timestamp_diff,
    to_date,
    when,
)

from viewlake.analytics.activity import get_keyed_visits
from viewlake.functions.metrics import normalized
from viewlake.functions.times import start_of_day
from viewlake.models.regression import fit_linear_predictor
from viewlake.operators.joins import union_all
from viewlake.session import materialize

# The first two signals indicate a bot; the others indicate a shared kiosk.
SIGNALS = ["peak_daily_visits", "loads_per_day", "emails", "devices"]
# Lower bound on a signal's log spread, for when nearly all visitors have the same value.
_MIN_LOG_SPREAD = math.log(1.75)


def predict_return_probability(
    records: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Predict each known visitor's probability of a new record within the horizon after `cutoff`.

    A logistic regression is trained on the previous horizon, whose labels are known by the cutoff.
    Later records only determine `returned`, which can be used to evaluate the score.
    """
    horizon = timedelta(days=horizon_days)
    is_eligible = col("visitor_key").isNotNull() & (
        col("batch_ts") < start_of_day(cutoff + horizon)
    )
    training_features = _aggregate_visit_features(cutoff - horizon, horizon)
    scoring_features = _aggregate_visit_features(cutoff, horizon)
    visitors = materialize(
        records.filter(is_eligible)
        .groupBy("visitor_key", to_date("batch_ts"))
        .agg(F.max("batch_ts").alias("seen_at"))
        .groupBy("visitor_key")
        .agg(training_features.alias("past"), scoring_features.alias("now")),
        "visitor-habits",
    )
    # Merge identical features into weighted examples so training cost doesn't grow per visitor.
    examples = (
        visitors.select("past.*")
        .filter("days > 0")
        .groupBy("idle_hours", "span_days", "days", "recent_days")
        .agg(
            avg(col("returned").cast("int")).alias("rate"), count("*").alias("visitors")
        )
    )
    idle_days = col("idle_hours") / 24
    features = [
        log1p(idle_days),
        least(idle_days / horizon_days, lit(2.0)),
        log("days"),
        log1p("recent_days"),
        log1p("span_days"),
    ]
    log_odds = fit_linear_predictor(
        materialize(examples, "examples"),
        features,
        col("rate"),
        col("visitors"),
        "binomial",
    )
    score = lit(0.5) if log_odds is None else 1 / (1 + exp(-log_odds))
    return (
        visitors.select("visitor_key", "now.*")
        .filter("days > 0")
        .select("visitor_key", "last_seen", "returned", score.alias("return_score"))
    )


def _aggregate_visit_features(as_of: date, horizon: timedelta) -> Column:
    """Aggregate a visitor's active days into features known at `as_of` and a `returned` label."""
    seen_at = col("seen_at")
    start = start_of_day(as_of)
    prior_seen_at = when(seen_at < start, seen_at)
    return struct(
        F.max(prior_seen_at).alias("last_seen"),
        timestamp_diff("HOUR", F.max(prior_seen_at), start).alias("idle_hours"),
        datediff(F.max(prior_seen_at), F.min(prior_seen_at)).alias("span_days"),
        count(prior_seen_at).alias("days"),
        count_if(prior_seen_at >= start_of_day(as_of - horizon)).alias("recent_days"),
        bool_or((seen_at >= start) & (seen_at < start_of_day(as_of + horizon))).alias(
            "returned"
        ),
    )


def behaviour_signals(records: DataFrame) -> DataFrame:
    """Compute each visitor's peak daily visits, loads per day, and distinct emails and devices."""
    visits = get_keyed_visits(records)
    daily = visits.groupBy("visitor_key", "day").agg(
        count_distinct("last_active_at").alias("visits"),
        F.max("load_count").alias("loads"),
        to_date(F.min("created_at")).alias("created"),
    )
    device = concat(normalized("platform"), lit("/"), normalized("browser"))
    traits = (
        visits.select(
            "visitor_key", normalized("email").alias("email"), device.alias("device")
        )
        .unpivot("visitor_key", ["email", "device"], "trait", "value")
        .dropna()
        .distinct()
    )
    lifetime_days = datediff(F.max("day"), least(F.min("created"), F.min("day"))) + 1
    return (
        union_all([daily, traits])
        .groupBy("visitor_key")
        .agg(
            F.max("visits").alias("peak_daily_visits"),
            (F.max("loads") / lifetime_days).alias("loads_per_day"),
            count_if(col("trait") == "email").alias("emails"),
            count_if(col("trait") == "device").alias("devices"),
        )
    )


def detect_automated_visitors(
    records: DataFrame, tail_probability: float = 1e-4
) -> DataFrame:
    """Flag visitors with a signal value that under `tail_probability` of humans would reach.

    There are no labels, so thresholds are estimated from the data: a power-law tail is fitted
    to each signal's median and 90th percentile, which are robust as long as bots make up under
    10% of visitor keys. `automation_score` is 0 for a typical visitor and 1 at the threshold, and
    `reason` names a flagged visitor's strongest signal.
    """
    signals = materialize(behaviour_signals(records), "visitor-signals")
    log_signals = {name: log(greatest(name, lit(1))) for name in SIGNALS}
    percentiles = signals.agg(
        *(percentile_approx(v, [0.5, 0.9]) for v in log_signals.values())
    ).first()
    spread_multiplier = math.log(0.5 / tail_probability) / math.log(0.5 / 0.1)
    scores = []
    for (name, log_signal), signal_percentiles in zip(log_signals.items(), percentiles):
        median, p90 = signal_percentiles or (0.0, 0.0)
        score = (log_signal - median) / (
            max(p90 - median, _MIN_LOG_SPREAD) * spread_multiplier
        )
        scores.append(struct(score.alias("score"), lit(name).alias("signal")))
    is_automated = col("strongest.score") >= 1
    return signals.withColumn("strongest", greatest(*scores)).select(
        *signals.columns,
        greatest("strongest.score", lit(0.0)).alias("automation_score"),
        is_automated.alias("is_automated"),
        when(is_automated, col("strongest.signal")).alias("reason"),
    )


def exclude_automated_visitors(
    visitors: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Keep visitors that `detect_automated_visitors` classified as human. Null keys are dropped."""
    return visitors.join(
        predictions.filter("NOT is_automated"), "visitor_key", "left_semi"
    )
