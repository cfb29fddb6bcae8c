"""Approximate audience metrics, computed in one pass with only fixed-size sketches shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from viewlake.analytics.activity import get_keyed_visits
from viewlake.layers.silver import flatten_visitors

FREQUENT_FIELDS = ("visitor_key", "email", "org_name", "browser_version")

# 2**14 registers give HyperLogLog a standard error of about 0.8 percent.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def rolling_reach(
    records_df: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct visitors over trailing windows ending on each day with activity.

    Builds one HyperLogLog sketch per day and unions the daily sketches for each window.
    """
    # Hash the keys first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("visitor_key"), _HLL_PRECISION)
    reach_exprs = [
        hll_sketch_estimate(hll_union_agg(when(col("age") < days, col("sketch"))))
        for days in window_days
    ]
    return (
        get_keyed_visits(records_df)
        .groupBy("day")
        .agg(sketch.alias("sketch"))
        .withColumn(
            "end", explode(sequence("day", date_add("day", max(window_days) - 1)))
        )
        .select(col("end").alias("day"), datediff("end", "day").alias("age"), "sketch")
        .groupBy("day")
        .agg(
            F.min("age").alias("idle_days"),
            *(
                reach.alias(f"reach_{days}d")
                for days, reach in zip(window_days, reach_exprs)
            ),
        )
        .filter("idle_days = 0")
        .drop("idle_days")
    )


def audience_quantiles(
    audience: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate recency and frequency quantiles per platform from the gold audience table."""
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        audience.unpivot("platform", ["recency_days", "frequency"], "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("platform", "measure")
        .agg(
            count("*").alias("visitors"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_values(
    records_df: DataFrame,
    fields: Sequence[str] = FREQUENT_FIELDS,
    min_support: float = 0.01,
) -> DataFrame:
    """Find values that account for at least `min_support` of a field's non-null rows.

    False positives are possible, but none has a share below half of `min_support`.
    A frequent-items sketch with k counters has an error of at most 3.5 / k of the row count. It
    is sized to stay well within the margin on both sides of the 0.75 * `min_support` cutoff.
    """
    num_candidates = math.ceil(2 / min_support)
    num_counters = math.ceil(40 / min_support)
    top_k = expr(f"approx_top_k(value, {num_candidates}, {num_counters})")
    return (
        flatten_visitors(records_df)
        .unpivot([], list(fields), "field", "value")
        .filter(col("value").isNotNull())
        .groupBy("field")
        .agg(top_k.alias("top"), count("*").alias("non_null_rows"))
        .select(
            "field", inline("top").alias("value", "estimated_rows"), "non_null_rows"
        )
        .filter(col("estimated_rows") >= 0.75 * min_support * col("non_null_rows"))
    )
