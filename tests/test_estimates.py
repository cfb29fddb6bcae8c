"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.helpers import rows, sql_rows
from viewlake.analytics.estimates import FREQUENT_FIELDS
from viewlake.plans import reports
from viewlake.plans.definitions import load_sql


@pytest.fixture(params=["large_data_dir", "odd_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_rolling_reach(spark, folder):
    visitors_by_day = defaultdict(set)
    sql = f"SELECT day, visitor_key FROM ({load_sql('visitor_history')})"
    for day, key in sql_rows(sql, folder):
        if day is not None and key is not None:
            visitors_by_day[day].add(key)

    reach = rows(reports.approx_rolling_reach(spark, folder))
    assert [row[0] for row in reach] == sorted(visitors_by_day)
    for day, *estimates in reach:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            exact = len(
                set().union(
                    *(visitors_by_day[day - timedelta(i)] for i in range(window_days))
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_audience_quantiles(spark, folder):
    values_by_group = defaultdict(list)
    sql = f"SELECT platform, recency_days, frequency FROM ({load_sql('fact_audience_insights')})"
    for platform, *measures in sql_rows(sql, folder):
        for name, value in zip(("recency_days", "frequency"), measures):
            if value is not None:
                values_by_group[platform, name].append(value)

    quantiles = rows(reports.approx_audience_quantiles(spark, folder))
    assert {row[:3] for row in quantiles} == {
        (*key, len(values)) for key, values in values_by_group.items()
    }
    for platform, measure, row_count, *estimates in quantiles:
        sorted_values = sorted(values_by_group[platform, measure])
        assert estimates == sorted(estimates) and set(estimates) <= set(sorted_values)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                bisect_left(sorted_values, estimate)
                <= (probability + 0.005) * row_count + 1
            )
            assert (
                bisect_right(sorted_values, estimate)
                >= (probability - 0.005) * row_count - 1
            )


def test_frequent_values(spark, folder):
    sql = f"SELECT {', '.join(FREQUENT_FIELDS)} FROM ({load_sql('visitor_history')})"
    frequent_values = rows(reports.approx_frequent_values(spark, folder))
    for field, column in zip(FREQUENT_FIELDS, zip(*sql_rows(sql, folder))):
        exact_counts = Counter(value for value in column if value is not None)
        total = exact_counts.total()
        estimates = {row[1]: row[2:] for row in frequent_values if row[0] == field}
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= set(estimates)
        for value, (estimate, non_null_rows) in estimates.items():
            assert non_null_rows == total and exact_counts[value] >= 0.005 * total
            assert abs(estimate - exact_counts[value]) <= 0.005 * total
