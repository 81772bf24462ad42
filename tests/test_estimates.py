"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from footfall.plans.branching import approx_branch_users, approx_price_quantiles
from footfall.plans.visits import approx_gap_quantiles
from tests import plain
from tests.support import Archived, collect_rows, read_table_rows

GENDER_LABELS = {"F": "female", "M": "male"}


@pytest.fixture
def archive(tables_dir):
    return read_table_rows(tables_dir, "web_log_archive", Archived)


def assert_percentiles(result_df, groups, percentiles) -> None:
    rows = collect_rows(result_df)
    assert [row[:3] for row in rows] == [
        (key, pct, len(groups[key])) for key in sorted(groups) for pct in percentiles
    ]
    for key, pct, count, estimate in rows:
        sorted_values = sorted(groups[key])
        assert estimate in sorted_values
        assert bisect_left(sorted_values, estimate) <= (pct + 0.1) / 100 * count + 1
        assert bisect_right(sorted_values, estimate) >= (pct - 0.1) / 100 * count - 1


def test_price_percentiles(spark, tables_dir, archive):
    prices = defaultdict(list)
    for row in archive:
        if row.total_price is not None:
            for group in ("all", GENDER_LABELS.get(row.gender, "other")):
                prices[group].append(plain.parse_price(row.total_price))
    assert_percentiles(
        approx_price_quantiles(spark, tables_dir), prices, (10, 25, 50, 75, 90, 99)
    )


def test_gap_percentiles(spark, tables_dir, archive):
    gaps = defaultdict(list)
    for history in plain.get_user_histories(archive):
        for event, next_event in pairwise(history):
            gaps[event.t or ""].append(plain.gap_ms(event, next_event))
    assert_percentiles(
        approx_gap_quantiles(spark, tables_dir), gaps, (25, 50, 75, 90, 99)
    )


def test_daily_and_weekly_distinct_users(spark, tables_dir, archive):
    users = defaultdict(set)
    for row in archive:
        price = plain.parse_price(row.total_price)
        price_branch = (
            None if price is None else "above" if price >= 50_000 else "below"
        )
        for branch in (price_branch, GENDER_LABELS.get(row.gender)):
            if branch and row.uid is not None:
                users[row.arrived_at.date(), branch].add(row.uid)

    rows = collect_rows(approx_branch_users(spark, tables_dir))
    assert [row[:2] for row in rows] == sorted(users)
    for day, branch, day_users, week_users in rows:
        weekly_uids = set().union(
            *(users[day - timedelta(days=days_ago), branch] for days_ago in range(7))
        )
        assert (day_users, week_users) == pytest.approx(
            (len(users[day, branch]), len(weekly_uids)), rel=0.03, abs=1
        )
