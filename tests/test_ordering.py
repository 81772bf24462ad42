"""Bucketed ordering operators match the results of a full sort per key."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.operators.ordering import (
    last_per_key,
    with_neighbours,
    with_running_aggregates,
)
from footfall.operators.quantiles import exact_percentiles
from tests.support import make_df, collect_rows

SCHEMA = "key string, time bigint, id bigint, value bigint"

_random = Random(5)
ROWS = [
    ("single", 0, -1, None),
    *(
        (
            _random.choice("aaabc"),
            _random.randint(-40, 40),
            row_id,
            _random.randint(-9, 9),
        )
        for row_id in range(200)
    ),
]
GROUPS = {
    key: list(rows) for key, rows in groupby(sorted(ROWS), key=lambda row: row[0])
}

slice_widths = pytest.mark.parametrize("width", [1, 7, 1_000])


def test_last_row_per_key(spark):
    latest_df = last_per_key(
        make_df(spark, ROWS, SCHEMA),
        ["key"],
        ["time", "id"],
        F.count("*").alias("rows"),
    )
    assert collect_rows(latest_df, "key", "time", "id", "value", "rows") == [
        (*rows[-1], len(rows)) for rows in GROUPS.values()
    ]


@slice_widths
def test_lag_and_lead_cross_bucket_boundaries(spark, width):
    expected = []
    for rows in GROUPS.values():
        ids = [row[2] for row in rows]
        expected += zip(ids, [None, *ids], [*ids[1:], None])
    bucket_col = F.floor(F.col("time") / width)
    result_df = with_neighbours(
        make_df(spark, ROWS, SCHEMA), ["key"], ["time", "id"], bucket_col, ["id"]
    )
    assert collect_rows(result_df, "id", "previous.id", "next.id") == sorted(expected)


@slice_widths
def test_running_aggregates_resume_from_initial_state(spark, width):
    expected = []
    for key, rows in GROUPS.items():
        preceding_values = [3] if key == "a" else []
        for _, _, row_id, value in rows:
            expected.append(
                (
                    row_id,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                    min(preceding_values, default=None),
                )
            )
            preceding_values.append(value)
    initial_state_df = make_df(
        spark,
        [("a", 3, 3, 3), ("gone", 1, 1, 1)],
        "key string, total bigint, most bigint, least bigint",
    )
    result_df = with_running_aggregates(
        make_df(spark, ROWS, SCHEMA),
        ["key"],
        ["time", "id"],
        F.floor(F.col("time") / width),
        sums={"total": F.col("value")},
        maxima={"most": F.col("value")},
        minima={"least": F.col("value")},
        starting_from=initial_state_df,
    )
    assert collect_rows(result_df, "id", "total", "most", "least") == sorted(expected)


def test_exact_percentiles(spark):
    rng = Random(6)
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    values_by_key = {
        "narrow": range(65_530, 65_540),
        "one": [-7],
        "wide": rng.sample(range(-(10**6), 10**6), 150),
    }
    histogram = [
        (key, value, rng.randint(1, 9))
        for key, values in values_by_key.items()
        for value in values
    ]
    expected = []
    for key in values_by_key:
        sorted_values = sorted(
            value
            for group_key, value, count in histogram
            if group_key == key
            for _ in range(count)
        )
        expected.append(
            (
                key,
                *(
                    sorted_values[(percent * len(sorted_values) - 1) // 100]
                    for percent in percentiles.values()
                ),
            )
        )
    histogram_df = make_df(
        spark,
        [*histogram, ("wide", None, 500)],
        "key string, value bigint, rows bigint",
    )
    assert (
        collect_rows(
            exact_percentiles(histogram_df, ["key"], "value", "rows", percentiles)
        )
        == expected
    )
