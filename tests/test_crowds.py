"""Tests for data skew: one user with a stuck clock produces most events, nearly all with the same timestamp."""

from random import Random

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import MINUTE, get_slot_index
from footfall.operators.ordering import split_skewed_slices
from footfall.operators.sessions import TIME_ORDER, get_session_events
from footfall.plans import inputs, sql
from footfall.plans.catalogue import get_all_queries
from tests import samples
from tests.support import (
    make_archive_row,
    assert_matches_sql,
    make_event,
    make_record,
    collect_rows,
    write_tables,
)

HOT_KEY_ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = Random(4)
    archive_rows = list(samples.ARCHIVE)
    records = list(samples.RECORDS)
    for event_id in rng.sample(range(10**6, 10**18), HOT_KEY_ROW_COUNT):
        event_type = rng.choice(["view", "click", "search"] * 30 + ["cart", "purchase"])
        page = rng.choice("abc")
        offset_seconds = 0.001 if rng.random() < 0.001 else 0
        archive_rows.append(
            make_archive_row(
                event_id,
                "stuck",
                offset_seconds,
                lag=1 - offset_seconds,
                t=event_type,
                intag=page,
                total_price="60000",
            )
        )
        records.append(make_record(event_id, make_event("stuck", intag=page), 1.000_5))
    tables = samples.TABLES | {
        "web_log_archive": archive_rows,
        "web_log_topic": records,
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


def test_hot_key_is_split_into_small_ordered_slices(spark, crowded_dir):
    events_df = get_session_events(inputs.read_archive(spark, crowded_dir))
    sliced_df = events_df.withColumn(
        "slice",
        split_skewed_slices(
            events_df, ["uid"], TIME_ORDER, get_slot_index(F.col("event_time"), MINUTE)
        ),
    )
    slice_ids = [row[-1] for row in collect_rows(sliced_df, *TIME_ORDER, "slice")]
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < HOT_KEY_ROW_COUNT / 4


def test_slices_are_unchanged_without_skew(spark, odd_dir):
    minute_bucket = get_slot_index(F.col("event_time"), MINUTE)
    assert (
        split_skewed_slices(
            get_session_events(inputs.read_archive(spark, odd_dir)),
            ["uid"],
            TIME_ORDER,
            minute_bucket,
        )
        is minute_bucket
    )


@pytest.mark.parametrize(
    "name",
    [
        "exit_page_rates",
        "exit_paths",
        "session_funnel",
        "stream_cart_followup",
        "stream_overtaken_events",
        "user_changelog",
    ],
)
def test_query_matches_sql_on_skewed_data(spark, crowded_dir, name):
    assert_matches_sql(
        get_all_queries()[name](spark, crowded_dir),
        sql.load_statement(name),
        crowded_dir,
    )
