"""Tests for the physical plan properties that determine how the core jobs scale."""

import re

import pytest
from footfall.operators.events import get_latest_per_user, filter_tracked_events
from footfall.operators.exits import detect_exits
from footfall.operators.frames import spread
from footfall.plans.exits import exit_as_of
from footfall.plans.intake import offset_gaps, web_log_ingest
from footfall.plans.visits import exit_sessions
from footfall.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_latest_per_user_partially_aggregates_before_single_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(get_latest_per_user(read_table(spark, odd_dir, "web_log_topic")))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle


def test_events_are_aggregated_per_tick_before_shuffle_by_user(spark, odd_dir, plan_of):
    plan = plan_of(
        detect_exits(
            filter_tracked_events(read_table(spark, odd_dir, "web_log_archive"))
        )
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert shuffle_keys == [["uid"], ["uid", "seen_at"]]


def test_as_of_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    plan = plan_of(exit_as_of(spark, odd_dir), "formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(arrived_at", plan)
    assert "intag" not in plan


def test_offset_gaps_prunes_payload_column(spark, odd_dir, plan_of):
    assert "msg_value" not in plan_of(offset_gaps(spark, odd_dir), "formatted")


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df, "id") is df


def test_ingest_uses_one_scan_one_write_and_no_cache(spark, odd_dir, written_plans):
    web_log_ingest(spark, odd_dir)
    (plan,) = written_plans
    assert plan.count("FileScan") == 1 and "InMemoryRelation" not in plan


def test_exit_sessions_deduplicates_once(spark, odd_dir, plan_of):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(event_id",
                plan_of(exit_sessions(spark, odd_dir)),
            )
        )
        == 1
    )
