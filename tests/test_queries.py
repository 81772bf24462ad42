"""Every query with a reference SQL statement returns the same rows as that statement."""

from pathlib import Path

import pytest

from footfall.plans import sql
from footfall.plans.catalogue import get_all_queries
from footfall.plans.inputs import BATCH_BYTES_SETTING, run_topic_job
from footfall.sources.schemas import TABLE_SCHEMAS
from tests.support import assert_matches_sql, get_physical_plan, write_tables

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, tables_dir, name, written_plans):
    result_df = get_all_queries()[name](spark, tables_dir)
    assert_matches_sql(result_df, sql.load_statement(name), tables_dir)
    assert [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in (get_physical_plan(result_df), *written_plans)
        if operator in plan
    ] == []


@pytest.fixture
def small_batches(configure, odd_dir):
    """Limit each micro-batch to about half of the topic."""
    configure(
        {
            BATCH_BYTES_SETTING: Path(odd_dir, "web_log_topic.parquet").stat().st_size
            * 3
            // 5
        }
    )


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    "name", ["exit_resume", "exit_start_stop", "stream_exit_sessions"]
)
def test_micro_batch_size_does_not_affect_results(spark, odd_dir, name):
    assert_matches_sql(
        get_all_queries()[name](spark, odd_dir), sql.load_statement(name), odd_dir
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("branch_cross_totals", 1),
        ("branch_price_job", 0),
        ("branch_volume_forecast", 336),
        ("exit_start_stop", 0),
        ("inactivity_limit_sweep", 7),
        ("page_rank", 0),
        ("price_threshold_sweep", 200),
        ("quarantine_replay", 0),
        ("session_funnel", 12),
    ],
)
def test_empty_tables_produce_fixed_row_count(spark, tmp_path, name, rows):
    assert (
        len(
            get_all_queries()[name](
                spark, write_tables(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, ()))
            ).collect()
        )
        == rows
    )
