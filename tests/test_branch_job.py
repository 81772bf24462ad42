"""Tests for stream branching: routing, quarantine, envelopes, landing and restarts."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from footfall.jobs.intake import publish
from footfall.operators.branches import BranchRule, split
from footfall.sources.streams import JsonLinesSource
from tests import plain
from tests.support import make_df, collect_rows


def test_split_routes_by_first_matching_condition(spark):
    df = make_df(spark, [(1,), (5,), (9,), (None,)], "number bigint")
    number_col = F.col("number")
    conditions = {
        "large": number_col > 7,
        "medium": number_col > 3,
        "unknown": number_col.isNull(),
    }
    expected_matches = [(None, "unknown"), (5, "medium"), (9, "large")]
    assert collect_rows(split(df, conditions)) == expected_matches
    assert set(collect_rows(split(df, conditions, unmatched="rest"))) == {
        *expected_matches,
        (1, "rest"),
    }


@pytest.mark.parametrize(
    ("criterion", "value"),
    [("price", None), ("price", "1.5"), ("Price", "5"), (None, None)],
)
def test_branch_rule_rejects_invalid_arguments(criterion, value):
    with pytest.raises(ValueError, match="must be"):
        BranchRule.of(criterion, value)


def test_file_and_line_offset_identify_records_in_large_files(
    spark, tmp_path, checkpoint
):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "log").write_text("first" + "\n" * 2**22 + "last")
    rows = []
    stream_df = JsonLinesSource(str(tmp_path / "lines")).stream(spark)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
    assert [(row.offset_no, row.msg_value) for row in sorted(rows)] == [
        (0, "first"),
        (2**22, "last"),
    ]
    assert all(row.file.endswith("/lines/log") for row in rows)
