"""Tests for landing enveloped topic messages in Parquet and database tables."""

import json

import pytest

from footfall.operators.landing import to_landing_rows, with_declared_fields
from footfall.sinks.tables import ParquetTables
from footfall.sources.schemas import MESSAGES_SCHEMA
from tests import plain
from tests.support import START_TIME, Message, make_df, collect_rows


def message(
    message_id: int, payload: object, topic: str = "shop", declared_fields=None
) -> Message:
    return Message(
        message_id, topic, START_TIME, None, plain.envelope(payload, declared_fields)
    )


@pytest.fixture
def tables(spark, tmp_path):
    return ParquetTables(spark, str(tmp_path / "tables"))


def test_landing_query_plan_is_independent_of_payload_fields(
    spark, tables, written_plans
):
    base_messages = [message(i, {"Uid": "a", "É": i}) for i in range(3)]
    for load_id, messages in enumerate(
        [
            base_messages,
            [*base_messages, message(9, {f"f{i}": 1 for i in range(1_500)})],
        ]
    ):
        tables.land(
            to_landing_rows(
                with_declared_fields(make_df(spark, messages, MESSAGES_SCHEMA))
            ),
            str(load_id),
        )
    assert len(written_plans) == 2 and "f1499" not in written_plans[1]
    assert collect_rows(tables.read("shop", ["é", "f1499"]).drop("_delivery"))[:2] == [
        (None, "1"),
        ("0", None),
    ]
