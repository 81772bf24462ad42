"""Spark settings that make small inputs exercise the code paths used at scale."""

import pytest

from footfall.operators.joins import BROADCAST_SETTING


@pytest.fixture
def like_a_cluster(configure):
    """Disable broadcast joins and AQE shuffle partition coalescing."""
    configure(
        {
            BROADCAST_SETTING: "0",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
