"""Replay repaired records from a branch job's quarantine to their branches, exactly once."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import json_values as J
from footfall.operators.branches import BranchRule
from footfall.operators.events import with_fields, with_field_values
from footfall.operators.frames import cached
from footfall.sinks.destination import Destination
from footfall.sinks.parquet import AppendTable, read_folder

_RESOLUTIONS_SCHEMA = "record_id bigint, repair_id bigint, arrived_at timestamp_ntz, msg_key string, msg_value string, topic string"


class QuarantineReplay:
    """Replays records that the job for ``rule`` quarantined in ``destination``, tracking progress under ``path``.

    A record is resolved by its earliest repair that passes the rule. A replay records its plan in a write-ahead
    log, delivers it under a single load ID, and then marks it as settled. If a replay is interrupted, the next
    run completes it with the same repairs, even if earlier-dated repairs have been submitted since.
    """

    def __init__(
        self, spark: SparkSession, path: str, destination: Destination, rule: BranchRule
    ):
        self.destination = destination
        self.rule = rule
        self.planned = AppendTable(spark, f"{path}/planned", _RESOLUTIONS_SCHEMA)
        self.settled = AppendTable(spark, f"{path}/settled", _RESOLUTIONS_SCHEMA)

    def run(self, repairs: DataFrame) -> None:
        """Publish and land the earliest valid repair, if any, for each unresolved record."""
        self._send_planned()
        valid_repairs = self.rule.route(repairs).filter(F.col("reason").isNull())
        earliest_repair = F.min(
            F.struct(
                F.col("repaired_at").alias("arrived_at"),
                "repair_id",
                "msg_value",
                "topic",
            )
        )
        selected_repairs = (
            valid_repairs.groupBy("record_id")
            .agg(earliest_repair.alias("repair"))
            .select("record_id", "repair.*")
        )
        unresolved = self._quarantined().join(
            self.settled.read(), "record_id", "left_anti"
        )
        self.planned.append(
            unresolved.join(selected_repairs, "record_id"),
            f"replay{uuid.uuid4().hex}-0",
        )
        self._send_planned()

    def status(self, repairs: DataFrame) -> DataFrame:
        """Report each quarantined record as ``settled`` (with delivery details), ``still_bad`` or ``unrepaired``."""
        delivered = with_field_values(
            with_fields(self.settled.read()), ["Uid", "total_price"], J.as_cell
        ).drop("msg_key")
        attempted = repairs.select(
            "record_id", F.lit("still_bad").alias("attempt")
        ).distinct()
        status = F.coalesce(
            F.when(F.col("repair_id").isNotNull(), "settled"),
            "attempt",
            F.lit("unrepaired"),
        )
        return (
            self._quarantined()
            .join(delivered, "record_id", "left")
            .join(attempted, "record_id", "left")
            .select(
                "record_id",
                "msg_key",
                status.alias("status"),
                "repair_id",
                "topic",
                "uid",
                "total_price",
            )
        )

    def _quarantined(self) -> DataFrame:
        job_records = self.destination.quarantine.read().filter(
            F.col("job") == self.rule.job_name
        )
        return job_records.select("record_id", "msg_key").distinct()

    def _send_planned(self) -> None:
        for load_id in set(self.planned.folder.children()) - set(
            self.settled.folder.children()
        ):
            with cached(
                with_fields(
                    read_folder(self.planned.folder / load_id, _RESOLUTIONS_SCHEMA)
                )
            ) as events:
                self.destination.deliver(events, load_id, headers=["repair_id"])
                self.settled.append(events, load_id)
