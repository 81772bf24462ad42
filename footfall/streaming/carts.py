"""Conversion tracking for high-value carts."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from footfall.functions.times import (
    MINUTE,
    millis_between,
    interval_seconds,
    get_slot_index,
    to_micros,
)
from footfall.operators.branches import DEFAULT_THRESHOLD
from footfall.operators.events import filter_timed_events, with_price
from footfall.operators.frames import cached
from footfall.operators.ordering import split_skewed_slices, with_running_aggregates
from footfall.operators.sessions import TIME_ORDER
from footfall.sinks.parquet import AppendTable
from footfall.streaming.carrying import CarryingJob, Step
from footfall.streaming.windows import MAX_LAG_SECONDS, rejection_reason

CART_OUTCOMES_SCHEMA = "cart_event_id bigint, uid string, cart_time timestamp_ntz, price bigint, purchase_event_id bigint, wait_ms bigint"


@dataclass(kw_only=True)
class CartFollowUpJob(CarryingJob):
    """Matches each cart worth at least ``threshold`` to the user's next purchase within ``within_seconds``, if any.

    Each cart is emitted once, as soon as no event within the allowed lateness can change its outcome.
    The next purchase is found in a single pass in reverse event-time order, because a stream-stream join
    would pair every cart of a high-volume user with every one of their purchases.
    """

    name = "cart_follow_up"
    carried_schema = "uid string, event_time timestamp_ntz, event_id bigint, is_cart boolean, price bigint"
    id_column = "event_id"

    output_path: str
    threshold: int = DEFAULT_THRESHOLD
    within_seconds: int = 1_800
    max_lag_seconds: int = MAX_LAG_SECONDS

    @property
    def output(self) -> AppendTable:
        """The output table of finalized cart outcomes."""
        return AppendTable(self.spark, self.output_path, CART_OUTCOMES_SCHEMA)

    def step(self, step: Step) -> None:
        event_time = F.col("event_time")
        is_cart = F.col("is_cart")
        valid_df = with_price(filter_timed_events(step.rows)).filter(
            rejection_reason(self.max_lag_seconds).isNull()
        )
        candidates_df = (
            valid_df.filter(
                (F.col("t") == "purchase")
                | ((F.col("t") == "cart") & (F.col("price") >= self.threshold))
            )
            .withColumn("is_cart", F.col("t") == "cart")
            .select(*step.carried.columns)
        )
        deadline = event_time + interval_seconds(self.within_seconds)
        watermark = step.clock - interval_seconds(self.max_lag_seconds)
        is_final = (
            F.when(is_cart, F.least("purchase.event_time", deadline)).otherwise(
                event_time
            )
            < watermark
        )

        # Sort by event time descending, with carts first on ties, so only strictly later purchases match.
        sort_keys = {"earliness": -to_micros(event_time), "is_purchase": ~is_cart}
        order_by = [*sort_keys, "event_id"]

        with cached(
            candidates_df.unionByName(step.carried).distinct().withColumns(sort_keys)
        ) as events_df:
            next_purchase_df = with_running_aggregates(
                events_df,
                ["uid"],
                order_by,
                split_skewed_slices(
                    events_df, ["uid"], order_by, -get_slot_index(event_time, MINUTE)
                ),
                minima={"purchase": F.when(~is_cart, F.struct(*TIME_ORDER))},
            )
            with cached(next_purchase_df):
                purchase = F.when(
                    F.col("purchase.event_time") <= deadline, F.col("purchase")
                )
                outcomes_df = next_purchase_df.filter(is_cart & is_final).select(
                    F.col("event_id").alias("cart_event_id"),
                    "uid",
                    event_time.alias("cart_time"),
                    "price",
                    purchase["event_id"].alias("purchase_event_id"),
                    millis_between(event_time, purchase["event_time"]).alias("wait_ms"),
                )
                self.output.append(outcomes_df, step.load)
                step.carry(next_purchase_df.filter(~is_final))
