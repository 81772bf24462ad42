"""Reports that replay the exit job on historical data: exit counts, premature exits and users pending at shutdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.prices import price_in_range_or_zero
from footfall.functions.times import DAY, clamped_time, interval_seconds, get_slot_index
from footfall.operators.branches import DEFAULT_THRESHOLD, gender_branch, price_branch
from footfall.operators.events import (
    ARRIVAL_ORDER,
    validate_for_exit_job,
    filter_tracked_events,
    with_price,
)
from footfall.operators.exits import (
    DEFAULT_RULE,
    ExitRule,
    detect_exits,
    compute_tick_states,
)
from footfall.operators.ordering import last_per_key, with_running_aggregates
from footfall.operators.runs import during_runs, job_runs
from footfall.session import materialize


def count_exits_by_branch(
    archive: DataFrame,
    rule: ExitRule = DEFAULT_RULE,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Aggregate exits, users and amount by day, price branch and gender branch. A missing price counts as 0."""
    price = F.coalesce("price", F.lit(0))
    return (
        detect_exits(
            filter_tracked_events(with_price(archive), "price", "gender"), rule
        )
        .groupBy(
            F.col("exit_at").cast("date").alias("exit_date"),
            price_branch(price, threshold).alias("price_side"),
            gender_branch(F.col("gender"), "other").alias("gender_side"),
        )
        .agg(
            F.count("*").alias("exits"),
            F.count_distinct("uid").alias("users"),
            F.sum(price_in_range_or_zero(price)).alias("amount"),
        )
    )


def find_premature_exits(
    archive: DataFrame, rule: ExitRule = DEFAULT_RULE
) -> DataFrame:
    """Find exits emitted for active users because a late event or one with an invalid time overwrote a recent one.

    An event marks its user as active only for the few ticks before it expires. Exploding it to
    one row per tick turns the lookup into an equi-join on user and tick.
    """
    event_time = F.col("event_time")
    cause = F.when(clamped_time(F.col("evt_time")).isNull(), "bad_time").otherwise(
        "late_event"
    )
    events = filter_tracked_events(archive, cause.alias("cause"))
    offsets = range(0, rule.idle_seconds + 1, rule.tick_seconds)
    ticks = F.array(
        *(F.col("first_tick") + interval_seconds(offset) for offset in offsets)
    )
    active_ticks = (
        events.withColumn("first_tick", rule.tick(F.greatest("arrived_at", event_time)))
        .select("uid", event_time, F.explode(ticks).alias("exit_at"))
        .filter(F.col("exit_at") < rule.expiry(event_time))
        .groupBy("uid", "exit_at")
        .agg(F.max(event_time).alias("active_time"))
    )
    premature_exits = detect_exits(events, rule).join(active_ticks, ["uid", "exit_at"])
    return premature_exits.select("event_id", "uid", "exit_at", "active_time", "cause")


def find_users_pending_at_stop(
    records: DataFrame, requests: DataFrame, rule: ExitRule = DEFAULT_RULE
) -> DataFrame:
    """Find users whose exit was still pending when an exit job run ended, with the tick at which it was due."""
    ended_runs = job_runs(requests).filter(
        (F.col("job") == "exit") & F.col("ended_at").isNotNull()
    )
    run_records = during_runs(
        records, materialize(ended_runs.select("request_id", "started_at", "ended_at"))
    )
    key_columns = ["request_id", "ended_at", "uid"]
    events = (
        validate_for_exit_job(run_records)
        .filter(F.col("reason").isNull())
        .select(*key_columns, *ARRIVAL_ORDER, "event_time")
    )
    return (
        last_per_key(events, key_columns, ARRIVAL_ORDER)
        .withColumn(
            "due_at",
            rule.tick(F.greatest("arrived_at", rule.expiry(F.col("event_time")))),
        )
        .filter(F.col("due_at") >= F.col("ended_at"))
        .select(*key_columns, "record_id", "due_at")
    )


def count_users_per_tick(
    archive: DataFrame, rule: ExitRule = DEFAULT_RULE
) -> DataFrame:
    """For each tick with activity, count its ``arrivals``, its ``exits`` and the users still ``tracked`` after it."""
    states = compute_tick_states(filter_tracked_events(archive).distinct(), rule)
    changes = states.selectExpr(
        "stack(2, seen_at, arrivals, false, 1, coalesce(replaced_at, exit_at), 0L, replaced_at IS NULL, -1)"
        " AS (tick, arrivals, is_exit, change)"
    )
    tick_totals = materialize(
        changes.groupBy("tick").agg(
            F.sum("arrivals").alias("arrivals"),
            F.count_if("is_exit").alias("exits"),
            F.sum("change").alias("change"),
        )
    )
    running_totals = with_running_aggregates(
        tick_totals,
        [],
        ["tick"],
        get_slot_index(F.col("tick"), DAY),
        sums={"before": F.col("change")},
    )
    return running_totals.select(
        "tick",
        "arrivals",
        "exits",
        (F.col("before") + F.col("change")).alias("tracked"),
    )
