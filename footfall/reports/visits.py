"""Session reports: duration, funnel conversion and time until users return."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, MINUTE, millis_between, interval_seconds
from footfall.operators.branches import GENDER_BRANCHES, gender_branch
from footfall.operators.events import filter_timed_events, with_price
from footfall.operators.exits import IDLE_SECONDS
from footfall.operators.quantiles import approx_percentiles, exact_percentiles
from footfall.operators.sessions import (
    TIME_ORDER,
    is_same_session,
    assign_session_numbers,
    get_session_numbers,
    aggregate_session_spans,
    aggregate_bucket_spans,
    get_session_events,
    with_adjacent_events,
    with_time_bucket,
    with_balanced_time_bucket,
)
from footfall.session import materialize

FUNNEL_STEPS = ("view", "click", "cart", "purchase")


def build_sessions(archive: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Aggregate events into one row per session. A session's last event is its exit event."""
    event = F.struct(*TIME_ORDER, "intag")
    return (
        with_time_bucket(get_session_events(archive, "intag"), idle_seconds)
        .groupBy("uid", "slot", "intag")
        .agg(
            F.count("*").alias("events"),
            F.min(event).alias("first"),
            F.max(event).alias("last"),
        )
        .join(
            get_session_numbers(filter_timed_events(archive), idle_seconds),
            ["uid", "slot"],
        )
        .groupBy("uid", "session_no")
        .agg(
            F.min("first")["event_time"].alias("started_at"),
            F.max("last")["event_time"].alias("ended_at"),
            F.sum("events").alias("events"),
            F.count_distinct("intag").alias("pages"),
            F.min("first")["intag"].alias("entry_page"),
            F.max("last")["intag"].alias("exit_page"),
            F.max("last")["event_id"].alias("exit_event_id"),
        )
    )


def compute_return_times(
    archive: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Summarise the time until a user's next session, by exit date and exit event type. The median is exact."""
    gap_ms = F.col("absence_ms")
    exit_count = F.col("exits")
    group_columns = ["exit_date", "last_type"]
    sessions = aggregate_session_spans(
        filter_timed_events(archive),
        idle_seconds,
        latest={"last": F.struct(*TIME_ORDER, "t")},
    )
    next_start = F.lead("started_at").over(
        Window.partitionBy("uid").orderBy("session_no")
    )
    histogram = materialize(
        sessions.select(
            F.col("ended_at").cast("date").alias("exit_date"),
            F.coalesce("last.t", F.lit("")).alias("last_type"),
            millis_between(F.col("ended_at"), next_start).alias("absence_ms"),
        )
        .groupBy(*group_columns, gap_ms)
        .agg(F.count("*").alias("exits"))
    )
    return_conditions = {
        "back_10_minutes": gap_ms <= 10 * MINUTE * 1_000,
        "back_1_hour": gap_ms <= HOUR * 1_000,
        "back_1_day": gap_ms <= DAY * 1_000,
        "never_back": gap_ms.isNull(),
    }
    totals = histogram.groupBy(*group_columns).agg(
        F.sum(exit_count).alias("exits"),
        *(
            F.sum(F.when(condition, exit_count).otherwise(0)).alias(name)
            for name, condition in return_conditions.items()
        ),
    )
    medians = exact_percentiles(
        histogram, group_columns, "absence_ms", "exits", {"median_absence_ms": 50}
    )
    return totals.join(medians, group_columns, "left")


def find_abandoned_carts(
    archive: DataFrame, idle_seconds: int = IDLE_SECONDS, recovery_seconds: int = DAY
) -> DataFrame:
    """Find sessions with no purchase after the last cart event, and the next purchase if within ``recovery_seconds``."""
    purchase = F.when(F.col("t") == "purchase", F.struct(*TIME_ORDER))
    sessions = aggregate_session_spans(
        with_price(filter_timed_events(archive)),
        idle_seconds,
        earliest={"first_purchase": purchase},
        latest={
            "last": F.when(
                F.col("t").isin("cart", "purchase"), F.struct(*TIME_ORDER, "t", "price")
            )
        },
    )
    later_sessions_window = (
        Window.partitionBy("uid")
        .orderBy(F.desc("session_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_recovered = F.col("recovery.event_time") <= F.col("ended_at") + interval_seconds(
        recovery_seconds
    )
    return (
        sessions.withColumn(
            "recovery", F.min("first_purchase").over(later_sessions_window)
        )
        .filter(F.col("last.t") == "cart")
        .select(
            F.col("last.event_id").alias("cart_event_id"),
            "uid",
            "last.price",
            F.col("ended_at").alias("left_at"),
            F.when(is_recovered, F.col("recovery.event_id")).alias("recovery_event_id"),
        )
    )


def _with_funnel_depth(
    events: DataFrame, window: WindowSpec, num_steps: int
) -> DataFrame:
    """Add ``chain``: the number of consecutive, in-order funnel steps ending at each event in its ``window`` partition."""
    running_window = window.orderBy(*TIME_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    step, depth = F.col("step"), F.col("chain")
    events = events.withColumn("chain", F.when(step.isNotNull(), 1))
    for step_no in range(2, num_steps + 1):
        previous_depth = F.max(F.when(step == step_no - 1, depth)).over(running_window)
        events = events.withColumn(
            "chain", F.coalesce(F.when(step == step_no, previous_depth + 1), depth)
        )
    return events


def compute_funnel(
    archive: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    idle_seconds: int = IDLE_SECONDS,
) -> DataFrame:
    """Count the sessions that reach each of ``steps`` in order, by the gender branch of their first event.

    Within a time bucket, only the first event for each ``step`` and ``chain`` can affect the result, so
    each bucket is pre-aggregated to a few rows before the per-user window.
    """
    step = F.nullif(F.array_position(F.lit(list(steps)), F.col("t")), F.lit(0))
    events = get_session_events(
        archive,
        step.alias("step"),
        gender_branch(F.col("gender"), "other").alias("gender_side"),
    )
    first_step_events = (
        _with_funnel_depth(
            with_balanced_time_bucket(events, idle_seconds),
            Window.partitionBy("uid", "slot"),
            len(steps),
        )
        .groupBy("uid", "slot", "step", "chain")
        .agg(
            F.min(F.struct(*TIME_ORDER, "gender_side")).alias("first"),
            F.max("event_time").alias("ended_at"),
        )
        .select(
            "uid",
            "step",
            "first.*",
            F.col("first.event_time").alias("started_at"),
            "ended_at",
        )
    )
    session_depths = (
        _with_funnel_depth(
            assign_session_numbers(first_step_events, idle_seconds),
            Window.partitionBy("uid", "session_no"),
            len(steps),
        )
        .groupBy("uid", "session_no")
        .agg(
            F.min_by("gender_side", F.struct(*TIME_ORDER)).alias("gender_side"),
            F.max(F.when(F.col("chain") == F.col("step"), F.col("chain"))).alias(
                "step_no"
            ),
        )
    )
    placeholder_rows = archive.sparkSession.range(
        1, len(steps) + 1, numPartitions=1
    ).select(
        F.col("id").cast("int").alias("step_no"),
        F.explode(F.lit([*GENDER_BRANCHES.values(), "other"])).alias("gender_side"),
    )
    branch_window = Window.partitionBy("gender_side")
    reached_count = F.sum("left_here").over(branch_window.orderBy(F.desc("step_no")))
    return (
        session_depths.filter(F.col("step_no").isNotNull())
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("gender_side", "step_no")
        .agg(F.count("uid").alias("left_here"))
        .select(
            "gender_side",
            "step_no",
            F.element_at(F.lit(list(steps)), F.col("step_no")).alias("step_name"),
            reached_count.alias("reached"),
            "left_here",
            F.try_divide(reached_count, F.sum("left_here").over(branch_window)).alias(
                "conversion"
            ),
        )
    )


def sweep_idle_timeouts(
    archive: DataFrame, timeouts: Sequence[int] = (30, 60, 100, 300, 600, 1_800, 21_600)
) -> DataFrame:
    """Compute session statistics for each idle timeout in a single sort, reusing the shortest timeout's time buckets.

    ``quick_returns`` counts the sessions whose user returns within twice the timeout.
    """
    user_window = Window.partitionBy("uid").orderBy("slot")
    buckets = aggregate_bucket_spans(
        get_session_events(archive),
        F.count("*").alias("events"),
        idle_seconds=min(timeouts),
    ).withColumns(
        {
            "previous_end": F.lag("ended_at").over(user_window),
            "next_start": F.lead("started_at").over(user_window),
            "events_so_far": F.sum("events").over(user_window),
        }
    )
    session_start = F.struct(
        "started_at", (F.col("events_so_far") - F.col("events")).alias("events_before")
    )
    starts_by_timeout = {
        str(timeout): F.max(
            F.when(
                ~is_same_session(F.col("previous_end"), F.col("started_at"), timeout),
                session_start,
            )
        ).over(user_window)
        for timeout in timeouts
    }
    timeout = F.col("limit_seconds")
    gap_ms = millis_between(F.col("ended_at"), F.col("next_start"))
    sessions = (
        buckets.withColumns(starts_by_timeout)
        .unpivot(
            ["ended_at", "next_start", "events_so_far"],
            list(starts_by_timeout),
            "limit_seconds",
            "opening",
        )
        .withColumn("limit_seconds", timeout.cast("int"))
        .filter(gap_ms.isNull() | (gap_ms / 1_000 >= timeout + 1))
        .select(
            timeout,
            (F.col("events_so_far") - F.col("opening.events_before")).alias("events"),
            millis_between(F.col("opening.started_at"), F.col("ended_at")).alias(
                "length_ms"
            ),
            (gap_ms / 2_000 <= timeout).alias("is_quick"),
        )
    )
    placeholder_rows = archive.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(timeouts))).alias("limit_seconds")
    )
    return (
        sessions.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(timeout)
        .agg(
            F.count("events").alias("sessions"),
            F.count_if(F.col("events") == 1).alias("single_event_sessions"),
            (F.avg("length_ms") / 1_000).alias("mean_seconds"),
            F.coalesce(F.max("events"), F.lit(0)).alias("max_events"),
            F.count_if("is_quick").alias("quick_returns"),
        )
    )


def estimate_gap_percentiles(
    archive: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the time to the user's next event by event type, including gaps between sessions."""
    gaps = (
        with_adjacent_events(get_session_events(archive, "t"))
        .filter(F.col("next").isNotNull())
        .select(
            F.coalesce("t", F.lit("")).alias("event_type"),
            millis_between(F.col("event_time"), F.col("next.event_time")).alias(
                "gap_ms"
            ),
        )
    )
    return approx_percentiles(gaps, "event_type", "gap_ms", percentiles, count="gaps")
