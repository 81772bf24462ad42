"""Page reports: exit rates, exit paths and page-to-page transitions."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.times import millis_between
from footfall.operators.exits import IDLE_SECONDS
from footfall.operators.fixed_point import contract_chains, solve
from footfall.operators.sessions import (
    TIME_ORDER,
    assign_session_numbers,
    get_session_events,
    with_balanced_time_bucket,
    with_session_boundaries,
)
from footfall.session import materialize

_PATH_COLUMNS = ("page_1", "page_2", "exit_page")


def compute_exit_rates(
    archive: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Compute entries, exits, bounces, exit rate and mean time to the session's next event for each page tag."""
    is_entry = F.col("is_entry")
    is_exit = F.col("is_exit")
    dwell_time_ms = F.when(
        ~is_exit, millis_between(F.col("event_time"), F.col("next.event_time"))
    )
    return (
        with_session_boundaries(
            get_session_events(archive, "intag"), idle_seconds=idle_seconds
        )
        .filter(F.col("intag").isNotNull())
        .groupBy("intag")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_entry).alias("entries"),
            F.count_if(is_exit).alias("exits"),
            F.count_if(is_entry & is_exit).alias("bounces"),
            (F.count_if(is_exit) / F.count("*")).alias("exit_rate"),
            (F.avg(dwell_time_ms) / 1_000).alias("mean_stay_seconds"),
        )
    )


def _get_last_pages(events: DataFrame, window: WindowSpec) -> DataFrame:
    """Return the last three page changes per ``window`` partition, ranked by ``steps_back`` with NULL pages last."""
    page = F.col("intag")
    preceding_window = window.orderBy(*TIME_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest_first_window = window.orderBy(page.isNull(), *map(F.desc, TIME_ORDER))
    return (
        events.withColumn(
            "page_before", F.last(page, ignorenulls=True).over(preceding_window)
        )
        .filter(page.isNull() | ~page.eqNullSafe(F.col("page_before")))
        .withColumn("steps_back", F.row_number().over(latest_first_window))
        .filter(F.col("steps_back") <= len(_PATH_COLUMNS))
    )


def exit_paths(
    archive: DataFrame, top_n: int = 100, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Find the ``top_n`` most common exit paths: a session's last three pages, with consecutive repeats collapsed.

    These pages are always among the last three of their time bucket, so only those rows enter the per-user window.
    """
    bucket_window = Window.partitionBy("uid", "slot")
    events = with_balanced_time_bucket(
        get_session_events(archive, "intag"), idle_seconds
    ).withColumns(
        {
            "started_at": F.min("event_time").over(bucket_window),
            "ended_at": F.max("event_time").over(bucket_window),
        }
    )
    bucket_last_pages = assign_session_numbers(
        _get_last_pages(events, bucket_window), idle_seconds
    )
    session_last_pages = _get_last_pages(
        bucket_last_pages, Window.partitionBy("uid", "session_no")
    )
    page_exprs = (
        F.max(F.when(F.col("steps_back") == steps_back, F.col("intag"))).alias(name)
        for steps_back, name in enumerate(reversed(_PATH_COLUMNS), start=1)
    )
    sort_columns = [F.desc("sessions"), *_PATH_COLUMNS]
    return (
        session_last_pages.groupBy("uid", "session_no")
        .agg(*page_exprs)
        .filter(F.col("page_1").isNotNull())
        .groupBy(*_PATH_COLUMNS)
        .agg(F.count("*").alias("sessions"), F.count_distinct("uid").alias("users"))
        .orderBy(*sort_columns)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*sort_columns)).alias("path_rank"),
            *_PATH_COLUMNS,
            "sessions",
            "users",
        )
    )


def count_page_transitions(
    archive: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Count transitions (``moves``) from each page to each ``next_page`` within a session. NULL marks an exit."""
    events = get_session_events(archive.filter(F.col("intag").isNotNull()), "intag")
    return (
        with_session_boundaries(events, "intag", idle_seconds=idle_seconds)
        .groupBy(
            "intag", F.when(~F.col("is_exit"), F.col("next.intag")).alias("next_page")
        )
        .agg(F.count("*").alias("moves"))
    )


def page_rank(
    archive: DataFrame, damping: float = 0.85, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Compute weighted PageRank over page transitions, excluding self-loops.

    Dangling pages distribute their score uniformly, as the random jump does. Both only scale the
    solution, so the system is solved without them and the scores are then normalised.
    """
    transitions = materialize(count_page_transitions(archive, idle_seconds))
    is_link = F.col("next_page") != F.col("intag")
    links = transitions.filter(is_link)
    endpoints = transitions.select(
        "intag",
        F.when(is_link, F.col("moves")).alias("outward"),
        F.lit(None).alias("inward"),
    ).union(links.select("next_page", F.lit(None), "moves"))
    pages = endpoints.groupBy("intag").agg(
        F.sum("outward").alias("outflow"),
        F.count("inward").alias("in_links"),
        F.count("outward").alias("out_links"),
    )
    weights = links.join(pages, "intag").select(
        F.col("intag").alias("source"),
        F.col("next_page").alias("target"),
        (damping * F.col("moves") / F.col("outflow")).alias("weight"),
    )
    ranks = solve(
        pages.select(F.col("intag").alias("node"), F.lit(1.0).alias("constant")),
        weights,
    )
    score = (F.col("value") / ranks.select(F.sum("value")).scalar()).alias("score")
    return pages.join(ranks, F.col("intag") == F.col("node")).select(
        "intag", score, "in_links", "out_links"
    )


def estimate_events_until_exit(
    archive: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Estimate the expected number of further events from each page, treating observed transitions as a Markov chain."""
    transitions = materialize(count_page_transitions(archive, idle_seconds))
    is_exit = F.col("next_page").isNull()
    is_self_loop = F.col("next_page").eqNullSafe(F.col("intag"))
    pages = transitions.groupBy("intag").agg(
        F.sum("moves").alias("events"),
        F.sum(F.when(is_exit, F.col("moves")).otherwise(0)).alias("exits"),
        F.sum(F.when(~is_self_loop, F.col("moves"))).alias("departures"),
    )
    # Dividing by departures instead of events eliminates self-loops from the equations before solving.
    links = transitions.filter(~is_exit & ~is_self_loop).join(pages, "intag")
    weights = links.selectExpr(
        "next_page AS source", "intag AS target", "moves / departures AS weight"
    )
    constants = pages.selectExpr(
        "intag AS node", "(events - exits) / departures AS constant"
    )
    return pages.join(
        solve(*contract_chains(constants, weights)), F.col("intag") == F.col("node")
    ).select("intag", "events", "exits", F.col("value").alias("expected_events"))
