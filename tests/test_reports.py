"""Test reports on small datasets against manually computed results."""

from datetime import date

from footfall.operators.branches import BranchRule
from footfall.operators.events import get_latest_per_user
from footfall.plans.branching import branch_gap_backfill
from footfall.reports import branches, envelopes, exits, pages, visits
from footfall.sources.schemas import (
    ARCHIVE_SCHEMA,
    LANDED_ROWS_SCHEMA,
    MESSAGES_SCHEMA,
    RECORDS_SCHEMA,
    REQUESTS_SCHEMA,
)
from tests import plain
from tests.support import (
    START_TIME,
    Message,
    timestamp_at,
    make_archive_row,
    make_event,
    make_df,
    make_record,
    collect_rows,
    write_tables,
)

DAY, WEEK = 86_400, 604_800
MONDAY = START_TIME.date()

# The branch job runs from second 10 to 20 and from 30 to 40, and the exit job from 0 to 200.
API_CALLS = [
    (1, timestamp_at(10), "/branch/start", "price", "500"),
    (2, timestamp_at(20), "/branch/stop", None, None),
    (3, timestamp_at(25), "/branch/stop", None, None),
    (4, timestamp_at(30), "/branch/start", "gender", None),
    (5, timestamp_at(40), "/branch/start", "price", "cheap"),
    (6, timestamp_at(0), "/exit/start", None, None),
    (7, timestamp_at(200), "/exit/stop", None, None),
]
ARRIVALS = [
    make_record(second, make_event(f"user {second}", second), second)
    for second in (5, 10, 20, 29, 30, 40, 50, 200)
]


def make_archive_df(spark, *events):
    """Build an archive DataFrame from (uid, second, columns) tuples, duplicating each row."""
    rows = [
        make_archive_row(event_id, uid, second, **columns)
        for event_id, (uid, second, columns) in enumerate(events, start=1)
    ]
    return make_df(spark, rows * 2, ARCHIVE_SCHEMA)


def test_dry_run_counts_records_per_outcome(spark):
    events = [
        make_event(),
        make_event(gender="U", total_price="9"),
        make_event(without=["gender"]),
        None,
    ]
    records_df = make_df(
        spark,
        [make_record(record_id, event) for record_id, event in enumerate(events)],
        RECORDS_SCHEMA,
    )
    outcomes_df = branches.count_rule_outcomes(
        records_df, [BranchRule.by_price(10), BranchRule.by_gender()]
    )
    assert collect_rows(outcomes_df, "rule", "outcome", "records") == [
        *(
            ("gender", outcome, 1)
            for outcome in ("dropped", "female-topic", "missing_gender", "no_message")
        ),
        ("price_10", "above-10-topic", 2),
        ("price_10", "below-10-topic", 1),
        ("price_10", "no_message", 1),
    ]


def test_counts_missed_records_per_downtime_interval(spark):
    missed_df = branches.count_missed_records(
        make_df(spark, API_CALLS, REQUESTS_SCHEMA),
        make_df(spark, ARRIVALS, RECORDS_SCHEMA),
    )
    assert collect_rows(
        missed_df, "request_id", "job", "cause", "ended_at", "records"
    ) == [
        (2, "branch", "stop", timestamp_at(30), 2),
        (5, "branch", "invalid_start", None, 3),
        (7, "exit", "stop", None, 1),
    ]


def test_backfill_routes_each_gap_with_last_active_rule(spark, tmp_path):
    routed_df = branch_gap_backfill(
        spark, write_tables(tmp_path, web_log_topic=ARRIVALS, job_requests=API_CALLS)
    )
    expected_by_price = [(record_id, 2, "above-500-topic") for record_id in (20, 29)]
    assert collect_rows(routed_df) == expected_by_price + [
        (record_id, 5, "female-topic") for record_id in (40, 50, 200)
    ]


def test_user_is_pending_only_if_stop_preempts_exit_tick(spark):
    pending_df = exits.find_users_pending_at_stop(
        make_df(spark, ARRIVALS, RECORDS_SCHEMA),
        make_df(spark, API_CALLS, REQUESTS_SCHEMA),
    )
    assert collect_rows(pending_df) == [
        (6, timestamp_at(200), "user 50", 50, timestamp_at(200))
    ]


def test_routing_audit_validates_messages_against_topic_name(spark):
    sent_records = [
        ("above-1000-topic", None, make_event()),
        ("above-1000-topic", None, make_event(total_price="999")),
        ("exit-event-topic", "2", make_event("1")),
        ("male-topic", None, make_event(without=["gender"])),
        ("male-topic", None, [1]),
        ("other", None, make_event()),
    ]
    messages = [
        Message(i, topic, START_TIME, key, plain.envelope(value))
        for i, (topic, key, value) in enumerate(sent_records)
    ]
    audit_df = envelopes.audit_routing(make_df(spark, messages * 2, MESSAGES_SCHEMA))
    expected = [
        "correct",
        "misrouted",
        "misrouted",
        "misrouted",
        "not_envelope",
        "unknown_topic",
    ]
    assert collect_rows(audit_df, "example_message_id", "verdict", "messages") == [
        (i, verdict, 1) for i, verdict in enumerate(expected)
    ]


def test_reconciliation_matches_rows_as_multisets(spark):
    messages = [
        Message(i, "shop", START_TIME, None, plain.envelope(make_event(uid)))
        for i, uid in enumerate("aab")
    ]
    landed_rows = [("shop", *make_event(uid).values()) for uid in "abbb"]
    report_df = envelopes.reconcile_landed_rows(
        make_df(spark, messages * 2, MESSAGES_SCHEMA),
        make_df(spark, landed_rows, LANDED_ROWS_SCHEMA),
    )
    assert collect_rows(
        report_df, "sent", "landed", "matched", "missing", "surplus"
    ) == [(3, 4, 2, 1, 2)]


def test_unpaired_surrogates_are_distinct_user_ids(spark):
    payloads = [
        '{"Uid":"\\ud800"}',
        '{"Uid":"?"}',
        '{"Uid":"\\uD800"}',
        '{"Uid":"\\ud801"}',
    ]
    latest_df = get_latest_per_user(
        make_df(
            spark,
            [
                make_record(record_id, payload)
                for record_id, payload in enumerate(payloads)
            ],
            RECORDS_SCHEMA,
        )
    )
    assert collect_rows(latest_df, "record_id", "uid", "events") == [
        (1, "?", 1),
        (2, "\\ud800", 2),
        (3, "\\ud801", 1),
    ]


def test_abandoned_carts(spark):
    cart = {"t": "cart", "total_price": "7000"}
    purchase = {"t": "purchase"}
    archive_df = make_archive_df(
        spark,
        *[("bought", 0, cart), ("bought", 100, purchase)],
        *[
            ("came back", 0, cart),
            ("came back", 50, {}),
            ("came back", DAY + 50, purchase),
        ],
        *[
            ("too late", 0, purchase),
            ("too late", 1, cart),
            ("too late", DAY + 2, purchase),
        ],
    )
    expected = [
        (3, "came back", 7_000, timestamp_at(50), 5),
        (7, "too late", 7_000, timestamp_at(1), None),
    ]
    assert collect_rows(visits.find_abandoned_carts(archive_df)) == expected


def test_cohort_uses_price_branch_of_first_arrival(spark):
    high_price = {"total_price": "50000"}
    archive_df = make_archive_df(
        spark,
        ("a", 0, {}),
        ("a", 9, high_price),
        ("a", 2 * WEEK, high_price),
        ("b", 5, {}),
        ("c", WEEK, high_price),
    )
    assert collect_rows(branches.compute_weekly_retention(archive_df)) == [
        (MONDAY, "below", 0, 2, 2, 1.0),
        (MONDAY, "below", 2, 2, 1, 0.5),
        (date(2024, 3, 11), "above", 0, 1, 1, 1.0),
    ]


def test_threshold_sweep_counts_user_in_both_branches(spark):
    archive_df = make_archive_df(
        spark,
        *(
            (uid, 0, {"total_price": price})
            for uid, price in zip("aab", ("5", "20", "10"))
        ),
    )
    assert collect_rows(branches.sweep_thresholds(archive_df, step=10, highest=20)) == [
        (10, 2, 1, 2, 1, 1),
        (20, 1, 2, 1, 2, 1),
    ]


def test_session_page_exit_and_return_time_reports(spark):
    page_views = [
        (0, "home"),
        (10, "shoes"),
        (30, "shoes"),
        (130.999, "cart"),
        (231.999, "home"),
    ]
    archive_df = make_archive_df(
        spark, *(("a", second, {"intag": page}) for second, page in page_views)
    )
    sessions = collect_rows(
        visits.build_sessions(archive_df),
        "session_no",
        "events",
        "pages",
        "entry_page",
        "exit_page",
    )
    assert sessions == [(1, 4, 3, "home", "cart"), (2, 1, 1, "home", "home")]
    assert collect_rows(pages.compute_exit_rates(archive_df)) == [
        ("cart", 1, 0, 1, 0, 1.0, None),
        ("home", 2, 2, 1, 1, 0.5, 10.0),
        ("shoes", 2, 0, 0, 0, 0.0, 60.4995),
    ]
    assert collect_rows(pages.exit_paths(archive_df)) == [
        (1, "home", "shoes", "cart", 1, 1)
    ]
    assert collect_rows(visits.compute_return_times(archive_df)) == [
        (MONDAY, "view", 2, 1, 1, 1, 1, 101_000)
    ]


def test_funnel_counts_only_in_order_steps(spark):
    steps = [
        ("a", "view"),
        ("a", "cart"),
        ("a", "click"),
        ("a", "purchase"),
        ("b", "view"),
        ("c", "click"),
    ]
    archive_df = make_archive_df(
        spark, *((uid, second, {"t": step}) for second, (uid, step) in enumerate(steps))
    )
    actual = collect_rows(
        visits.compute_funnel(archive_df).filter("gender_side = 'female'"),
        "step_no",
        "reached",
        "left_here",
    )
    assert actual == [(1, 2, 1), (2, 1, 1), (3, 0, 0), (4, 0, 0)]


def test_late_event_causes_premature_exit(spark):
    archive_df = make_archive_df(
        spark, ("a", 10, {}), ("a", -500, {"lag": 520}), ("b", 10, {})
    )
    assert collect_rows(exits.find_premature_exits(archive_df)) == [
        (2, "a", timestamp_at(50), timestamp_at(10), "late_event")
    ]
    assert collect_rows(exits.count_users_per_tick(archive_df)) == [
        (timestamp_at(50), 3, 1, 1),
        (timestamp_at(150), 0, 1, 0),
    ]
    assert collect_rows(exits.count_exits_by_branch(archive_df)) == [
        (MONDAY, "below", "female", 2, 2, 2_000)
    ]
