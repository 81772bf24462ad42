"""Compare page flow metrics with direct solutions of the same linear systems."""

from itertools import pairwise

import numpy as np
import pytest

from footfall.operators.fixed_point import contract_chains, solve, split_hubs
from footfall.plans.visits import events_until_exit, page_rank
from tests import plain, samples
from tests.support import make_archive_row, make_df, collect_rows, write_tables

# Sample traffic plus edge cases: a dangling page, a page with only a self-loop, and a crawler repeating a cycle.
ARCHIVE = [
    *samples.ARCHIVE,
    make_archive_row(-1, "x", 0, intag="home"),
    make_archive_row(-2, "x", 1, intag="dead end"),
    *(
        make_archive_row(-10 - step, "y", step, intag="only itself")
        for step in range(5)
    ),
    *(
        make_archive_row(-100 - step, "crawler", step, intag=f"loop {step % 3}")
        for step in range(600)
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("pages"), web_log_archive=ARCHIVE)


@pytest.fixture(scope="module")
def flow():
    """Return the sorted pages, the transition count matrix, and the event count per page."""
    paths = [
        [row.intag for row in session]
        for session in plain.sessionize(row for row in ARCHIVE if row.intag is not None)
    ]
    pages = sorted({page for path in paths for page in path})
    transitions = np.zeros((len(pages), len(pages)))
    for path in paths:
        for source, target in pairwise(map(pages.index, path)):
            transitions[source, target] += 1
    return (
        pages,
        transitions,
        np.array([sum(path.count(page) for path in paths) for page in pages]),
    )


def test_page_rank(spark, folder, flow):
    pages, transitions, _ = flow
    num_pages = len(pages)
    links = transitions * (1 - np.eye(num_pages))
    probabilities = np.where(links.any(axis=1, keepdims=True), links, 1)
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_pages) - 0.85 * probabilities.T, np.full(num_pages, 0.15 / num_pages)
    )

    names, scores, in_degrees, out_degrees = map(
        list, zip(*collect_rows(page_rank(spark, folder)))
    )
    assert (names, in_degrees, out_degrees) == (
        pages,
        (links > 0).sum(axis=0).tolist(),
        (links > 0).sum(axis=1).tolist(),
    )
    assert scores == pytest.approx(expected, rel=1e-8)


def test_events_until_exit(spark, folder, flow):
    pages, transitions, event_counts = flow
    probabilities = transitions / event_counts[:, None]
    expected = np.linalg.solve(
        np.eye(len(pages)) - probabilities, probabilities.sum(axis=1)
    )

    names, counts, exits, estimates = map(
        list, zip(*collect_rows(events_until_exit(spark, folder)))
    )
    assert (names, counts, exits) == (
        pages,
        event_counts.tolist(),
        (event_counts - transitions.sum(axis=1)).tolist(),
    )
    assert estimates == pytest.approx(expected, rel=1e-8)
    assert estimates[pages.index("dead end")] == 0


def test_solver_raises_if_not_converged_within_max_cycles(spark):
    nodes_df = make_df(
        spark, [(node, 1.0) for node in range(40)], "node bigint, constant double"
    )
    edges_df = make_df(
        spark,
        [(node, node + 1, 1.0) for node in range(39)],
        "source bigint, target bigint, weight double",
    )
    with pytest.raises(ArithmeticError, match="no fixed point"):
        solve(nodes_df, edges_df, max_cycles=1)


def test_hub_split_across_tasks_propagates_to_all_nodes(spark):
    nodes_df = make_df(
        spark, [(node, 1.0) for node in range(1_001)], "node bigint, constant double"
    )
    edges = [
        edge for node in range(1, 1_001) for edge in ((0, node, 0.5), (node, 0, 0.001))
    ]
    edges_df = make_df(spark, edges, "source bigint, target bigint, weight double")
    assert (
        max(
            size
            for *_, size in split_hubs(edges_df, 100)
            .groupBy("source", "part")
            .count()
            .collect()
        )
        < 150
    )
    assert [
        value for _, value in collect_rows(solve(nodes_df, edges_df, part_size=100))
    ] == pytest.approx([4] + [3] * 1_000)


def test_chain_contraction_solves_long_chain_and_cycle_in_few_iterations(
    spark, written_plans
):
    nodes_df = make_df(
        spark,
        [(node, 1.0) for node in range(-3, 10_000)],
        "node bigint, constant double",
    )
    edges = [(node, node + 1, 1.0) for node in range(9_999)] + [
        (-1, -2, 1.0),
        (-2, -3, 1.0),
        (-3, -1, 0.5),
    ]
    edges_df = make_df(spark, edges, "source bigint, target bigint, weight double")
    solution_df = solve(*contract_chains(nodes_df, edges_df), max_cycles=1)
    assert [value for _, value in collect_rows(solution_df)] == pytest.approx(
        [6, 5, 4, *range(1, 10_001)]
    )
    assert len(written_plans) < 20
