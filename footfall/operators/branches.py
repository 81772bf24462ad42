"""Route rows to named branches. The branch is a single column, so any number of branches needs only one scan."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import json_values as J
from footfall.functions.prices import parse_threshold
from footfall.operators.events import (
    with_event_price,
    with_rejection_reason,
    with_field_values,
)

DEFAULT_THRESHOLD = 50_000

# Maps routed gender codes to branch names. Codes must match exactly; all others are dropped.
GENDER_BRANCHES = {"F": "female", "M": "male"}
PRICE_BRANCHES = ("above", "below")

# Name templates for the branch topics and their sink connectors.
PRICE_TOPIC = "%s-%s-topic"
PRICE_SINK = "branch_price_%s_%s_sink_connector"
GENDER_TOPIC = "%s-topic"
GENDER_SINK = "branch_gender_%s_sink_connector"

# Matches any price topic name and captures the threshold.
PRICE_TOPIC_PATTERN = r"\A(?:above|below)-([+-]?[0-9]+)-topic\z"


def first_match(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or NULL if there is none. NULL conditions count as false."""
    if not conditions:
        raise ValueError("a split needs at least one condition")
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def split(
    df: DataFrame, conditions: Mapping[str, Column], unmatched: str | None = None
) -> DataFrame:
    """Add a ``branch`` column. Rows matching no condition go to the ``unmatched`` branch if given, or are dropped."""
    if unmatched is None:
        return df.withColumn("branch", first_match(conditions)).filter(
            F.col("branch").isNotNull()
        )
    return df.withColumn(
        "branch", F.coalesce(first_match(conditions), F.lit(unmatched))
    )


def price_branch(
    price: Column,
    threshold: int | Column = DEFAULT_THRESHOLD,
    missing: str | None = None,
) -> Column:
    """Return ``above`` for prices at or above ``threshold``, ``below`` for lower prices and ``missing`` for NULL."""
    above, below = PRICE_BRANCHES
    return (
        F.when(price >= threshold, above)
        .when(price < threshold, below)
        .otherwise(missing)
    )


def gender_branch(gender: Column, default: str | None = None) -> Column:
    """Map a gender code to ``female`` or ``male``, falling back to ``default`` for other values and NULL."""
    return F.coalesce(
        first_match(
            {branch: gender == code for code, branch in GENDER_BRANCHES.items()}
        ),
        F.lit(default),
    )


def with_routing_columns(events_df: DataFrame) -> DataFrame:
    """Add the ``price`` and ``gender`` routing columns to parsed events. Catalyst prunes whichever is unused."""
    return with_field_values(with_event_price(events_df), ["gender"], J.as_text)


def price_topic(threshold: Column, threshold_text: Column) -> Column:
    """Return the topic for the ``price`` column. Its name uses ``threshold_text``, the threshold exactly as requested."""
    above_topic, below_topic = (
        F.format_string(PRICE_TOPIC, F.lit(branch), threshold_text)
        for branch in PRICE_BRANCHES
    )
    return F.when(F.col("price") >= threshold, above_topic).when(
        F.col("price") < threshold, below_topic
    )


def gender_topic() -> Column:
    """Return the topic for the ``gender`` column, or NULL if the code is not routed."""
    return first_match(
        {
            GENDER_TOPIC % branch: F.col("gender") == code
            for code, branch in GENDER_BRANCHES.items()
        }
    )


@dataclass(frozen=True, eq=False)
class BranchRule:
    """A routing rule for the branch job.

    ``topic`` is an expression over an event's ``price``, ``gender`` and ``fields`` that evaluates to its
    destination topic, or to NULL to drop it. Events missing any of the ``needed`` fields are quarantined.
    """

    name: str
    needed: tuple[str, ...]
    topic: Column
    sink_names: tuple[str, ...] = ()

    @property
    def job_name(self) -> str:
        """The name of the job that applies this rule, also used to label its quarantined records."""
        return f"branch_{self.name}"

    def route(self, records_df: DataFrame) -> DataFrame:
        """Add ``fields``, the quarantine ``reason`` and ``topic``. Records with no reason and no topic are to be dropped."""
        validated_df = with_routing_columns(
            with_rejection_reason(records_df, self.needed)
        )
        return validated_df.withColumn(
            "topic", F.when(F.col("reason").isNull(), self.topic)
        )

    @classmethod
    def by_price(cls, threshold: str | int) -> BranchRule:
        """Create a rule routing prices at or above ``threshold`` to ``above-N-topic`` and the rest to ``below-N-topic``."""
        topic = price_topic(F.lit(parse_threshold(threshold)), F.lit(str(threshold)))
        sink_names = tuple(
            PRICE_SINK % (branch, threshold) for branch in PRICE_BRANCHES
        )
        return cls(f"price_{threshold}", ("total_price",), topic, sink_names)

    @classmethod
    def by_gender(cls) -> BranchRule:
        """``F`` to ``female-topic`` and ``M`` to ``male-topic``."""
        sink_names = tuple(GENDER_SINK % branch for branch in GENDER_BRANCHES.values())
        return cls("gender", ("gender",), gender_topic(), sink_names)

    @classmethod
    def of(cls, criterion: str | None, value: str | int | None = None) -> BranchRule:
        """Create the rule for a job start request. Invalid arguments raise ``ValueError`` before any record is read."""
        if criterion == "price":
            return cls.by_price(value)
        if criterion == "gender":
            return cls.by_gender()
        raise ValueError(
            f"the criterion must be 'price' or 'gender', got {criterion!r}"
        )
