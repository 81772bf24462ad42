"""Tests for license detection: phrase matching, rules and overlap resolution."""

import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from footfall.llm.licenses import (
    BASE_PHRASES,
    LicenseRule,
    LicenseScanner,
    scan_licenses,
    load_default_rules,
)
from footfall.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    stored,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

SCANNER = LicenseScanner(load_default_rules(), BASE_PHRASES)


def reference_findings(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    mentions = {
        start: label
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(mentions.values())))
    return (
        len(words),
        len(mentions),
        min(mentions, default=None),
        max(mentions, default=None),
        labels,
    )


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
        ("under the GNU Lesser General Public License, version 2.1.", ["lgpl-2.1"]),
        ("GNU Affero General Public License", ["agpl"]),
        ("This is not licensed under the MIT License, but under GPLv3.", ["gpl-3.0"]),
        (
            "See https://creativecommons.org/licenses/by-nc-sa/4.0/ or the MIT\nlicence",
            ["cc-by-nc-sa", "mit"],
        ),
        (
            "Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software",
            ["mit"],
        ),
        ("Tous droits réservés.", ["all-rights-reserved"]),
        ("Er kam mit der Apache in die public library, ohne license.", []),
    ],
)
def test_detects_expected_licenses(text, labels):
    assert [detection[0] for detection in SCANNER.scan(text.encode())[2]] == labels


def test_resolves_overlaps_by_containment_then_priority():
    patterns = {"inner": "b", "high": "c d", "low": "a b c"}
    rules = [
        LicenseRule(label, ("c",), pattern, 1.0) for label, pattern in patterns.items()
    ]
    assert [
        detection[0]
        for detection in LicenseScanner(rules, {}).scan(b"a b c . a b c d . b")[2]
    ] == ["low", "high", "inner"]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(st.data())
def test_no_rule_can_match_without_one_of_its_keywords(data):
    assert len(SCANNER.rules) > 250
    for rule in SCANNER.rules:
        text = data.draw(
            st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True)
        )
        assert set(text.split()) & set(rule.keywords), (rule, text)


def test_matches_reference_on_sample_dataset(spark, data_dir):
    actual = collect_rows(license_findings(spark, str(data_dir / "sf0.01")))
    expected = sorted(
        (row["doc_id"], *reference_findings(row["text"]))
        for row in stored(data_dir / "sf0.01", "documents")
    )
    assert [row[:6] for row in actual] == expected
    for *_, base_labels, labels, score in actual:
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )


def test_handles_edge_case_rows(spark):
    long_text = "é\U0001f6d2 " * 200_000 + "(MIT_License) émit license mit licenses"
    texts = [
        long_text,
        "not licensed under the Apache License",
        "not licensed under the Apache License",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, zip([None, 1, 1, *range(2, 99)], texts))
    )
    scanned_df = scan_licenses(docs_df)
    assert_columns_preserved(
        scanned_df, docs_df, "n_words", "mentions", "detections", "labels", "score"
    )
    assert get_physical_plan(scanned_df).count("ArrowEvalPython") == 1

    long_row, negated_row, *rest = actual = scanned_df.orderBy("doc_id").collect()
    assert [row.n_words for row in actual] == [
        reference_findings(text)[0] for text in texts
    ]
    assert [
        (mention.word, long_text[mention.start : mention.end])
        for mention in long_row.mentions
    ] == [(200_000, "MIT_License")]
    assert (negated_row.labels, negated_row.detections, negated_row.score) == (
        ["apache"],
        [],
        0,
    )
    assert rest[0] == negated_row and all(row.labels == [] for row in rest[1:])


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
