"""Test pattern-based and model-based PII detection. All names, numbers and credentials are synthetic."""

import hashlib
import re
from dataclasses import replace
from functools import partial
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.pii import PiiTagger, default_tagger, detect_pii, redact
from footfall.llm.pii_examples import caseless_examples, made_up_examples
from footfall.llm.pii_patterns import Span, pattern_spans
from footfall.llm.queries import personal_data
from footfall.llm.skip_chain import Graph, SkipChain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    prose,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TEXT_FRAGMENTS = [
    *"aé_@. -+(1",
    "@b.c",
    "0255",
    ".256",
    "1.2.3",
    "4111 1111 1111 1111",
    "55501",
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        if kind == "card":
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2))
                for i, digit in enumerate(reversed(digits))
            )
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in match.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def extract_pii(text: str, tagger: PiiTagger) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in tagger.spans([text])[0]]


@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == reference_spans(text)


def test_belief_propagation_labels_match_exact_marginals_on_tree():
    rng = np.random.default_rng(0)
    nodes = np.arange(6)
    edges = [
        (np.array([0, 1, 3]), np.array([1, 2, 4])),
        (np.array([1, 4]), np.array([4, 5])),
    ]
    assignments = np.array(list(product(range(3), repeat=6)))
    for _ in range(20):
        model = SkipChain(
            np.arange(7), rng.normal(size=(7, 3)), rng.normal(size=(2, 3, 3))
        )
        scores = model.weights[nodes + 1, assignments].sum(axis=1)
        for pair_weights, (src, dst) in zip(model.pairs, edges):
            scores += pair_weights[assignments[:, src], assignments[:, dst]].sum(axis=1)
        marginals = np.array(
            [np.bincount(assignments[:, node], np.exp(scores)) for node in nodes]
        )
        selected_marginals = marginals[
            nodes, model.labels(Graph(nodes[None] + 1, np.ones((1, 6)), edges))
        ]
        assert (selected_marginals > 0.95 * marginals.max(axis=1)).all()


def test_skip_edges_propagate_context_to_distant_and_similar_mentions():
    text = f"Ménétrier was late. {prose(1, 2_000)} We met Dr. Ménétrier in Lagos, where MENETRIER lives. I like Lagos."
    tagger = default_tagger()
    assert extract_pii(text, tagger) == [
        ("name", "Ménétrier"),
        ("name", "Ménétrier"),
        ("name", "MENETRIER"),
    ]
    assert extract_pii(text.replace("Dr. ", ""), tagger) == []
    linear_chain = replace(
        tagger,
        model=replace(
            tagger.model, pairs=tagger.model.pairs * np.array([1, 1, 0])[:, None, None]
        ),
    )
    assert extract_pii(text, linear_chain) == [("name", "Ménétrier")]


def test_frequency_alone_does_not_determine_labels_and_texts_are_independent():
    texts = [
        "Okonkwo left the room. " * 3_000 + "Then came Mr. Okonkwo again.",
        "we like Okonkwo a lot. " * 3_000,
    ]
    assert list(map(len, default_tagger().spans(texts))) == [3_001, 0]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        # The names and the password are synthetic test data.
        ("my name is john smith", [("name", "john smith")]),
        ('password = "letmein"', [("secret", "letmein")]),
        (
            "We met Dr. Okonkwo today. Later okonkwo left.",
            [("name", "Okonkwo"), ("name", "okonkwo")],
        ),
        ("我叫王伟。今天王伟没有来。", [("name", "王伟")] * 2),
        ("제 이름은 김민수 입니다", [("name", "김민수")]),
        ("اسمي محمد الخطيب", [("name", "محمد الخطيب")]),
        (
            "He lives at 12 Elm Street now. It is a quiet street.",
            [("address", "12 Elm Street")],
        ),
        ("my name is jo@example.org", [("email", "jo@example.org")]),
        ("the password is required. please contact us", []),
        ("今天天气很好，我们去公园。", []),
    ],
)
def test_tags_words_without_uppercase_or_digits(text, wanted):
    assert extract_pii(text, default_tagger()) == wanted


def test_tagger_learns_labels_on_lowercase_words():
    words = re.findall("[a-z]+", prose(3, 300).lower())
    tagger = PiiTagger.fit(
        [
            (f"pet {pet} eats {food}", [Span("pet", 4, 4 + len(pet))])
            for pet, food in pairwise(words)
        ]
    )
    assert extract_pii("pet rex eats fish", tagger) == [("pet", "rex")]


@pytest.mark.parametrize(
    "generate",
    [made_up_examples, partial(made_up_examples, lower_case=True), caseless_examples],
    ids=["usual", "lower case", "caseless"],
)
def test_accuracy_on_held_out_examples(generate):
    tagger = default_tagger()
    examples = generate(400, seed=1)
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    spans = tagger.spans([text for text, _ in examples])
    predicted = {
        (i, span)
        for i, text_spans in enumerate(spans)
        for span in text_spans
        if span.kind in tagger.kinds
    }
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_tagger_learns_custom_entity_types(spark):
    rows = [
        (f"badge B{number} in room R{number}", [("badge", 6, 10)])
        for number in range(100, 250)
    ] + [(None, None)]
    rows += [
        (f"room R{number} for badge B{number}", [("badge", 20, 24)])
        for number in range(250, 400)
    ]
    training_df = table(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )
    assert extract_pii(
        "room X777 needs badge Y888", PiiTagger.fit_table(training_df, max_examples=250)
    ) == [("badge", "Y888")]


def test_stored_documents_match_reference(spark, data_dir):
    results_by_id = {
        row.doc_id: row
        for row in personal_data(spark, str(data_dir / "sf0.01")).collect()
    }
    for row in stored(data_dir / "sf0.01", "documents"):
        spans, result = reference_spans(row["text"]), results_by_id[row["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert result[1:6] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert result.spans.startswith(serialized_spans)
    assert (
        sum(
            bool(re.search("name|address|identifier", row.spans))
            for row in results_by_id.values()
        )
        <= len(results_by_id) / 200
    )


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    long_prefix = "x" * 500_000 + " " + "1" * 500_000 + " \U0001f6d2 "
    cases = {text: text or "" for text in EDGE_CASE_TEXTS} | {
        f"{long_prefix}jo@example.org": f"{long_prefix}<email>",
        "Dear Ada Quill, call +1.202.255.0100 now": "Dear <name>, call <phone> now",
        'the token = "3f9a0c77d1e24b58a6c09e1d7b3f5a2c" leaked': 'the token = "<secret>" leaked',
    }
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text in cases] * 2)
    )
    detected_df = detect_pii(docs)
    assert_columns_preserved(detected_df, docs, "spans")
    redacted = collect_rows(redact(detected_df), "text", "redacted")
    assert len(redacted) == 2 * len(cases)
    assert [result[-60:] for text, result in redacted if result != cases[text]] == []


def test_empty_input(spark):
    assert detect_pii(make_documents(spark, [])).collect() == []
