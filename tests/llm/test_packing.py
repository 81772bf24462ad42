"""Test sequence packing against a brute-force reference and by round-tripping the packed sequences."""

from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.packing import (
    PackingRules,
    pack_best_fit,
    pack_documents,
    build_packed_texts,
)
from footfall.llm.queries import packed_sequences
from tests.llm.corpus import make_documents, prose, stored, with_conflicting_columns
from tests.support import collect_rows

_pieces_strategy = st.lists(
    st.tuples(
        st.integers(1, 12),
        st.none() | st.integers(0, 4),
        st.sampled_from(["a", "b", "c", None]),
    )
)


def reference_best_fit(
    pieces: list[tuple], rules: PackingRules
) -> list[tuple[int, int]]:
    bins, placements = [], []
    for size, cluster, source in pieces:
        candidates = [
            (-used, bin_index)
            for bin_index, bin_pieces in enumerate(bins)
            if (used := sum(piece[0] for piece in bin_pieces)) + size <= rules.capacity
            and (cluster is None or all(cluster != piece[1] for piece in bin_pieces))
            and len({source, *(piece[2] for piece in bin_pieces)}) <= rules.max_sources
            and not any(
                {source, piece[2]} == set(pair)
                for piece in bin_pieces
                for pair in rules.rivals
            )
        ]
        negated_offset, bin_index = min(candidates, default=(0, len(bins)))
        if not candidates:
            bins.append([])
        bins[bin_index].append((size, cluster, source))
        placements.append((bin_index, -negated_offset))
    return placements


def assert_valid_packing(rows: list, rules: PackingRules) -> int:
    """Assert that each sequence is contiguous from offset 0 and conflict-free, and return the sequence count."""
    sequences = defaultdict(list)
    for row in sorted(
        (row for row in rows if row.n_tokens), key=lambda row: row.offset
    ):
        assert row.offset == sum(
            previous.n_tokens for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        assert sum(row.n_tokens for row in pieces) <= rules.capacity
        assert len({row.cluster for row in pieces}) == len(pieces)
        assert len({row.source for row in pieces}) <= rules.max_sources
    return len(sequences)


@given(
    _pieces_strategy,
    st.integers(1, 3),
    st.sampled_from([(), (("a", "b"),), (("a", "a"), (None, "c"))]),
)
def test_best_fit_selects_tightest_compatible_bin(
    pieces, max_sources, incompatible_sources
):
    rules = PackingRules(12, max_sources, incompatible_sources)
    assert list(pack_best_fit(pieces, rules)) == reference_best_fit(pieces, rules)


def test_stored_documents_pack_with_high_utilization(spark, data_dir):
    rows = packed_sequences(spark, str(data_dir / "sf0.01")).collect()
    packed_tokens = sum(
        (Counter({row.doc_id: row.n_tokens}) for row in rows), Counter()
    )
    input_rows = stored(data_dir / "sf0.01", "documents")
    assert packed_tokens == {
        row["doc_id"]: len(row["text"].encode().split()) for row in input_rows
    }
    assert (
        packed_tokens.total() / (2048 * assert_valid_packing(rows, PackingRules()))
        > 0.97
    )


def test_packing_preserves_all_words_when_a_third_of_rows_are_duplicates(spark):
    texts = {
        doc_id: prose(doc_id % 3 and doc_id, 7 + (doc_id % 3 and doc_id) % 150)
        for doc_id in range(600)
    }
    docs = make_documents(spark, texts.items())
    rules = PackingRules(64)
    placements = pack_documents(docs, rules, shard_size=200)
    rows = placements.collect()
    assert_valid_packing(rows, rules)
    assert sorted(rows) == sorted(
        pack_documents(
            make_documents(spark, texts.items(), 3), rules, shard_size=200
        ).collect()
    )

    piece_texts = {
        (row.sequence_id, doc_id): text
        for row in build_packed_texts(docs, placements).collect()
        for doc_id, text in zip(row.ids, row.texts)
    }
    reconstructed = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        reconstructed[row.doc_id] += piece_texts[row.sequence_id, row.doc_id].split()
    assert reconstructed == {doc_id: text.split() for doc_id, text in texts.items()}


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, "w " * 204_801),
    ]
    placements = pack_documents(with_conflicting_columns(make_documents(spark, rows)))
    assert_valid_packing(placements.collect(), PackingRules())
    assert collect_rows(
        placements.selectExpr(
            "doc_id", "copy", "start", "n_tokens", "sequence_id IS NULL"
        )
    ) == [
        (None, 0, 0, 1, False),
        (1, 0, 0, 0, True),
        (2, 0, 0, 0, True),
        (3, 0, 0, 2, False),
        (3, 1, 0, 2, False),
        *(
            (4, 0, start, min(2048, 204_801 - start), False)
            for start in range(0, 204_801, 2048)
        ),
    ]


def test_empty_input(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []
