"""Vectorized construction of the skip-chain model's token graph for a batch of texts.

A token is a word or a single non-word character. In scripts written without spaces, each letter
is a word. Every word is a node, and the remaining tokens only provide context for nearby nodes.
A "plain" word contains no uppercase letters or digits.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from footfall.llm.skip_chain import Graph

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_CASELESS = 8
_UNSPACED = 16
_JOINER = 32
_MARK = 64
_KIND_BITS = 7
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT | _CASELESS
_UNSPACED_SCRIPTS = (
    "CJK",
    "IDEOGRAPHIC",
    "HIRAGANA",
    "KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
)

# Code points below this use a precomputed lookup table. The rest are classified on demand.
_TABLE_SIZE = 0x2100
_CONTEXT_SIZE = 4
# Separates texts so that a token's context window never reaches into another text.
_PADDING = "\n" * _CONTEXT_SIZE
_LENGTH_BUCKET_BOUNDS = (2, 3, 4, 5, 6, 9, 13, 19, 28)
_HASH_MULTIPLIER = 0x5851F42D4C957F2D
_HASH_MULTIPLIER_INVERSE = (pow(_HASH_MULTIPLIER, -1, 2**64) + 2**63) % 2**64 - 2**63


def _get_char_kind(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    name = unicodedata.name(character, "").removeprefix("HALFWIDTH ")
    if (
        character.isalnum()
        or unicodedata.category(character)[0] == "M"
        and not name.startswith("VARIATION")
    ):
        if name.startswith(_UNSPACED_SCRIPTS):
            return _UNSPACED
        if character.islower() or name.startswith("COMBINING"):
            return _LOWER
        return _UPPER if character.istitle() else _CASELESS
    return (
        _JOINER
        if character in "-_"
        else 0 if character.isspace() and character != "\n" else _MARK
    )


def _normalize_char(character: str) -> int:
    """Return a normalized code point, so that words match regardless of case, character width and accents."""
    base, *rest = unicodedata.normalize("NFKD", character).lower()
    return ord(base if all(map(unicodedata.combining, rest)) else character.lower()[0])


def _classify_code_point(point: int) -> tuple[int, int]:
    return _get_char_kind(chr(point)), _normalize_char(chr(point))


_KINDS, _FOLDED = map(
    np.array, zip(*map(_classify_code_point, range(_TABLE_SIZE))), (np.uint8, np.uint32)
)


def _classify_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character kind and normalized form of each code point."""
    kinds = _KINDS.take(code_points, mode="clip")
    normalized = _FOLDED.take(code_points, mode="clip")
    lookup_misses = np.flatnonzero(code_points >= _TABLE_SIZE)
    if len(lookup_misses):
        distinct, inverse = np.unique(code_points[lookup_misses], return_inverse=True)
        kinds[lookup_misses], normalized[lookup_misses] = np.array(
            list(map(_classify_code_point, distinct.tolist()))
        )[inverse].T
    return kinds, normalized


class Mentions(NamedTuple):
    """The ``first`` and ``last`` node of each word, or of each character bigram in unspaced scripts.

    Mentions in the same text share a key if their normalized forms match.
    """

    keys: np.ndarray
    first: np.ndarray
    last: np.ndarray
    plain: np.ndarray

    def spread(self, labels: np.ndarray) -> np.ndarray:
        """Propagate ``labels`` to unlabeled mentions with the same key, if the source or target is ``plain``."""
        is_tagged = (labels[self.first] > 0) & (labels[self.first] == labels[self.last])
        propagated = np.zeros_like(labels)
        for source_mask, target_mask in (
            (is_tagged, self.plain),
            (is_tagged & self.plain, ~self.plain),
        ):
            source_keys, first_indices = np.unique(
                self.keys[source_mask], return_index=True
            )
            targets = np.flatnonzero(target_mask & _isin_sorted(self.keys, source_keys))
            source_labels = labels[self.first[source_mask][first_indices]][
                np.searchsorted(source_keys, self.keys[targets])
            ]
            propagated[self.first[targets]] = propagated[self.last[targets]] = (
                source_labels
            )
        return np.where(labels > 0, labels, propagated)


class TokenGraph(NamedTuple):
    """The graph, plus each node's text index, code point offsets and whether it directly ``follows`` a word.

    Three edge types connect adjacent nodes, nodes separated by one punctuation mark, and distant mentions
    of the same normalized word in a text that contain an uppercase letter or digit. These skip edges form a
    binary tree, which needs no more edges than a chain but passes a message to a thousand mentions in twenty
    steps. A name with no capitalization or cue is indistinguishable from other words and would outweigh the
    cued mention, so labels propagate to such ``mentions`` in one direction only.
    """

    graph: Graph
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    follows: np.ndarray
    mentions: Mentions


class _Tokens:
    """A tokenized text with token offsets, character kinds and substring hashing."""

    def __init__(self, text: str):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds, normalized = _classify_code_points(code_points)
        in_word = kinds & _ALPHANUMERIC > 0
        is_joiner = (kinds[1:-1] == _JOINER) | (code_points[1:-1] == ord("'")) & (
            kinds[2:] == _UPPER
        )
        in_word[1:-1] |= in_word[:-2] & in_word[2:] & is_joiner
        continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
        self.starts = np.flatnonzero((kinds > 0) & ~continues_word[:-1])
        self.ends = np.flatnonzero((kinds > 0) & ~continues_word[1:]) + 1
        self.first_kinds = kinds[self.starts].astype(np.int64)
        kinds[self.starts] = 0
        self.later_kinds = np.bitwise_or.reduceat(kinds, self.starts).astype(np.int64)

        # A substring's polynomial hash is a difference of prefix sums, divided by the power at its start offset.
        self._sums = np.zeros(len(code_points) + 1, np.int64)
        np.cumsum(
            np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER)) * normalized,
            out=self._sums[1:],
        )
        self._inverses = np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER_INVERSE))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of ``words``, as expected by ``build_token_graph``."""
    tokens = _Tokens(" ".join([_PADDING, *words]))
    return np.unique(tokens.hashes(tokens.starts, tokens.ends))


def build_token_graph(
    texts: Sequence[str], gazetteer: np.ndarray, common_words: np.ndarray
) -> TokenGraph:
    """Build the token graph, keeping ``texts`` independent. ``common_words`` become nodes but not ``mentions``."""
    tokens = _Tokens(_PADDING.join(["", *texts, ""]))
    token_indices = np.flatnonzero(tokens.first_kinds & (_ALPHANUMERIC | _UNSPACED))
    starts = tokens.starts[token_indices]
    ends = tokens.ends[token_indices]
    offsets = (
        np.cumsum([0, *(len(text) + _CONTEXT_SIZE for text in texts)]) + _CONTEXT_SIZE
    )
    text_indices = np.searchsorted(offsets, starts, side="right") - 1

    token_hashes = tokens.hashes(tokens.starts, tokens.ends)
    shapes = tokens.first_kinds << _KIND_BITS | tokens.later_kinds
    word = {
        shift: token_hashes[token_indices + shift] for shift in range(-_CONTEXT_SIZE, 3)
    }
    shape = {shift: shapes[token_indices + shift] for shift in (-2, -1, 0, 1)}
    gazetteer_mask = _isin_sorted(token_hashes, gazetteer)
    in_gazetteer = {shift: gazetteer_mask[token_indices + shift] for shift in (-1, 0)}
    templates = [
        (word[0],),
        (shape[0], np.searchsorted(_LENGTH_BUCKET_BOUNDS, ends - starts, side="right")),
        (
            shape[0],
            tokens.hashes(starts, np.minimum(starts + 4, ends)),
            ends - starts > 15,
        ),
        (shape[0], tokens.hashes(np.maximum(ends - 6, starts), ends)),
        (shape[0], in_gazetteer[0], shape[1]),
        (shape[-1], shape[0]),
        (word[-1], shape[0]),
        (word[-2], word[-1]),
        (word[-3], word[-2], word[-1]),
        (word[-1],),
        (word[1],),
        (word[0] == word[-1], word[0] == word[1]),
        (word[1], word[2]),
    ]
    kinds = (tokens.first_kinds | tokens.later_kinds)[token_indices]
    is_plain = kinds & (_UPPER | _DIGIT) == 0
    # Without capitalization to mark where a name ends, its later words need a wider context that includes the cue.
    wide_templates = [
        (in_gazetteer[-1],),
        (shape[-2], word[0]),
        (word[-2],),
        (word[-3], word[-2]),
        (word[-4], word[-3], shape[-2]),
    ]
    templates += [
        (is_plain * _combine_hashes(0, *template, shape[-1]),)
        for template in wide_templates
    ]
    # Most plain words are not PII in any context, so each script gets its own weights. Cue features are shared.
    script_salt = is_plain * kinds << 32
    templates = [(first + script_salt, *rest) for first, *rest in templates]
    templates += [(word[-2], word[-1]), (word[-3], word[-2], word[-1])]
    features = np.stack(
        [_combine_hashes(index, *template) for index, template in enumerate(templates)]
    )

    # Exclude initials and short numbers, which repeat by chance.
    is_linkable = ends - starts > np.where(
        tokens.first_kinds[token_indices] == _DIGIT, 5, 1
    )
    keys = _combine_hashes(0, text_indices, word[0])
    linked_nodes, tree_ids, skip_edges = _build_skip_trees(
        np.flatnonzero(is_linkable & ~is_plain), keys, token_indices
    )

    # Disconnect skip-linked nodes from plain neighbors, whose evidence would accumulate against a frequent word.
    has_skip_edges = np.bincount(linked_nodes, minlength=len(token_indices)) > 0
    is_disconnected = (
        (np.diff(word[0]) == 0)
        | has_skip_edges[:-1] & is_plain[1:]
        | is_plain[:-1] & has_skip_edges[1:]
    )
    gap = np.where(is_disconnected, 0, np.diff(token_indices))
    adjacent = np.flatnonzero(gap == 1)
    next_is_punctuation = (shape[1] >= _JOINER << _KIND_BITS) & (word[1] != ord("\n"))
    before_punctuation = np.flatnonzero((gap == 2) & next_is_punctuation[:-1])
    edges = [
        (adjacent, adjacent + 1),
        (before_punctuation, before_punctuation + 1),
        skip_edges,
    ]
    graph = Graph(
        features,
        _compute_shared_feature_values(features, linked_nodes, tree_ids),
        edges,
    )

    starts_bigram = (kinds == _UNSPACED) & (shape[1] == shape[0])
    first_nodes = np.flatnonzero(
        starts_bigram | is_linkable & ~_isin_sorted(word[0], common_words)
    )
    mentions = Mentions(
        (keys + starts_bigram * word[1])[first_nodes],
        first_nodes,
        first_nodes + starts_bigram[first_nodes],
        is_plain[first_nodes],
    )
    follows_word = np.diff(token_indices, prepend=0) == 1
    return TokenGraph(
        graph,
        text_indices,
        starts - offsets[text_indices],
        ends - offsets[text_indices],
        follows_word,
        mentions,
    )


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return np.zeros(len(hashes), bool)
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )


def _build_skip_trees(
    nodes: np.ndarray, keys: np.ndarray, token_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Link distant ``nodes`` that share a key into binary trees. Return the linked nodes, tree IDs and edges."""
    sorted_nodes = nodes[np.argsort(keys[nodes], kind="stable")]
    is_distant_repeat = (keys[sorted_nodes[1:]] == keys[sorted_nodes[:-1]]) & (
        np.diff(token_indices[sorted_nodes]) > 2
    )
    continues_tree = np.concatenate([[False], is_distant_repeat, [False]])[
        : len(sorted_nodes) + 1
    ]
    is_linked = continues_tree[:-1] | continues_tree[1:]
    linked_nodes = sorted_nodes[is_linked]
    positions = np.arange(is_linked.sum())
    roots = np.maximum.accumulate(
        np.where(continues_tree[:-1][is_linked], 0, positions)
    )
    has_parent = positions > roots
    return (
        linked_nodes,
        roots,
        (
            linked_nodes[(roots + (positions - roots - 1) // 2)[has_parent]],
            linked_nodes[has_parent],
        ),
    )


def _compute_shared_feature_values(
    features: np.ndarray, linked_nodes: np.ndarray, tree_ids: np.ndarray
) -> np.ndarray:
    """Scale a feature shared by n mentions of a word by 1/n, so frequency alone does not determine the label."""
    values = np.ones(features.shape)
    for template_features, template_values in zip(features, values):
        _, inverse, counts = np.unique(
            template_features[linked_nodes] + tree_ids,
            return_inverse=True,
            return_counts=True,
        )
        template_values[linked_nodes] = 1 / counts[inverse]
    return values


def _combine_hashes(seed: int, *parts: np.ndarray) -> np.ndarray:
    combined = np.full(len(parts[0]), seed + 1 << 40)
    for part in parts:
        combined = (combined + part) * _HASH_MULTIPLIER
        combined ^= combined >> 29
    return combined
