"""Wrapper induction using union-free regular expressions over page tokens.

An expression is a sequence of terms: elements, groups and text slots, each of which may be optional or
repeated. There is no alternation. Aligning a new page's expression with a wrapper resolves every
mismatch: texts that differ are removed from their slot's constants, a run with extra occurrences becomes
a repeated group, and a run missing from one side becomes optional (Crescenzi et al., VLDB 2001).
"""

from __future__ import annotations

from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import count
from typing import NamedTuple

from xxhash import xxh3_128_hexdigest

from footfall.llm.html_tokens import CLOSE_TOKEN, TEXT_TOKEN
from footfall.llm.nesting import run_trampolined

MAX_TEXT_SAMPLES = 4

# These tags are ambiguous without a class, so their first child's name is appended to theirs.
_GENERIC_TAGS = frozenset(("div", "table", "tr", "td"))
# Child names longer than this are hashed, so that names do not grow with nesting depth.
_MAX_LITERAL_CHARS = 64


class SlotStats(NamedTuple):
    """Text statistics for a slot, aggregated over the pages that fill it.

    ``constants`` holds the hashes of the texts common to all those pages, and ``witnesses`` identifies
    the first few distinct subjects among them.
    """

    pages: int
    blocks: int
    chars: int
    link_chars: int
    constants: list[int]
    witnesses: list[int]

    def __add__(self, other: SlotStats) -> SlotStats:
        return SlotStats(
            self.pages + other.pages,
            self.blocks + other.blocks,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.constants
            and sorted(set(self.constants).intersection(other.constants)),
            sorted({*self.witnesses, *other.witnesses})[:MAX_TEXT_SAMPLES],
        )


@dataclass
class Term:
    """An expression tree node: an element or group with ``children``, or a text slot.

    A slot holds its block indices in a page expression, and ``SlotStats`` in a wrapper.
    """

    name: str
    children: list[Term]
    repeated: bool = False
    optional: bool = False
    slot: list[int] | SlotStats | None = None

    @property
    def is_group(self) -> bool:
        return self.name.startswith("(")

    @property
    def members(self) -> list[str]:
        """The name of this term, or the names of its members if it is a group."""
        return self.name.replace("(", "").replace(")", "").split()

    @cached_property
    def places(self) -> dict[str, list[int]]:
        """Child positions keyed by each child's first member. Cached, so the term must not be mutated afterwards."""
        positions = {}
        for pos, child in enumerate(self.children):
            positions.setdefault(child.members[0], []).append(pos)
        return positions

    def walk(self) -> Iterator[Term]:
        """Yield this term and all its descendants in document order."""
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += reversed(term.children)

    def slots(self) -> list[Term]:
        return [term for term in self.walk() if term.name == TEXT_TOKEN]

    def to_lists(self) -> list:
        """Flatten the expression into a JSON-serialisable list of terms, omitting slot contents."""
        return [
            [term.name, len(term.children), int(term.repeated), int(term.optional)]
            for term in self.walk()
        ]

    @classmethod
    def from_lists(cls, records: list, slots: Iterator) -> Term:
        result = []
        parent_lists = [result]
        for name, num_children, repeated, optional in records:
            term = cls(
                name,
                [],
                bool(repeated),
                bool(optional),
                next(slots) if name == TEXT_TOKEN else None,
            )
            parent_lists.pop().append(term)
            parent_lists += [term.children] * num_children
        return result[0]

    def __str__(self) -> str:
        rendered = []
        for term in reversed(list(self.walk())):
            inner = " ".join([rendered.pop() for _ in term.children])
            body = (
                term.name
                if term.name == TEXT_TOKEN
                else f"({inner})" if term.is_group else f"<{term.name}: {inner}>"
            )
            rendered.append(
                body + ("", "?", "+", "*")[term.optional + 2 * term.repeated]
            )
        return rendered[0]


def build_expression(tokens: Iterable[str]) -> Term:
    """Build the expression for one page, collapsing repeated runs."""
    stack, block_indices = [Term("page", [])], count()
    for token in tokens:
        if token == TEXT_TOKEN:
            stack[-1].children.append(Term(TEXT_TOKEN, [], slot=[next(block_indices)]))
        elif token == CLOSE_TOKEN:
            element = stack.pop()
            if element.name in _GENERIC_TAGS:
                child_name = element.children[0].name
                element.name += f">{child_name if len(child_name) <= _MAX_LITERAL_CHARS else xxh3_128_hexdigest(child_name.encode())}"
            if len(element.children) > 1:
                element.children = run_trampolined(_collapse_repeats(element.children))
            stack[-1].children.append(element)
        else:
            stack.append(Term(token, []))
    return Term("page", run_trampolined(_collapse_repeats(stack[0].children)))


def generalise(wrapper: Term, other: Term) -> Term:
    """Generalise ``wrapper`` in place to also match what ``other`` does. ``other`` must not be reused."""
    return run_trampolined(_generalise(wrapper, other))


def _generalise(wrapper: Term, other: Term) -> Generator:
    wrapper.repeated |= other.repeated
    wrapper.optional |= other.optional
    if wrapper.name == TEXT_TOKEN:
        wrapper.slot += other.slot
        return wrapper
    merged, has_mismatch = [], False
    for left, right in _align(wrapper.children, other.children):
        if left and right:
            merged.append((yield _generalise(left, right)))
        else:
            merged.append(left or right)
            merged[-1].optional = has_mismatch = True
    wrapper.children = (yield _collapse_repeats(merged)) if has_mismatch else merged
    return wrapper


def generalise_all(expressions: Iterable[Term]) -> Term:
    """Merge ``expressions`` into one wrapper, pairwise as in merge sort, so that large wrappers are rarely aligned."""
    pending = []
    for ordinal, expression in enumerate(expressions, 1):
        while ordinal % 2 == 0:
            expression = generalise(pending.pop(), expression)
            ordinal = ordinal // 2
        pending.append(expression)
    return reduce(generalise, pending)


def align_slot_stats(page: Term, wrapper: Term | None) -> list[SlotStats | None]:
    """For each slot of ``page``, return the stats of the aligned ``wrapper`` slot, or None if it is unmatched."""
    slot_stats, stack = [], [(wrapper, page)]
    while stack:
        wrapper_term, page_term = stack.pop()
        if page_term.name == TEXT_TOKEN:
            slot_stats.append(wrapper_term and wrapper_term.slot)
        else:
            pairs = _align(
                _find_candidates(wrapper_term, page_term) if wrapper_term else [],
                page_term.children,
            )
            stack += [pair for pair in reversed(pairs) if pair[1]]
    return slot_stats


def _find_candidates(wrapper: Term, page: Term) -> list[Term]:
    """Return the children of ``wrapper`` that could match those of ``page``, plus their next siblings to preserve gaps."""
    if len(wrapper.children) <= 2 * len(page.children):
        return wrapper.children
    names = {name for child in page.children for name in child.members}
    positions = {
        pos + offset
        for name in names
        for pos in wrapper.places.get(name, ())
        for offset in (0, 1)
    }
    return [
        wrapper.children[pos] for pos in sorted(positions - {len(wrapper.children)})
    ]


def _names(terms: list[Term]) -> list[str]:
    return [term.name for term in terms]


def _group_name(terms: list[Term]) -> str:
    return f"({' '.join(_names(terms))})"


def _as_single_term(terms: list[Term]) -> Term:
    return terms[0] if len(terms) == 1 else Term(_group_name(terms), terms)


def _collapse_repeats(terms: list[Term]) -> Generator:
    """Collapse adjacent runs with identical names into one repeated term, shortest runs first."""
    while period := _shortest_period(names := _names(terms)):
        collapsed, pos = [], 0
        while pos < len(terms):
            run, end = names[pos : pos + period], pos + period
            if names[end : end + period] != run:
                collapsed.append(terms[pos])
                pos += 1
                continue
            repeated_term = _as_single_term(terms[pos:end])
            while names[end : end + period] == run:
                yield _generalise(
                    repeated_term, _as_single_term(terms[end : end + period])
                )
                end += period
            repeated_term.repeated = True
            collapsed.append(repeated_term)
            pos = end
        terms = collapsed
    return terms


def _shortest_period(names: list[str]) -> int:
    """Return the length of the shortest run that immediately repeats, or 0 if there is none."""
    for period in range(1, min(len(names) // 2, len(names) - len(set(names))) + 1):
        # Any run of this length covers one of these positions, so it is enough to search outward from them.
        for pos in range(0, len(names) - period, period):
            start = end = pos
            while end + period < len(names) and names[end] == names[end + period]:
                end += 1
            while 0 < start < end and names[start - 1] == names[start - 1 + period]:
                start -= 1
            if end - start >= period:
                return period
    return 0


def _regroup(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group each run of ``terms`` that appears as a group in ``other_terms``."""
    groups = {term.name: term.children for term in other_terms if term.is_group}
    if not groups:
        return terms
    periods = {}
    for run in groups.values():
        periods.setdefault(run[0].name, set()).add(len(run))
    grouped, pos = [], 0
    while pos < len(terms):
        runs = (
            terms[pos : pos + period]
            for period in sorted(periods.get(terms[pos].name, ()), reverse=True)
        )
        run = next(
            (run for run in runs if _group_name(run) in groups), terms[pos : pos + 1]
        )
        grouped.append(_as_single_term(run))
        pos += len(run)
    return grouped


def find_matching_blocks(
    left_names: list[str], right_names: list[str]
) -> list[tuple[int, int, int]]:
    """Return sorted (left start, right start, length) matches: the first longest common run, then recursively each side.

    This is equivalent to ``difflib`` without its junk heuristic, which would take cubic time on frequent names.
    Here each name is encoded as one character, and a search stops as soon as no longer run is possible.
    """
    char_by_name = {
        name: chr(code)
        for code, name in enumerate(set(left_names) & set(right_names), 2)
    }
    left = "".join([char_by_name.get(name, "\0") for name in left_names])
    right = "".join([char_by_name.get(name, "\1") for name in right_names])
    matches = []
    stack = [(0, len(left), 0, len(right), len(right))]
    while stack:
        left_start, left_end, right_start, right_end, max_size = stack.pop()
        left_pos, size = left_start, 0
        while left_pos + size < left_end and size < max_size:
            candidate = left[left_pos : left_pos + size + 1]
            if (
                "\0" not in candidate
                and (right_pos := right.find(candidate, right_start, right_end)) >= 0
            ):
                best, size = (left_pos, right_pos), size + 1
            else:
                left_pos += 1
        if size:
            left_pos, right_pos = best
            matches.append((left_pos, right_pos, size))
            stack.append((left_start, left_pos, right_start, right_pos, size - 1))
            stack.append((left_pos + size, left_end, right_pos + size, right_end, size))
    return sorted(matches)


def _align(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences in order, pairing matched terms with each other and unmatched terms with None."""
    if _names(left) == _names(right):
        return list(zip(left, right))
    left, right = _regroup(left, right), _regroup(right, left)
    pairs, left_pos, right_pos = [], 0, 0
    for left_start, right_start, size in [
        *find_matching_blocks(_names(left), _names(right)),
        (len(left), len(right), 0),
    ]:
        pairs += [(term, None) for term in left[left_pos:left_start]] + [
            (None, term) for term in right[right_pos:right_start]
        ]
        left_pos, right_pos = left_start + size, right_start + size
        pairs += zip(left[left_start:left_pos], right[right_start:right_pos])
    return pairs
