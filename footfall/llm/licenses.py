"""Detect licence statements using prioritized signature rules.

Each rule is a regular expression with a keyword prefilter, so most texts are matched against few
rules or none. A match contained in another is suppressed, so that "Lesser General Public License" is
not also reported as the GPL. Remaining overlaps are resolved by priority, with earlier rules taking
precedence. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import with_struct_fields
from footfall.llm.texts import apply_text_udf, utf8_bytes

# Phrases that are always reported, regardless of which rules match.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_SUPPRESSED_LABEL = "-"
_PATTERN_MACROS = {"<L>": "licen[sc]e", "<V>": "(?:version |ver |v ?)?"}
_MATCH_SPANS_SCHEMA = "array<struct<label: string, word: long, start: long, end: long, confidence: double>>"

# Lowercases A-Z and replaces each non-alphanumeric ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class LicenseRule(NamedTuple):
    """A licence signature rule. See ``license_rules.txt`` for how patterns are matched."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


class _Match(NamedTuple):
    """A match with byte offsets into the normalized, space-joined words."""

    priority: int
    start: int
    end: int
    label: str
    confidence: float


def load_default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt``, highest priority first."""
    rules, confidence = [], 0.0
    for line in (
        files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if line.startswith("["):
            confidence = float(line.strip("[]").split()[-1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(" ; ")
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            rules.append(
                LicenseRule(label, tuple(keywords.split()), pattern, confidence)
            )
    return rules


class LicenseScanner:
    """Matches text against compiled rules and phrases, using a keyword index to select candidate rules."""

    def __init__(self, rules: Sequence[LicenseRule], phrases: Mapping[str, str]):
        self.rules = rules
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self.phrases = {
            f" {phrase} ".encode(): label for phrase, label in phrases.items()
        }
        self.gates = {phrase.split()[-1]: [] for phrase in self.phrases}
        for priority, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.gates.setdefault(keyword.encode(), []).append(priority)
        self.keywords = frozenset(self.gates)

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, the phrase mentions, and the detections left after overlap resolution."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        matched_keywords = self.keywords.intersection(words)
        if not matched_keywords:
            return len(words), [], []
        joined_words = b" %b " % b" ".join(words)
        matches = [
            _Match(
                priority,
                *match.span(),
                self.rules[priority].label,
                self.rules[priority].confidence,
            )
            for priority in {
                priority
                for keyword in matched_keywords
                for priority in self.gates[keyword]
            }
            for match in self.patterns[priority].finditer(joined_words)
        ]
        detections = [
            match
            for match in _resolve_overlaps(matches, len(joined_words))
            if match.label != _SUPPRESSED_LABEL
        ]
        return (
            len(words),
            _to_match_spans(list(self._phrase_hits(joined_words)), normalized),
            _to_match_spans(detections, normalized),
        )

    def _phrase_hits(self, joined_words: bytes) -> Iterator[_Match]:
        for phrase, label in self.phrases.items():
            start = -1
            while (start := joined_words.find(phrase, start + 1)) >= 0:
                yield _Match(0, start, start + len(phrase) - 1, label, 1.0)


def _resolve_overlaps(matches: list[_Match], text_length: int) -> Iterator[_Match]:
    """Drop matches contained in another match, then those that overlap a higher-priority match."""
    outermost = []
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.priority)
    ):
        if not outermost or match.end > outermost[-1].end:
            outermost.append(match)
    covered = np.zeros(text_length, bool)
    for match in sorted(outermost):
        if not covered[match.start : match.end].any():
            covered[match.start : match.end] = True
            yield match


def _to_match_spans(matches: list[_Match], normalized: bytes) -> list[tuple]:
    """Convert matches to spans in text order, each with its first word index and code point offsets."""
    if not matches:
        return []
    byte_values = np.frombuffer(normalized, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(byte_values != 0x20, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    joined_ends = np.cumsum(ends - starts + 1)
    continuation_offsets = np.flatnonzero(byte_values & 0xC0 == 0x80)
    spans = []
    for match in sorted(matches, key=lambda match: match.start):
        first_word, last_word = np.searchsorted(
            joined_ends, [match.start + 1, match.end]
        )
        byte_range = np.array([starts[first_word], ends[last_word]])
        spans.append(
            (
                match.label,
                first_word,
                *(byte_range - np.searchsorted(continuation_offsets, byte_range)),
                match.confidence,
            )
        )
    return spans


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    phrases: Mapping[str, str] = BASE_PHRASES,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``mentions`` (from ``phrases``), ``detections`` (from ``rules``), ``labels`` and ``score``.

    A word is a run of ASCII alphanumeric or non-ASCII characters. Each mention and detection has a
    ``label``, the zero-based index of its first ``word``, ``start`` and ``end`` offsets in code points,
    and a ``confidence``. ``labels`` holds the sorted, distinct labels from both. ``score`` is the
    highest detection confidence, or 0 if there are no detections.

    Each row is scanned independently and in full, so duplicate rows get identical results. NULL and
    empty texts have no words or matches. Empty input returns no rows. Other columns pass through
    unchanged, including NULLs, but the five output columns overwrite existing columns of the same name.
    """
    scanner = LicenseScanner(load_default_rules() if rules is None else rules, phrases)
    scan_result = apply_text_udf(
        scanner.scan,
        f"n_words long, mentions {_MATCH_SPANS_SCHEMA}, detections {_MATCH_SPANS_SCHEMA}",
        utf8_bytes(text_col),
    )
    return with_struct_fields(docs, scan_result).withColumns(
        {
            "labels": F.sort_array(F.array_union("mentions.label", "detections.label")),
            "score": F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)),
        }
    )
