"""Detect and redact personally identifiable information (PII).

Patterns match fixed-format PII. A skip-chain conditional random field also detects names, street addresses,
credentials and ID numbers. Its skip edges connect mentions of the same word at any distance, so a name
identified once by a title such as "Dr." is also detected without it. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.pii_examples import (
    GIVEN_NAMES,
    COMMON_WORDS,
    generate_training_examples,
)
from footfall.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from footfall.llm.pii_tokens import build_token_graph, hash_words
from footfall.llm.skip_chain import SkipChain
from footfall.llm.texts import utf8_bytes

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# One prior per edge type. Adjacent tokens may have different labels, but mentions of the same word rarely do.
_PRIOR_DISAGREEMENT = (0, 0, 20)

# Unicode noncharacters are not treated as words, so the model cannot tag spans already matched by a pattern.
_MASK_CHARS = {kind: chr(0xFDD0 + idx) for idx, kind in enumerate(PATTERN_KINDS)}

_CHARS_PER_BATCH = 2**18
_EXAMPLE_BATCH_SIZE = 100


@dataclass(frozen=True)
class PiiTagger:
    """A trained PII tagger. Label 0 means "not PII", and the remaining labels map to ``kinds`` in order."""

    kinds: tuple[str, ...]
    gazetteer: np.ndarray
    ordinary: np.ndarray
    model: SkipChain

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        given_names: Sequence[str] = GIVEN_NAMES,
        common_words: Sequence[str] = COMMON_WORDS,
    ) -> PiiTagger:
        """Train on (text, spans) examples. Kinds in ``PATTERN_KINDS`` are handled by pattern matching instead.

        ``common_words`` can be tagged but do not propagate their labels: tagging "Elm Street" does not mark
        other mentions of "street" as addresses.
        """
        kinds = tuple(
            sorted(
                {span.kind for _, spans in examples for span in spans}.difference(
                    PATTERN_KINDS
                )
            )
        )
        if not kinds:
            raise ValueError("the examples have no spans to learn from")
        gazetteer = hash_words(given_names)
        common_hashes = hash_words(common_words)
        batches = []
        for batch in batched(examples, _EXAMPLE_BATCH_SIZE):
            nodes = build_token_graph(
                [_mask_spans(text, pattern_spans(text)) for text, _ in batch],
                gazetteer,
                common_hashes,
            )
            labels = np.zeros(len(nodes.starts), np.int64)
            for text_idx, (_, spans) in enumerate(batch):
                for span in (span for span in spans if span.kind in kinds):
                    in_span = (
                        (nodes.texts == text_idx)
                        & (nodes.starts < span.end)
                        & (nodes.ends > span.start)
                    )
                    labels[in_span] = kinds.index(span.kind) + 1
            batches.append((nodes.graph, labels))
        return cls(
            kinds,
            gazetteer,
            common_hashes,
            SkipChain.fit(batches, len(kinds) + 1, _PRIOR_DISAGREEMENT),
        )

    @classmethod
    def fit_table(cls, labelled_df: DataFrame, max_examples: int = 10_000) -> PiiTagger:
        """Train on the ``text`` and ``spans`` columns, using up to ``max_examples`` rows sampled by hash."""
        sample_df = (
            labelled_df.select("text", "spans")
            .dropna()
            .orderBy(F.xxhash64("text", "spans"))
            .limit(max_examples)
        )
        return cls.fit([(row.text, row.spans) for row in sample_df.collect()])

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's PII spans, ordered by kind (``PATTERN_KINDS`` first) and then by start offset."""
        spans_per_text = list(map(pattern_spans, texts))
        nodes = build_token_graph(
            list(map(_mask_spans, texts, spans_per_text)), self.gazetteer, self.ordinary
        )
        labels = nodes.mentions.spread(self.model.labels(nodes.graph))
        continues_span = np.append(
            nodes.follows & (labels == np.roll(labels, 1)), False
        )
        first = np.flatnonzero((labels > 0) & ~continues_span[:-1])
        last = np.flatnonzero((labels > 0) & ~continues_span[1:])
        model_spans = np.stack(
            [labels[first], nodes.texts[first], nodes.starts[first], nodes.ends[last]],
            axis=1,
        )
        for label, text_idx, start, end in sorted(model_spans.tolist()):
            spans_per_text[text_idx].append(Span(self.kinds[label - 1], start, end))
        return spans_per_text


@cache
def default_tagger() -> PiiTagger:
    """Return a cached tagger trained on the output of ``generate_training_examples``.

    Training takes a few seconds. Real annotations produce a more accurate tagger.
    """
    return PiiTagger.fit(generate_training_examples())


def detect_pii(
    docs: DataFrame, tagger: PiiTagger | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``spans``, with the ``kind``, ``start`` and exclusive ``end`` (in code points) of each PII detection.

    Spans are ordered by kind (``PATTERN_KINDS`` first) and then by start offset. Spans from different patterns
    may overlap; model spans never overlap another span. The model evaluates every word, in any case or script.

    Each row is scanned independently and in full, so duplicate rows get identical spans. A task needs about
    250 bytes of memory per character of its longest text, or 1,200 for scripts written without spaces. NULL
    and empty texts have no spans. Empty input returns no rows. Other columns pass through unchanged,
    including NULLs, but an existing ``spans`` column is overwritten.
    """
    tagger = tagger or default_tagger()

    def detect_batch(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(
            [spans for batch in _batch_texts(decoded) for spans in tagger.spans(batch)],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn(
        "spans", F.arrow_udf(detect_batch, _SPANS_SCHEMA)(utf8_bytes(text_col))
    )


def redact(tagged_docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``redacted`` to the output of ``detect_pii``, replacing each span with a placeholder like ``<email>``."""

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        segments_per_text = (
            _replace_spans(
                text.as_py().decode(errors="replace"),
                [Span(**span) for span in text_spans.as_py()],
                "<{}>".format,
            )
            for text, text_spans in zip(texts, spans)
        )
        return pa.array(
            [
                "".join(segment for segment, _ in segments)
                for segments in segments_per_text
            ],
            pa.string(),
        )

    return tagged_docs.withColumn(
        "redacted", F.arrow_udf(redact_batch, "string")(utf8_bytes(text_col), "spans")
    )


def _replace_spans(
    text: str, spans: list[Span], placeholder_fn: Callable[[str], str]
) -> Iterator[tuple[str, int]]:
    """Yield (segment, original length) pairs for ``text``, replacing each span with ``placeholder_fn(kind)``."""
    cursor = 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            yield text[cursor:start], start - cursor
            yield placeholder_fn(kind), end - start
        elif end > cursor:
            yield "", end - cursor
        cursor = max(cursor, end)
    yield text[cursor:], len(text) - cursor


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a mask character that encodes its kind for the model, padded to preserve offsets."""
    return "".join(
        segment.ljust(length)
        for segment, length in _replace_spans(text, spans, _MASK_CHARS.get)
    )


def _batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += len(text)
        if n_chars >= _CHARS_PER_BATCH:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch
