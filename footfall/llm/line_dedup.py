"""Deduplicate boilerplate lines across documents, such as notices and navigation.

Two Bloom filters identify candidate duplicate lines. Only the candidates are shuffled, as SHA-256
digests, for an exact count, and only documents containing a candidate are shuffled for rewriting.
"""

from collections.abc import Iterable
from functools import partial
from hashlib import sha256
from itertools import batched, compress, islice
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.bloom import DuplicateBloomFilter
from footfall.llm.frames import quoted_col
from footfall.llm.texts import count_code_points, text_or_empty, utf8_bytes
from footfall.operators.frames import unused_column_name, with_column_evaluated_once
from footfall.operators.joins import lookup_join
from footfall.session import materialize

_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct({"key": pa.binary(), "lines": pa.list_(pa.int32())})
)
_TEXT_BATCH_SIZE = 256


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 128 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines repeated across documents, and add ``n_lines`` (the original count) and ``n_dropped``.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has
    at least ``min_chars`` code points and appears in at least ``min_documents`` documents, only the first
    or last of them by id (per ``keep``) retains its occurrences. ``max_filter_bytes`` caps the size of the
    broadcast Bloom filter. Exceeding its capacity increases shuffle volume but does not change the result.

    All rows are returned. A NULL or empty text counts as one empty line and is left unchanged. A text
    whose lines are all dropped becomes empty. Lines are compared in full, regardless of length. Rows with
    the same id count as one document, and NULL ids sort first. Empty input returns no rows. Other columns
    pass through, but the two count columns overwrite existing columns of the same name.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError(
            "min_documents must be at least 2, and keep either 'first' or 'last'"
        )
    text = utf8_bytes(text_col)
    bloom_filter = DuplicateBloomFilter.build(
        docs.select(text),
        partial(_hash_text_lines, min_chars=min_chars),
        max_filter_bytes,
    )
    candidates = _find_duplicate_candidates(
        text, docs.sparkSession.sparkContext.broadcast(tuple(bloom_filter)), min_chars
    )

    row_key_col, dropped_col, lines_col = (
        unused_column_name(docs, prefix) for prefix in ("row", "cut", "lines")
    )
    row_key = F.struct(
        quoted_col(id_col).alias("id"), F.xxhash64(text).alias("text_hash")
    )
    candidates_df = docs.select(
        row_key.alias("row"), F.inline_outer(candidates)
    ).filter(F.col("key").isNotNull())
    lines_to_drop_df = _find_lines_to_drop(
        materialize(candidates_df), min_documents, keep
    ).toDF(row_key_col, dropped_col)

    candidate_docs = (
        docs.filter(F.size(candidates) > 0)
        .withColumn(row_key_col, row_key)
        .join(lines_to_drop_df, row_key_col, "left")
        .drop(row_key_col)
    )
    passthrough_docs = docs.filter(F.size(candidates) == 0).withColumn(
        dropped_col, F.lit(None)
    )
    split_df = with_column_evaluated_once(
        candidate_docs.union(passthrough_docs),
        lines_col,
        F.split(text_or_empty(text_col), "\n"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda line_idx: F.col(lines_col)[line_idx]), "\n"
    )
    return split_df.withColumns(
        {
            text_col: F.when(
                F.col(dropped_col).isNull(), quoted_col(text_col)
            ).otherwise(deduplicated_text),
            "n_lines": F.size(lines_col).cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
        }
    ).drop(dropped_col, lines_col)


def _extract_line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each line key of at least ``min_chars`` code points to its line indices."""
    indices_by_key = {}
    for line_idx, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
        if len(key) >= min_chars and (
            len(key) >= 4 * min_chars or count_code_points(key) >= min_chars
        ):
            indices_by_key.setdefault(key, []).append(line_idx)
    return indices_by_key


def _hash_keys(keys_per_text: Iterable[Iterable[bytes]]) -> np.ndarray:
    return np.fromiter(
        (xxh3_64_intdigest(key) for keys in keys_per_text for key in keys), np.uint64
    )


def _hash_text_lines(texts: pa.Array, min_chars: int) -> np.ndarray:
    return _hash_keys(_extract_line_keys(text.as_py(), min_chars) for text in texts)


def _find_duplicate_candidates(
    text: Column, broadcast_filter: Broadcast, min_chars: int
) -> Column:
    """Return the digest and line indices of each key the Bloom filter flags as a possible duplicate."""

    def find_candidate_keys(texts: pa.Array) -> pa.Array:
        results = []
        for batch in batched(
            (_extract_line_keys(value.as_py(), min_chars) for value in texts),
            _TEXT_BATCH_SIZE,
        ):
            candidate_mask = iter(
                DuplicateBloomFilter(*broadcast_filter.value)
                .may_hold(_hash_keys(batch))
                .tolist()
            )
            for keys in batch:
                candidates = compress(keys.items(), islice(candidate_mask, len(keys)))
                results.append(
                    [
                        (sha256(key).digest(), line_indices)
                        for key, line_indices in candidates
                    ]
                )
        return pa.array(results, _CANDIDATES_ARROW_TYPE)

    return F.arrow_udf(
        find_candidate_keys, "array<struct<key: binary, lines: array<int>>>"
    )(text)


def _find_lines_to_drop(
    candidates_df: DataFrame, min_documents: int, keep: str
) -> DataFrame:
    """Return the line indices to drop for each affected ``row``."""
    doc_key = F.struct("row.id")
    duplicates_df = (
        candidates_df.select("key", doc_key.alias("document"))
        .distinct()
        .groupBy("key")
        .agg(
            F.count("*").alias("documents"),
            (F.min if keep == "first" else F.max)("document").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
    )
    return (
        lookup_join(candidates_df, F.col("key"), duplicates_df, "repeat", F.col("row"))
        .filter(F.col("repeat.keeper") != doc_key)
        .select("row", F.explode("lines").alias("line"))
        .groupBy("row")
        .agg(F.collect_set("line"))
    )
