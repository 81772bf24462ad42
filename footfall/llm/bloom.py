"""A pair of Bloom filters for detecting hashes that may occur more than once in a corpus.

The filters are sharded by hash. The seen-once filter grows with the corpus and stays local to the task
that owns its shard. The seen-twice filter holds only duplicates, and is OR-folded to a bounded size
before it is shared. Neither has false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.frames import shuffle_partitions

# All bits for a hash fall in one 64-bit word. These settings give a false positive rate of about 1 in 200.
_BITS_PER_HASH = 4
_HASHES_PER_WORD = 4
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Hasher = Callable[[pa.Array], np.ndarray]


class DuplicateBloomFilter(NamedTuple):
    """The concatenated shards of the seen-twice filter. Shard ``n`` is ``words[starts[n]:starts[n + 1]]``."""

    words: np.ndarray
    starts: np.ndarray

    @classmethod
    def build(
        cls, df: DataFrame, hashes_of: Hasher, max_bytes: int
    ) -> DuplicateBloomFilter:
        """Build a filter of at most ``max_bytes`` by applying ``hashes_of`` to the single column of ``df``."""
        max_words = max(1, max_bytes // 8)
        shards = min(shuffle_partitions(df), max_words)
        shard_filters = (
            df.mapInArrow(
                partial(_route_shard_updates, hashes_of=hashes_of, shards=shards),
                "shard long, hashes binary",
            )
            .withColumn(
                "load",
                F.sum(F.octet_length("hashes") / 8)
                .over(Window.partitionBy("shard"))
                .cast("long"),
            )
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_build_filter_shards, max_words=max_words // shards),
                "shard long, words binary",
            )
        )
        bytes_by_shard = dict(shard_filters.collect())
        shard_words = [
            np.frombuffer(bytes_by_shard.get(shard, bytes(8)), np.uint64)
            for shard in range(shards)
        ]
        return cls(np.concatenate(shard_words), np.cumsum([0, *map(len, shard_words)]))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking which of the unsigned ``hashes`` may be duplicates."""
        shard = _get_shard_index(hashes, len(self.starts) - 1)
        start = self.starts[shard]
        mask = _get_bit_mask(hashes)
        return (
            self.words[start + _get_word_index(hashes, self.starts[shard + 1] - start)]
            & mask
            == mask
        )


def _get_shard_index(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes * _GOLDEN_RATIO >> 32).astype(np.int64) % shards


def _get_word_index(hashes: np.ndarray, num_words: np.ndarray | int) -> np.ndarray:
    return (hashes >> 6 * _BITS_PER_HASH).astype(np.int64) % num_words


def _get_bit_mask(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [np.uint64(1) << (hashes >> 6 * bit & 63) for bit in range(_BITS_PER_HASH)]
    )


def _compute_filter_words(num_hashes: int) -> int:
    """Return the filter size in words, as a power of two so that the filter can be folded to a smaller size."""
    return 1 << (num_hashes // _HASHES_PER_WORD).bit_length()


def _route_shard_updates(
    batches: Iterator[pa.RecordBatch], hashes_of: Hasher, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's hashes grouped by shard. Each hash is emitted at most twice per batch."""
    for batch in batches:
        unique_hashes, counts = np.unique(hashes_of(batch[0]), return_counts=True)
        hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
        hashes = hashes[np.argsort(_get_shard_index(hashes, shards))]
        shard_ids, starts = np.unique(
            _get_shard_index(hashes, shards), return_index=True
        )
        updates = [
            shard_hashes.tobytes() for shard_hashes in np.split(hashes, starts)[1:]
        ]
        yield pa.record_batch(
            {"shard": shard_ids, "hashes": pa.array(updates, pa.binary())}
        )


def _build_filter_shards(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[pa.RecordBatch]:
    updates = (update for batch in batches for update in batch.to_pylist())
    for (shard, num_hashes), shard_updates in groupby(
        updates, lambda update: (update["shard"], update["load"])
    ):
        seen_once, seen_twice = np.zeros(
            (2, _compute_filter_words(num_hashes)), np.uint64
        )
        for update in shard_updates:
            hashes, counts = np.unique(
                np.frombuffer(update["hashes"], np.uint64), return_counts=True
            )
            word_idx = _get_word_index(hashes, len(seen_once))
            mask = _get_bit_mask(hashes)
            is_duplicate = (seen_once[word_idx] & mask == mask) | (counts > 1)
            np.bitwise_or.at(seen_twice, word_idx[is_duplicate], mask[is_duplicate])
            np.bitwise_or.at(seen_once, word_idx, mask)
        estimated_duplicates = int(np.bitwise_count(seen_twice).sum()) // _BITS_PER_HASH
        num_words = min(
            len(seen_twice),
            _compute_filter_words(estimated_duplicates),
            1 << max_words.bit_length() - 1,
        )
        folded = np.bitwise_or.reduce(seen_twice.reshape(-1, num_words))
        yield pa.record_batch({"shard": [shard], "words": [folded.tobytes()]})
