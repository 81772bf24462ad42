"""Pack documents into training sequences using best-fit decreasing bin packing with conflicts.

Only documents longer than a sequence are split into multiple chunks. Chunks are hash-partitioned into
shards of bounded size, which spreads large sources and duplicate clusters across all shards. Within a
shard, chunks are placed longest first, each in the fullest sequence with enough capacity and no conflict.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from footfall.llm.frames import quoted_col
from footfall.llm.texts import WORD, text_or_empty, word_count
from footfall.operators.frames import hash_bucket
from footfall.session import materialize

_SEQUENCES_PER_SHARD = 2**24


@dataclass(frozen=True)
class PackingRules:
    """Per-sequence constraints: at most ``capacity`` tokens from at most ``max_sources`` sources.

    ``rivals`` lists pairs of sources that must not share a sequence. A source paired with itself is limited
    to one document per sequence. Members of the same duplicate cluster never share a sequence, since the
    model could copy one from the other.
    """

    capacity: int = 2048
    max_sources: int = 4
    rivals: tuple[tuple[str | None, str | None], ...] = ()

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("capacity and max_sources must be positive")


def pack_best_fit(
    chunks: list[tuple[int, object, str | None]], rules: PackingRules
) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each (size, cluster, source) chunk in order. A None cluster never conflicts."""
    source_bit = _assign_bit_masks(source for _, _, source in chunks)
    cluster_bit = _assign_bit_masks(cluster for _, cluster, _ in chunks) | {None: 0}
    conflict_masks = dict.fromkeys(source_bit, 0)
    for source_a, source_b in rules.rivals:
        if source_a in source_bit and source_b in source_bit:
            conflict_masks[source_a] |= source_bit[source_b]
            conflict_masks[source_b] |= source_bit[source_a]

    # Bins are (residual capacity, bin id, source mask, cluster mask), sorted by ascending residual capacity.
    bins, n_bins = [], 0
    for cluster, cluster_chunks in groupby(chunks, itemgetter(1)):
        # Temporarily remove bins containing this cluster, so a long run of duplicates checks each only once.
        excluded_bins = []
        for size, _, source in cluster_chunks:
            idx = bisect_left(bins, (size,))
            while idx < len(bins):
                residual, bin_id, source_mask, cluster_mask = bins[idx]
                if cluster_mask & cluster_bit[cluster]:
                    excluded_bins.append(bins.pop(idx))
                elif (
                    source_mask & conflict_masks[source]
                    or (source_mask | source_bit[source]).bit_count()
                    > rules.max_sources
                ):
                    idx += 1
                else:
                    del bins[idx]
                    break
            else:
                residual = rules.capacity
                bin_id = n_bins
                source_mask = 0
                cluster_mask = 0
                n_bins += 1
            yield bin_id, rules.capacity - residual
            if residual > size:
                insort(
                    bins,
                    (
                        residual - size,
                        bin_id,
                        source_mask | source_bit[source],
                        cluster_mask | cluster_bit[cluster],
                    ),
                )
        for excluded_bin in excluded_bins:
            insort(bins, excluded_bin)


def _assign_bit_masks(values: Iterable) -> dict:
    return {value: 1 << idx for idx, value in enumerate(dict.fromkeys(values))}


def pack_documents(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    size: Column | None = None,
    cluster: Column | None = None,
    shard_size: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Assign document chunks to sequences, returning one placement row per chunk.

    The output columns are the id, ``source``, ``cluster``, ``copy``, ``start`` and ``n_tokens`` (within the
    document), ``sequence_id`` and ``offset`` (within the sequence). ``size`` is a document's token count and
    defaults to its word count. ``cluster`` identifies its duplicate cluster and defaults to a hash of its text.
    The result is independent of row order and partitioning; ties are broken by cluster, source and id.

    Each token is placed exactly once, regardless of text length. A document with no tokens (NULL or blank
    text, NULL or negative size) gets one row with no sequence. NULL is a valid source and id, and a NULL
    cluster never conflicts. Duplicate rows are each packed, with a zero-based ``copy`` index. Empty input
    returns no rows. Other columns are ignored, regardless of their names.
    """
    if not 0 < shard_size <= 2**16:
        raise ValueError("shard_size must be from 1 to 65536")
    size = F.greatest(
        (word_count(text_col) if size is None else size).cast("long"), F.lit(0)
    )
    cluster = F.xxhash64(text_or_empty(text_col)) if cluster is None else cluster
    metadata_df = docs.select(
        quoted_col(id_col), quoted_col(source_col).cast("string"), cluster, size
    )
    metadata_df = metadata_df.toDF("id", "source", "cluster", "size")
    counts_df = materialize(metadata_df.groupBy(metadata_df.columns).count())

    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(rules.capacity)
    )
    chunks_df = (
        counts_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        )
        .withColumn("start", F.explode(chunk_starts))
        .withColumn(
            "n_tokens", F.least(F.col("size") - F.col("start"), F.lit(rules.capacity))
        )
        .drop("size", "count")
    )
    non_empty_df = chunks_df.filter(F.col("n_tokens") > 0)
    n_shards = max(1, ceil(non_empty_df.count() / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("cluster", "source", "id", "copy", "start")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
        chunks = list(
            zip(
                *(shard[name].to_pylist() for name in ("n_tokens", "cluster", "source"))
            )
        )
        bin_ids, offsets = zip(*pack_best_fit(chunks, rules))
        base_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
        packed = shard.drop_columns("shard").append_column(
            "sequence_id", [[base_id + bin_id for bin_id in bin_ids]]
        )
        return packed.append_column("offset", [offsets])

    output_schema = (
        StructType(list(chunks_df.schema))
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return (
        non_empty_df.withColumn("shard", hash_bucket(n_shards, *chunks_df.columns))
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
        .unionByName(chunks_df.filter(F.col("n_tokens") == 0), allowMissingColumns=True)
        .withColumnRenamed("id", id_col)
    )


def build_packed_texts(
    docs: DataFrame,
    placements_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build sequences from word-based placements: ``sequence_id``, ``n_tokens``, and ordered ``ids`` and ``texts``.

    Each chunk's words are joined with single spaces. Rows of ``docs`` with the same id must have the same text.
    """
    doc_id = quoted_col(id_col).alias("id")
    texts_df = docs.select(
        F.struct(doc_id).alias("document"), text_or_empty(text_col).alias("text")
    ).distinct()
    doc_chunks_df = (
        placements_df.filter(F.col("sequence_id").isNotNull())
        .groupBy(F.struct(doc_id).alias("document"), "copy")
        .agg(
            F.collect_list(
                F.struct("sequence_id", "offset", "start", "n_tokens")
            ).alias("pieces")
        )
    )
    chunk_words = F.slice(
        "words", F.col("start").cast("int") + 1, F.col("n_tokens").cast("int")
    )
    chunk = F.struct(
        "offset", "document.id", F.array_join(chunk_words, " ").alias("text")
    )
    return (
        texts_df.join(doc_chunks_df, "document")
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
        .select("document", "words", F.inline("pieces"))
        .groupBy("sequence_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sort_array(F.collect_list(chunk)).alias("parts"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.id").alias("ids"),
            F.col("parts.text").alias("texts"),
        )
    )
