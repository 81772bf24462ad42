"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated, then bucketed by the pigeonhole principle: two fingerprints within a
small Hamming distance match exactly on some blocks of bits. Each bucket is indexed by a BK-tree, and
the trees are packed into shards of bounded size.

A skewed bucket is split across several shards. Searching within each shard already connects most of
a large cluster of near duplicates. That largest component, the *core*, needs no more internal edges,
so only the non-core trees are sent to all the probes of the bucket. The search is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from footfall.llm.bk_trees import BKForest
from footfall.llm.components import (
    LINKS_SCHEMA,
    roots,
    build_star_batch,
    with_components,
)
from footfall.llm.frames import quoted_col
from footfall.llm.texts import apply_text_udf, utf8_bytes
from footfall.operators.frames import unused_column_name, hash_bucket
from footfall.operators.joins import lookup_join
from footfall.session import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_TARGET_BUCKET_SIZE = 256
_CELL_ENTRY_BYTES = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of a text: the bitwise majority of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that two fingerprints within ``max_distance`` match under at least one.

    The width and number of masks grow with the fingerprint count to keep the typical bucket small.
    """
    blocks_per_mask = 1
    while blocks_per_mask < 4 and num_fingerprints > _TARGET_BUCKET_SIZE * 2 ** (
        _BITS * blocks_per_mask / (max_distance + blocks_per_mask)
    ):
        blocks_per_mask += 1
    num_blocks = max_distance + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(offset, _BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(blocks, blocks_per_mask)
    ]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, shard_size: int = 8192
) -> DataFrame:
    """Return edges between ``node`` values that give the same components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    distinct_nodes = materialize(fingerprints.select("node").distinct())
    num_nodes = distinct_nodes.count()
    masks = build_bucket_masks(num_nodes, max_distance)
    num_cells = max(1, ceil(2 * num_nodes * len(masks) / shard_size))
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask)) for mask in masks)
    )
    bucketed = distinct_nodes.withColumn("bucket", F.explode(buckets)).withColumn(
        "cell", F.pmod("bucket", num_cells)
    )

    shards = _build_shards(
        bucketed.withColumn("is_core", F.lit(False)), num_cells, shard_size
    )
    intra_shard_links = _probe_shards(shards, shards, max_distance)
    skewed_shards = shards.filter(F.col("rest") > 1)
    if skewed_shards.isEmpty():
        return intra_shard_links

    intra_shard_links = materialize(intra_shard_links)
    shards = _build_shards(
        _with_core_flag(skewed_shards, intra_shard_links, num_cells),
        num_cells,
        shard_size,
    )
    probes = shards.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.least("shard", F.col("rest") - 1)))
    )
    return intra_shard_links.union(
        _probe_shards(
            probes, shards.filter(F.col("shard") < F.col("rest")), max_distance
        )
    )


def _build_shards(bucketed: DataFrame, num_cells: int, shard_size: int) -> DataFrame:
    """Group fingerprints and their buckets into one row per shard, with at most about ``shard_size`` in each.

    A bucket never spans cells. A cell's first ``rest`` shards hold non-core fingerprints; later ones hold the core.
    """
    is_core = F.col("is_core")
    shard_counts = (
        F.greatest(F.ceil(F.count_if(condition) / shard_size), F.lit(1))
        for condition in (~is_core, is_core)
    )
    skewed_cells = (
        bucketed.groupBy("cell")
        .agg(*shard_counts)
        .toDF("key", "rest", "core")
        .filter("rest + core > 2")
    )
    num_non_core, num_core = (
        F.coalesce(f"crowd.{field}", F.lit(1)) for field in ("rest", "core")
    )
    shard_id = F.when(is_core, num_non_core + hash_bucket(num_core, "node")).otherwise(
        hash_bucket(num_non_core, "bucket", "node")
    )
    return materialize(
        lookup_join(
            bucketed,
            F.col("cell"),
            skewed_cells,
            "crowd",
            F.col("node"),
            num_cells * _CELL_ENTRY_BYTES,
        )
        .groupBy("cell", num_non_core.alias("rest"), shard_id.alias("shard"))
        .agg(F.collect_list(F.struct("bucket", "node")).alias("members"))
        .withColumns(
            {"buckets": F.col("members.bucket"), "members": F.col("members.node")}
        )
    )


def _with_core_flag(shards: DataFrame, links: DataFrame, num_cells: int) -> DataFrame:
    """Explode ``shards`` into members, setting ``is_core`` for each cell's largest component under ``links``."""
    members = shards.select("cell", F.inline(F.arrays_zip("buckets", "members"))).toDF(
        "cell", "bucket", "node"
    )
    joined = members.join(roots(links).withColumnRenamed("key", "node"), "node", "left")
    with_roots = materialize(joined.withColumn("root", F.coalesce("root", "node")))
    component_sizes = with_roots.groupBy(F.col("cell").alias("key"), "root").count()
    cores = component_sizes.groupBy("key").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    with_cores = lookup_join(
        with_roots,
        F.col("cell"),
        cores,
        "core",
        F.col("node"),
        num_cells * _CELL_ENTRY_BYTES,
    )
    return with_cores.select(
        "cell",
        "bucket",
        "node",
        (F.col("root") == F.col("core.largest")).alias("is_core"),
    )


def _probe_shards(probes: DataFrame, shards: DataFrame, radius: int) -> DataFrame:
    """Search the BK-trees of each probe row's target shard and return the resulting edges."""
    trees = shards.mapInArrow(
        _build_forests,
        "cell long, shard long, roots array<long>, nodes array<long>, edges array<long>",
    )
    # With a left join, only the trees can be broadcast. Spark broadcasts them if their measured size is
    # within its threshold, and otherwise shuffles each tree to the executor that holds its probes.
    return probes.join(trees, ["cell", "shard"], "left").mapInArrow(
        partial(_search_forests, radius=radius), LINKS_SCHEMA
    )


def _get_row_arrays(batch: pa.RecordBatch, row: int, *columns: str) -> list[np.ndarray]:
    return [batch[name][row].values.to_numpy() for name in columns]


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            BKForest.grow(*_get_row_arrays(batch, row, "buckets", "members"))
            for row in range(len(batch))
        ]
        arrays = [pa.array(values, pa.list_(pa.int64())) for values in zip(*forests)]
        yield pa.record_batch(
            [batch["cell"], batch["shard"], *arrays],
            names=["cell", "shard", *BKForest._fields],
        )


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in np.flatnonzero(batch["roots"].is_valid()):
            forest = BKForest(*_get_row_arrays(batch, row, *BKForest._fields))
            yield build_star_batch(
                forest.search(
                    *_get_row_arrays(batch, row, "buckets", "members"), radius
                )
            )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``text_hash``, ``fingerprint`` (signed) and ``component_id`` of each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id``
    is the smallest id in the connected component. A text shorter than a shingle counts as one shingle.
    NULL and blank texts get fingerprint 0, which is linked like any other. Texts are never truncated.
    Rows with duplicate or NULL ids are clustered by their own texts, and ``component_id`` is NULL only
    if the component has no other id. Empty input returns no rows. Other columns are ignored, whatever
    their names.
    """
    return _assign_components(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        F.col("id").alias(id_col),
        "text_hash",
        F.col("node").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``cluster_by_simhash`` cluster, choosing the smallest id and preserving all columns."""
    clustered = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    key_col = unused_column_name(docs, "key")
    row_num_col = unused_column_name(docs, "place")
    representatives = (
        clustered.filter(F.col("id").eqNullSafe(F.col("component_id")))
        .groupBy("root")
        .agg(_build_join_key(F.min("id"), F.min("text_hash")).alias(key_col))
    )
    keyed = docs.withColumn(
        key_col, _build_join_key(quoted_col(id_col), F.xxhash64(utf8_bytes(text_col)))
    )
    tiebreakers = (
        quoted_col(name).cast("string") for name in docs.columns if name != text_col
    )
    row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(*tiebreakers))
    ranked = keyed.join(representatives.select(key_col), key_col).withColumn(
        row_num_col, row_num
    )
    return ranked.filter(F.col(row_num_col) == 1).drop(key_col, row_num_col)


def _build_join_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a string join key. A struct would be cast for the join, forcing a second shuffle for the window."""
    return F.concat_ws(":", text_hash.cast("string"), doc_id.cast("string"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    text = utf8_bytes(text_col)
    simhash = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long", text
    )
    fingerprints = materialize(
        docs.select(
            quoted_col(id_col).alias("id"),
            F.xxhash64(text).alias("text_hash"),
            simhash.alias("node"),
        )
    )
    return with_components(fingerprints, link_fingerprints(fingerprints, max_distance))
