"""Extract the main text of web pages using per-host wrapper induction.

Inference uses every page. Each task first pre-aggregates pages by host and expression. A host's
expressions are then hash-partitioned across several tasks, each of which aligns them into a partial
wrapper, and the partial wrappers are merged. This avoids skew even if one host has a third of the
pages. The alignment order is fixed, so the result does not depend on how the input is partitioned.
"""

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import batched, groupby, repeat
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.frames import quoted_col
from footfall.llm.html_articles import select_article_blocks
from footfall.llm.html_tokens import Page, tokenize_page
from footfall.llm.texts import utf8_bytes
from footfall.llm.url_filter import url_host
from footfall.llm.wrappers import (
    SlotStats,
    Term,
    align_slot_stats,
    build_expression,
    generalise_all,
)
from footfall.operators.frames import unused_column_name, hash_bucket
from footfall.operators.joins import lookup_join
from footfall.session import materialize

_WRAPPERS_SCHEMA = "host binary, expression binary, evidence binary"
_WRAPPERS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("host", "expression", "evidence"), pa.binary())
)

_TASKS_PER_HOST = 64
_ROW_BATCH_SIZE = 256
_LAYOUT_CACHE_SIZE = 1024
_ROW_OVERHEAD_BYTES = 64
# Separates host and layout in the join key of a split wrapper. It never occurs in a host name.
_LAYOUT_MARKER = b"/"


def infer_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Infer one wrapper row per ``host``, readable with ``load_wrapper``. Rows can be saved and reused on new pages.

    A wrapper includes every text slot seen on its host, however rare. Each task holds one wrapper at a time.
    """
    return (
        pages.select(
            url_host(url_col).cast("binary").alias("host"),
            utf8_bytes(html_col).alias("html"),
        )
        .mapInArrow(_summarise_pages, _WRAPPERS_SCHEMA)
        .withColumn("share", hash_bucket(_TASKS_PER_HOST, "expression"))
        .repartition("host", "share")
        .sortWithinPartitions("host", "share", "expression")
        .mapInArrow(_merge_host_wrappers, _WRAPPERS_SCHEMA)
        .repartition("host")
        .sortWithinPartitions("host", "expression")
        .mapInArrow(partial(_merge_host_wrappers, is_final=True), _WRAPPERS_SCHEMA)
    )


def extract_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    split_bytes: int = 2**14,
) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the article's blocks in document order, one per line.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are removed.
    ``wrappers`` are inferred from ``pages`` if not provided. A page or section not covered by its host's
    wrapper falls back to its own statistics. Wrappers larger than ``split_bytes`` are split by layout, so
    each page is joined only with the statistics for its own slots. Splitting does not affect the output.

    All rows are preserved. NULL or empty HTML, or a page with no article, produces an empty string.
    Pages of any length and depth are parsed in full, and malformed HTML is repaired as needed. NULL URLs
    and URLs without ``://`` map to the empty host. Duplicate rows get identical text, and duplicate pages
    never cause an article to be treated as template. The id only distributes work and may be NULL. Empty
    input returns no rows. Other columns pass through, except that an existing ``text`` column is replaced.
    """
    if wrappers is None:
        wrappers = materialize(
            infer_wrappers(pages, url_col=url_col, html_col=html_col)
        )
    wrapper_col = unused_column_name(pages, "wrapper")
    layout_col = unused_column_name(pages, "layout")
    join_key = url_host(url_col).cast("binary")
    is_large = _estimate_row_bytes() > split_bytes
    large_host_bytes = F.when(is_large, F.octet_length("host") + _ROW_OVERHEAD_BYTES)
    wrappers_bytes, hosts_bytes = wrappers.agg(
        F.sum(_estimate_row_bytes()), F.sum(large_host_bytes)
    ).first()
    if hosts_bytes:
        large_wrappers_df = wrappers.filter(is_large)
        large_hosts_df = large_wrappers_df.select(
            F.col("host").alias("key"), F.lit(True).alias("is_large")
        )
        html = F.when(F.col(wrapper_col)["is_large"], utf8_bytes(html_col))
        pages = lookup_join(
            pages,
            join_key,
            large_hosts_df,
            wrapper_col,
            quoted_col(id_col),
            hosts_bytes,
        )
        pages = pages.withColumn(
            layout_col, F.arrow_udf(_extract_layouts, "binary")(html)
        ).drop(wrapper_col)
        layouts_df = pages.select(
            join_key.alias("host"), F.col(layout_col).alias("expression")
        )
        wrappers = materialize(
            wrappers.filter(~is_large).unionByName(
                _split_by_layout(large_wrappers_df, layouts_df)
            )
        )
        wrappers_bytes = wrappers.agg(F.sum(_estimate_row_bytes())).first()[0]
        join_key = F.coalesce(
            F.concat(join_key, F.lit(_LAYOUT_MARKER), layout_col), join_key
        )
    joined_df = lookup_join(
        pages,
        join_key,
        wrappers.withColumnRenamed("host", "key"),
        wrapper_col,
        quoted_col(id_col),
        wrappers_bytes or 0,
    )
    text = F.arrow_udf(_extract_articles, "string")(
        utf8_bytes(html_col),
        F.col(wrapper_col)["expression"],
        F.col(wrapper_col)["evidence"],
    )
    return joined_df.withColumn("text", text).drop(wrapper_col, layout_col)


def load_wrapper(expression: bytes, evidence: bytes) -> Term:
    """Deserialize a wrapper from an ``infer_wrappers`` row. ``str`` renders it as a regular expression."""
    return Term.from_lists(
        _deserialize(expression), iter(_deserialize_evidence(evidence))
    )


def _estimate_row_bytes() -> Column:
    return (
        F.octet_length(F.concat("host", "expression", "evidence")) + _ROW_OVERHEAD_BYTES
    )


def _serialize(value: list) -> bytes:
    return zlib.compress(json.dumps(value, separators=(",", ":")).encode(), 1)


def _deserialize(payload: bytes) -> list:
    return json.loads(zlib.decompress(payload))


def _deserialize_evidence(payload: bytes) -> list[SlotStats | None]:
    return [stats and SlotStats._make(stats) for stats in _deserialize(payload)]


def _sum_evidence(left: list[SlotStats], right: list[SlotStats]) -> list[SlotStats]:
    return list(map(add, left, right))


def _read(html: pa.Scalar) -> tuple[Page, list[int]]:
    page = tokenize_page(html.as_py().decode(errors="replace"))
    return page, [xxh3_64_intdigest(block.encode()) for block in page.blocks]


def _build_layout(tokens: tuple[str, ...]) -> tuple[Term, list[list[int]], bytes]:
    """Return a page's expression, the block indices for each slot, and the serialized expression."""
    expression = build_expression(tokens)
    return (
        expression,
        [term.slot for term in expression.slots()],
        _serialize(expression.to_lists()),
    )


def _compute_slot_evidence(
    page: Page, hashes: list[int], blocks: list[int]
) -> SlotStats:
    return SlotStats(
        pages=1,
        blocks=len(blocks),
        chars=sum([len(page.blocks[block]) for block in blocks]),
        link_chars=sum([page.link_chars[block] for block in blocks]),
        constants=[hashes[block] for block in blocks],
        witnesses=[xxh3_64_intdigest(page.subject.encode())],
    )


def _summarise_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_layout = lru_cache(_LAYOUT_CACHE_SIZE)(_build_layout)
    for batch in batches:
        totals = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page, hashes = _read(html)
            _, slots, expression = get_layout(page.tokens)
            slot_stats = [
                _compute_slot_evidence(page, hashes, blocks) for blocks in slots
            ]
            key = host, expression
            totals[key] = (
                _sum_evidence(totals[key], slot_stats) if key in totals else slot_stats
            )
        yield from _to_wrapper_batches(
            (*key, _serialize(slot_stats)) for key, slot_stats in totals.items()
        )


def _merge_host_wrappers(
    batches: Iterator[pa.RecordBatch], is_final: bool = False
) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows into one wrapper per host, or per host and bucket, keeping one wrapper in memory at a time."""

    def iter_expressions(rows: Iterator[dict]) -> Iterator[Term]:
        for expression, group in groupby(rows, itemgetter("expression")):
            slot_stats = reduce(
                _sum_evidence, (_deserialize_evidence(row["evidence"]) for row in group)
            )
            yield Term.from_lists(_deserialize(expression), iter(slot_stats))

    def iter_wrappers() -> Iterator[tuple[bytes, bytes, bytes]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (host, _), host_rows in groupby(
            rows, lambda row: (row["host"], row.get("share"))
        ):
            wrapper = generalise_all(iter_expressions(host_rows))
            slot_stats = [term.slot for term in wrapper.slots()]
            if is_final:
                # One article is not enough to identify template text, so avoid joining its hashes to every page.
                slot_stats = [
                    stats if len(stats.witnesses) > 1 else stats._replace(constants=[])
                    for stats in slot_stats
                ]
            yield host, _serialize(wrapper.to_lists()), _serialize(slot_stats)

    return _to_wrapper_batches(iter_wrappers())


def _extract_layouts(htmls: pa.Array) -> pa.Array:
    get_layout = lru_cache(_LAYOUT_CACHE_SIZE)(_build_layout)
    return pa.array(
        [
            get_layout(_read(html)[0].tokens)[2] if html.is_valid else None
            for html in htmls
        ],
        pa.binary(),
    )


def _split_by_layout(wrappers_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return one wrapper per host and layout, with the matching slot statistics from the host's full wrapper."""
    distinct_layouts_df = (
        materialize(layouts_df.distinct())
        .dropna()
        .withColumn("share", hash_bucket(_TASKS_PER_HOST, "expression"))
    )
    replicated_df = (
        distinct_layouts_df.select("host", "share").distinct().join(wrappers_df, "host")
    )
    return (
        replicated_df.unionByName(distinct_layouts_df, allowMissingColumns=True)
        .repartition("host", "share")
        .sortWithinPartitions("host", F.isnull("evidence"))
        .mapInArrow(_build_layout_wrappers, _WRAPPERS_SCHEMA)
    )


def _build_layout_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build per-layout wrappers. Each host's wrapper replicas must precede its layout rows (NULL ``evidence``)."""

    def iter_wrappers() -> Iterator[tuple[bytes, bytes, bytes]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for host, host_rows in groupby(rows, itemgetter("host")):
            wrapper_row = next(host_rows)
            host_wrapper = load_wrapper(
                wrapper_row["expression"], wrapper_row["evidence"]
            )
            for layout in (
                row["expression"] for row in host_rows if row["evidence"] is None
            ):
                slot_stats = align_slot_stats(
                    Term.from_lists(_deserialize(layout), repeat(None)), host_wrapper
                )
                yield host + _LAYOUT_MARKER + layout, layout, _serialize(slot_stats)

    return _to_wrapper_batches(iter_wrappers())


def _to_wrapper_batches(
    rows: Iterator[tuple[bytes, bytes, bytes]],
) -> Iterator[pa.RecordBatch]:
    for batch in batched(rows, _ROW_BATCH_SIZE):
        yield pa.record_batch(
            list(map(list, zip(*batch))), schema=_WRAPPERS_ARROW_SCHEMA
        )


def _extract_articles(
    htmls: pa.Array, expressions: pa.Array, serialized_stats: pa.Array
) -> pa.Array:
    get_layout = lru_cache(_LAYOUT_CACHE_SIZE)(_build_layout)
    get_wrapper = lru_cache(_LAYOUT_CACHE_SIZE)(load_wrapper)
    texts = []
    for html, expression, wrapper_stats in zip(htmls, expressions, serialized_stats):
        page, hashes = _read(html)
        term, slots, _ = get_layout(page.tokens)
        aligned_stats = align_slot_stats(
            term,
            (
                get_wrapper(expression.as_py(), wrapper_stats.as_py())
                if expression.is_valid
                else None
            ),
        )
        slot_stats = [
            stats or _compute_slot_evidence(page, hashes, blocks)
            for stats, blocks in zip(aligned_stats, slots)
        ]
        texts.append(
            "\n".join(
                [
                    page.blocks[block]
                    for block in select_article_blocks(term, slot_stats, hashes)
                ]
            )
        )
    return pa.array(texts, pa.string())
