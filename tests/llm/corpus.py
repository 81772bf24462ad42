"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "İ É ß\u00a0\u2028 \U0001f6d2\x00x\x1cy\x85z",
    "a\x0bb\x0cc\r\nd",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    key id size row count node host path rule verdict score labels spans copies taken target start cluster
    n_words n_lines n_dropped kept distance fingerprint component_id n_links _key_0 _fields_0 _row_0 _cut_0 _plan_0
""".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while n_words:
        length = min(n_words, rng.randint(6, 14))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(f"{sentence.capitalize()}.{rng.choice('  \n')}")
        n_words -= length
    return "".join(sentences).strip()


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, n_partitions: int = 2
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(n_partitions)


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with ``DOCUMENTS_SCHEMA``, filling omitted trailing columns with NULL."""
    return table(spark, rows, DOCUMENTS_SCHEMA, n_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, *output_cols: str
) -> None:
    """Assert that the result has exactly the input and output columns, with other conflicting columns unchanged."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *output_cols})
    assert set(
        result_df.select(
            *(name for name in CONFLICTING_COLUMNS if name not in output_cols)
        ).first()
    ) == {"mine"}


def stored(data_dir: object, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_components(nodes: Iterable, links: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in links:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
