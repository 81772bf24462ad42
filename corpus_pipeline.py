"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. All but the
last return only the columns of the documents table. Every stage handles empty input, NULLs in any
column and duplicate rows, and processes texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.line_dedup import drop_repeated_lines
from footfall.llm.mixing import mix_sources, repeat_rows
from footfall.llm.packing import pack_documents
from footfall.llm.quality import drop_low_quality
from footfall.llm.queries import SOURCE_WEIGHTS
from footfall.llm.simhash import drop_near_duplicates
from footfall.operators.frames import spread
from footfall.session import new_workspace_path
from footfall.sources.tables import table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including NULL or empty), repetitive, or outliers in their group."""
    return drop_low_quality(docs.select(COLUMNS))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five documents, keeping them only in the last document.

    No rows are dropped. ``n_chars`` is recomputed for documents that had lines removed.
    """
    deduped_df = drop_repeated_lines(docs.select(COLUMNS), keep="last")
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return deduped_df.withColumn("n_chars", n_chars).select(COLUMNS)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. NULL and blank texts form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero to three times with its original ID."""
    return repeat_rows(mix_sources(docs.select(COLUMNS), SOURCE_WEIGHTS)).select(
        COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences, with copies of a text in separate sequences. Texts with no words are skipped."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed output.

    Each stage is checkpointed as Parquet, under its name, in a new directory in ``spark.checkpoint.dir``,
    and the next stage reads it back. Losing an executor therefore recomputes at most part of one stage.
    """
    workspace = new_workspace_path(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, spread(docs, "doc_id"), sf_dir).write.parquet(
            f"{workspace}/{name}"
        )
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
