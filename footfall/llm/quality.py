"""Quality filtering with fixed thresholds and robust outlier detection per language and source.

Each document is represented by a feature vector of transformed text statistics. Each group's mean and
covariance are estimated from its most concentrated subset, so low-quality documents cannot skew them.
Documents with a large Mahalanobis distance are rejected. Length is not a feature, so a document is
never an outlier just for being long.
"""

import string
from dataclasses import dataclass
from itertools import count
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.covariance import (
    CovarianceEstimates,
    chi_squared_quantile,
    fit_estimates,
    squared_mahalanobis_distance,
)
from footfall.llm.frames import quoted_col
from footfall.llm.texts import CONTINUATION_BYTES, apply_text_udf, utf8_bytes
from footfall.operators.frames import with_column_evaluated_once
from footfall.session import materialize

_SYMBOLS = b"#*$%&|<>"

# The byte values included in each character count.
_BYTE_CLASSES = {
    "word_chars": bytes(range(256)).translate(
        None, string.whitespace.encode() + CONTINUATION_BYTES
    ),
    "n_symbols": _SYMBOLS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode().translate(None, _SYMBOLS),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    np.int64,
)

STATISTICS = ("n_words", *_BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")

# Each feature is (variance-stabilizing transform, numerator, denominator, minimum standard deviation).
# The minimum keeps a single quotation or phone number from making a short text an outlier.
# Duplicate lines also count toward repeated words, so they get a larger minimum.
_FEATURE_SPECS = (
    ("log1p", "word_chars", "n_words", 0.10),
    ("sqrt", "n_symbols", "word_chars", 0.04),
    ("sqrt", "n_capitals", "word_chars", 0.07),
    ("sqrt", "n_digits", "word_chars", 0.10),
    ("sqrt", "n_punctuation", "word_chars", 0.06),
    ("sqrt", "n_repeat_words", "n_words", 0.15),
    ("sqrt", "n_dup_lines", "n_lines", 0.25),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for ``evaluate_quality``.

    A document fails outright if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of its words are in repeated trigrams. Estimates are fitted on the most concentrated ``support`` fraction
    of a group's remaining documents. A document is an outlier if its distance exceeds the radius containing
    ``coverage`` of a normal distribution. A group with fewer than ``min_group`` documents falls back to its
    parent group's estimate: ``group_cols`` without its last column, and so on up to the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    coverage: float = 0.9999
    min_group: int = 50
    group_cols: tuple[str, ...] = ("lang", "source")

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0.5 <= self.coverage < 1):
            raise ValueError("support and coverage must be at least 0.5 and below 1")


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the ``STATISTICS`` of a text. Blank lines are excluded from the line counts."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    char_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        *char_counts.tolist(),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    first_index_by_trigram = {}
    first_indices = list(
        map(
            first_index_by_trigram.setdefault, zip(words, words[1:], words[2:]), count()
        )
    )
    if len(first_index_by_trigram) == len(first_indices):
        return 0
    trigram_ids = np.array(first_indices)
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3))))


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row with its ID, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the robust Mahalanobis distance. If even the whole corpus is too small for an estimate,
    it is NULL and no rows are rejected as outliers. NULL and blank texts have no words and fail. Texts are
    never truncated. A NULL language or source is a regular grouping value. Rows with duplicate or NULL IDs
    are all included and evaluated on their own text, and identical texts in a group get identical results.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    stats_df = materialize(
        _with_text_statistics(_with_group_keys(docs, rules, id_col, text_col)).drop(
            "row"
        )
    )
    evaluated_df = _with_quality_verdict(
        _fit_group_models(stats_df, rules).with_model(
            stats_df, *_get_grouping_columns(rules)
        ),
        rules,
    )
    return evaluated_df.select(
        F.col("id").alias(id_col), *STATISTICS, "base_failed", "distance", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input schema.

    Text statistics are recomputed in place to avoid shuffling the texts to join them with their results.
    """
    keyed_df = _with_group_keys(docs, rules, id_col, text_col)
    estimates = _fit_group_models(
        materialize(_with_text_statistics(keyed_df).drop("row")), rules
    )
    return (
        _with_quality_verdict(
            _with_text_statistics(
                estimates.with_model(keyed_df, *_get_grouping_columns(rules))
            ),
            rules,
        )
        .filter("kept")
        .select("row.*")
    )


def _get_grouping_columns(rules: QualityRules) -> dict[str, tuple[str, ...]]:
    """Map each grouping level's key name to its columns, from finest to coarsest."""
    return {
        f"group_{depth}": rules.group_cols[:depth]
        for depth in range(len(rules.group_cols), -1, -1)
    }


def _with_group_keys(
    docs: DataFrame, rules: QualityRules, id_col: str, text_col: str
) -> DataFrame:
    """Select the input as a ``row`` struct with its ID, text and group keys. Keys hash JSON to keep NULL positions."""
    group_keys = (
        F.xxhash64(
            F.to_json(F.array(*(quoted_col(name).cast("string") for name in col_names)))
        ).alias(key_name)
        for key_name, col_names in _get_grouping_columns(rules).items()
    )
    return docs.select(
        F.struct("*").alias("row"),
        quoted_col(id_col).alias("id"),
        utf8_bytes(text_col).alias("text"),
        *group_keys,
    )


def _with_text_statistics(df: DataFrame) -> DataFrame:
    statistics = apply_text_udf(
        text_statistics, ", ".join(f"{name} long" for name in STATISTICS), F.col("text")
    )
    return (
        with_column_evaluated_once(df, "statistics", statistics)
        .select("*", "statistics.*")
        .drop("statistics", "text")
    )


def _with_feature_vector(stats_df: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    features = F.array(
        *(
            F.expr(f"{transform}({numerator} / greatest({denominator}, 1))")
            for transform, numerator, denominator, _ in _FEATURE_SPECS
        )
    )
    return stats_df.withColumns({"base_failed": base_failed, "point": features})


def _fit_group_models(stats_df: DataFrame, rules: QualityRules) -> CovarianceEstimates:
    valid_df = _with_feature_vector(stats_df, rules).filter(~F.col("base_failed"))
    exploded_df = valid_df.withColumn(
        "key", F.explode(F.array(*_get_grouping_columns(rules)))
    )
    return fit_estimates(
        exploded_df,
        [min_std for *_, min_std in _FEATURE_SPECS],
        rules.support,
        rules.min_group,
    )


def _with_quality_verdict(
    stats_with_model_df: DataFrame, rules: QualityRules
) -> DataFrame:
    max_distance = sqrt(chi_squared_quantile(rules.coverage, len(_FEATURE_SPECS)))
    return (
        _with_feature_vector(stats_with_model_df, rules)
        .withColumn(
            "distance", F.sqrt(squared_mahalanobis_distance(len(_FEATURE_SPECS)))
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & F.coalesce(F.col("distance") <= max_distance, F.lit(True)),
        )
    )
