"""URL filtering with allow/block rules, falling back to logistic regression when no rule matches.

The features are hashed character n-grams of the host and path. The model is fitted with Spark ML on a
small labelled table, and scored using only built-in functions, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase, digits
from typing import Literal, NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.texts import text_or_empty
from footfall.operators.frames import cached

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_NUM_BUCKETS = 2**16


class UrlRule(NamedTuple):
    """An allow/block rule that matches a host and all its subdomains, for paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, lowercasing A to Z. Empty if no ``://``."""
    return F.translate(
        F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(text_or_empty(url_col), _URL_PATTERN, 2)


def _ngram_buckets(host: Column, path: Column) -> Column:
    """Return the distinct hash buckets of the n-grams, after lowercasing and replacing every digit with 0."""
    parts = (F.concat(F.lit("."), host, F.lit(".")), path)
    normalized = [
        F.translate(part, ascii_uppercase + digits, ascii_lowercase + "0" * len(digits))
        for part in parts
    ]
    ngrams = [
        F.regexp_extract_all(part, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for part in normalized
        for n in _NGRAM_LENGTHS
    ]
    return F.array_distinct(
        F.transform(
            F.concat(*ngrams), lambda ngram: F.pmod(F.hash(ngram), _NUM_BUCKETS)
        )
    )


def load_seed_examples(spark: SparkSession) -> DataFrame:
    """Load the synthetic data in ``url_examples.txt`` as ``url`` and ``blocked``. Real labels give a better model."""
    text = files(__package__).joinpath("url_examples.txt").read_text(encoding="utf-8")
    lines = spark.range(0, 1, 1, 1).select(
        F.explode(F.split(F.lit(text.strip()), "\n")).alias("line")
    )
    verdict, url = (F.split("line", " ")[index] for index in range(2))
    return lines.filter(~F.col("line").startswith("#")).select(
        url.alias("url"), (verdict == "block").alias("blocked")
    )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression URL classifier with one weight per hash bucket and an intercept."""

    weights: dict[int, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_examples: int = 100_000,
        regularization: float = 1e-5,
    ) -> UrlModel:
        """Fit on the ``url`` and ``blocked`` columns, using at most ``max_examples`` rows sampled by hash.

        Weights are constrained to be non-negative, so unseen text is allowed and benign words cannot
        offset a harmful one. Rows with a NULL are dropped, and both classes must be present.
        """
        examples = (
            labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
            .dropna()
            .orderBy(F.xxhash64("url"), "url", "label")
            .limit(max_examples)
            .select(
                "label",
                _ngram_buckets(url_host("url"), url_path("url"))
                .cast("array<string>")
                .alias("buckets"),
            )
        )
        vectorizer = CountVectorizer(
            inputCol="buckets", outputCol="present", binary=True, vocabSize=_NUM_BUCKETS
        )
        with cached(examples):
            if tuple(examples.agg(F.min("label"), F.max("label")).first()) != (0, 1):
                raise ValueError(
                    "the labelled URLs must include allowed and blocked ones"
                )
            encoder = Pipeline(
                stages=[
                    vectorizer,
                    Normalizer(inputCol="present", outputCol="features"),
                ]
            ).fit(examples)
            buckets = [int(bucket) for bucket in encoder.stages[0].vocabulary]
            model = LogisticRegression(
                regParam=regularization,
                standardization=False,
                tol=1e-3,
                lowerBoundsOnCoefficients=Matrices.dense(
                    1, len(buckets), [0.0] * len(buckets)
                ),
            ).fit(encoder.transform(examples))
        return cls(dict(zip(buckets, map(float, model.coefficients))), model.intercept)

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the block probability as a column expression, with the weights in one fixed-size constant array."""
        weights_csv = ",".join(
            f"{self.weights.get(bucket, 0):.4g}" for bucket in range(_NUM_BUCKETS)
        )
        weights = F.split(F.lit(weights_csv), ",").cast("array<double>")

        def score_buckets(buckets: Column) -> Column:
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return total / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))

        return 1 / (
            1
            + F.exp(
                -self.intercept
                - F.transform(F.array(_ngram_buckets(host, path)), score_buckets)[0]
            )
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` (allow or block) to ``pages``.

    The longest matching rule takes precedence, with ties going to the first listed. If no rule matches,
    ``rule`` is NULL and the URL is blocked if its probability is above ``threshold``.

    Each row is classified independently by its whole URL, so duplicate rows get the same verdict. A NULL
    URL, or one without ``://``, has an empty host and path and is scored by the intercept alone. Empty
    input returns no rows. Other columns pass through, unless overwritten by one of the five output columns.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_names = (F.when(rule.fits(host, path), rule.name) for rule in sorted_rules)
    rule_verdicts = (
        F.when(rule.fits(host, path), rule.verdict) for rule in sorted_rules
    )
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
        .withColumn("rule", F.coalesce(*rule_names, F.lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", F.coalesce(*rule_verdicts, model_verdict))
    )
