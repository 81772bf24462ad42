"""Evaluation metrics for predicted probabilities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUM_BINS = 10_000


def evaluate_classifier(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with ``rows``, ``positive_share``, ``mean_probability``, the Brier score and the ROC AUC.

    The ROC curve is computed over 10,000 probability bins to avoid sorting the predictions.
    """
    label = F.col(label_col)
    probability = F.col(probability_col)
    bins = predictions.groupBy(F.floor(probability * _NUM_BINS).alias("bin")).agg(
        F.count_if(label).cast("double").alias("positives"),
        F.count_if(~label).cast("double").alias("negatives"),
        F.sum(probability).alias("expected"),
        F.sum(F.pow(probability - label.cast("double"), 2)).alias("squared_error"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    row_count = F.sum("positives") + F.sum("negatives")
    concordant_pairs = F.sum(F.col("positives") * F.col("outranked"))
    return bins.withColumn("outranked", negatives_below).agg(
        F.coalesce(row_count, F.lit(0)).cast("bigint").alias("rows"),
        (F.sum("positives") / row_count).alias("positive_share"),
        (F.sum("expected") / row_count).alias("mean_probability"),
        (F.sum("squared_error") / row_count).alias("brier_score"),
        F.try_divide(concordant_pairs, F.sum("positives") * F.sum("negatives")).alias(
            "area_under_roc"
        ),
    )
