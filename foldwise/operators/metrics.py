"""Prediction metrics, as aggregate expressions and small report tables."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    equal_null,
    get,
    greatest,
    lit,
    log,
    try_divide,
)

from foldwise.operators.tables import create_small_table

# Probabilities are clipped to this lower bound before taking the logarithm.
MIN_PROBABILITY = 1e-7


def count_correct(
    label_col: str = "label", prediction_col: Column | str = "predicted"
) -> Column:
    """Return an aggregate that counts correct predictions."""
    return count_if(equal_null(label_col, prediction_col))


def accuracy(
    label_col: str = "label", prediction_col: Column | str = "predicted"
) -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return try_divide(count_correct(label_col, prediction_col), count("*"))


def log_loss(
    label_col: str = "label", probability_col: Column | str = "probabilities"
) -> Column:
    """Return an aggregate for the mean cross-entropy. The label indexes the probability array."""
    label_probability = greatest(
        get(probability_col, col(label_col)), lit(MIN_PROBABILITY)
    )
    return avg(-log(label_probability))


def compute_fold_scores(
    predictions_df: DataFrame, label_col: str, fold_col: str = "fold"
) -> DataFrame:
    """Return ``rows``, ``correct`` and ``accuracy`` for each fold.

    Every row also includes the mean and population standard deviation of the fold accuracies.
    """
    counts_df = predictions_df.groupBy(fold_col).agg(
        count("*"), count_correct(label_col)
    )
    scores = [
        (fold, total, correct, correct / total)
        for fold, total, correct in sorted(counts_df.collect())
    ]
    accuracies = [score[-1] for score in scores]
    return create_small_table(
        predictions_df.sparkSession,
        [(*score, fmean(accuracies), pstdev(accuracies)) for score in scores],
        "fold int, rows long, correct long, accuracy double,"
        " mean_accuracy double, std_accuracy double",
    )


def round_scores(
    scores_df: DataFrame, decimals: int, round_first: bool = False
) -> DataFrame:
    """Round the output of ``compute_fold_scores`` for display.

    With ``round_first``, the mean is computed from the rounded scores.
    """
    rounded_df = scores_df.withColumn("accuracy", bround("accuracy", decimals))
    if round_first:
        mean = rounded_df.agg(bround(avg("accuracy"), 10)).first()[0]
        return rounded_df.select(
            "fold", "accuracy", lit(mean).cast("double").alias("mean_accuracy")
        )
    summary_cols = [
        bround(name, decimals).alias(name) for name in ("mean_accuracy", "std_accuracy")
    ]
    return rounded_df.select("fold", "accuracy", *summary_cols)


def rank_feature_importances(
    spark: SparkSession,
    names: Sequence[str],
    importances: Sequence[float],
    decimals: int = 3,
) -> DataFrame:
    """Rank features by their normalized, rounded importance in descending order."""
    total = float(sum(importances)) or 1.0
    normalized = [
        round(float(importance) / total, decimals) for importance in importances
    ]
    sorted_slots = sorted(range(len(names)), key=lambda slot: -normalized[slot])
    ranking = [
        (names[slot], slot, normalized[slot], rank)
        for rank, slot in enumerate(sorted_slots, 1)
    ]
    return create_small_table(
        spark, ranking, "feature string, slot int, importance double, row_no int"
    )
