"""Fold assignment, holdout splits and cross-validation of entire pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import takewhile

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from foldwise.functions.numeric import integer_divide
from foldwise.operators.lookup import lookup_join
from foldwise.operators.metrics import compute_fold_scores
from foldwise.operators.ordering import (
    ROW_INDEX_COL,
    GROUP_SIZE_COL,
    compute_row_positions,
    with_positional_columns,
)
from foldwise.operators.splits import SPLIT_COL, FULL_SPLIT
from foldwise.operators.stage import SplitEstimator
from foldwise.runtime.groups import materialize_with_parallelism
from foldwise.runtime.scratch import materialize

FOLD_COL = "fold"

Stages = Sequence[Estimator | Transformer]


def fold_number(num_folds: int) -> Column:
    """Map the row index to one of ``num_folds`` contiguous folds, with larger folds first."""
    row_index = col(ROW_INDEX_COL)
    group_size = col(GROUP_SIZE_COL)
    base_size = integer_divide(group_size, num_folds)
    num_large_folds = group_size % num_folds
    large_fold_rows = num_large_folds * (base_size + 1)
    fold_index = when(
        row_index < large_fold_rows, integer_divide(row_index, base_size + 1)
    )
    return (
        fold_index.otherwise(
            num_large_folds + integer_divide(row_index - large_fold_rows, base_size)
        )
        + 1
    ).cast("int")


def is_held_out(fraction: float) -> Column:
    """Return whether the row index falls after the first ``floor((1 - fraction) * n)`` rows."""
    train_fraction = 1 - Fraction(fraction).limit_denominator(10_000)
    return col(ROW_INDEX_COL) >= integer_divide(
        col(GROUP_SIZE_COL) * train_fraction.numerator, train_fraction.denominator
    )


def with_folds(
    df: DataFrame, num_folds: int, stratify_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a one-based ``fold`` column. Folds are unshuffled and stratified to keep class ratios."""
    return with_positional_columns(
        df, {FOLD_COL: fold_number(num_folds)}, order_by, stratify_by
    )


def with_holdout(
    df: DataFrame,
    fraction: float,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``held_out``, which is true for the last ``fraction`` of the rows.

    Each row is compared with the first held-out key, which avoids shuffling wide rows. Duplicate
    or null keys have no such cutoff, so in that case the flags are joined back to the rows.
    """
    keys_df = df.select(*partition_by, *order_by)
    sort_key = struct(*order_by)
    positions = compute_row_positions(keys_df, order_by, partition_by)
    if (
        positions.frame.select(*keys_df.columns).dropna().distinct().count()
        < positions.rows
    ):
        return with_positional_columns(
            df, {"held_out": is_held_out(fraction)}, order_by, partition_by
        )

    cutoff = F.min(when(is_held_out(fraction), sort_key)).alias("_border")
    cutoffs = materialize(positions.frame.groupBy(*partition_by).agg(cutoff))
    if partition_by:
        with_cutoff_df = lookup_join(df, cutoffs, partition_by)
    else:
        with_cutoff_df = df.withColumn("_border", cutoffs.frame.scalar())
    held_out = coalesce(sort_key >= col("_border"), lit(False))
    return with_cutoff_df.select(*df.columns, held_out.alias("held_out"))


def expand_training_splits(
    df: DataFrame, num_folds: int, and_whole: bool = False
) -> DataFrame:
    """Replicate each row for every fold except its own, using that fold as the split ID.

    The copies exist only inside a running task. ``and_whole`` adds one more copy for fitting on
    the full dataset.
    """
    splits = list(range(FULL_SPLIT if and_whole else 1, num_folds + 1))
    return df.withColumn(SPLIT_COL, explode(lit(splits))).filter(
        col(SPLIT_COL) != col(FOLD_COL)
    )


def assign_held_out_splits(df: DataFrame) -> DataFrame:
    """Tag each row with the split that held it out. Rows without a fold get ``FULL_SPLIT``."""
    return df.withColumn(SPLIT_COL, coalesce(FOLD_COL, lit(FULL_SPLIT)))


def fit_folds(
    stages: Stages, df: DataFrame, num_folds: int, and_whole: bool = False
) -> PipelineModel:
    """Fit a pipeline for all folds at once, holding out one fold per split.

    Transforming ``assign_held_out_splits(df)`` with the result gives out-of-fold predictions with
    no data leakage. With ``and_whole``, it also serves as the final model for untagged rows.
    """
    require_split_aware(stages)
    leading_transformers = list(
        takewhile(lambda stage: isinstance(stage, Transformer), stages)
    )
    if leading_transformers:
        # Leading transformers produce the same output for every fold, so run them only once.
        df = materialize_with_parallelism(
            PipelineModel(leading_transformers).transform(df)
        )
    pipeline = Pipeline(stages=list(stages[len(leading_transformers) :]))
    return PipelineModel(
        leading_transformers
        + pipeline.fit(expand_training_splits(df, num_folds, and_whole)).stages
    )


def cross_validate(
    stages: Stages, df: DataFrame, num_folds: int, label_col: str
) -> DataFrame:
    """Cross-validate a pipeline and return per-fold scores. ``df`` must have a ``fold`` column."""
    model = fit_folds(stages, df, num_folds)
    return compute_fold_scores(model.transform(assign_held_out_splits(df)), label_col)


def require_split_aware(stages: Stages) -> None:
    """Reject estimators that ignore splits, since they would leak held-out rows into training."""
    for stage in stages:
        if isinstance(stage, Estimator) and not isinstance(stage, SplitEstimator):
            raise TypeError(
                f"{type(stage).__name__} ignores splits; wrap it in EachSplit"
            )
