"""Gradient-boosted trees that classify PII candidates, trained with MLlib and compiled to SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    lead,
    least,
    lit,
    struct,
    xxhash64,
)

from foldwise.functions.numeric import hash_bucket
from foldwise.llm.expressions import null_to_empty
from foldwise.llm.personal_data.examples import generate_synthetic_examples
from foldwise.llm.personal_data.features import feature_array
from foldwise.llm.personal_data.generators import (
    LENIENT_GENERATORS,
    generate_candidate_spans,
)
from foldwise.runtime.scratch import materialize, temporary_tables

_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanSelector:
    """A span classifier: a SQL ``margin`` over the ``span.features`` array and per-kind thresholds."""

    margin: str
    thresholds: Mapping[str, float]

    @property
    def accepts(self) -> str:
        """The SQL predicate on ``span``. A kind without a threshold is never accepted."""
        cases = "".join(
            f" WHEN '{kind}' THEN {threshold!r}D"
            for kind, threshold in self.thresholds.items()
        )
        return f"{self.margin} >= CASE span.kind{cases} END" if cases else "false"


def fit_selector(
    annotated_df: DataFrame,
    min_probability: float = 0.5,
    num_trees: int = 20,
    max_depth: int = 6,
    sample_rows: int = 100_000,
) -> SpanSelector:
    """Train a selector on at most ``sample_rows`` candidate spans from the annotated texts.

    ``annotated_df`` has ``text`` and ground-truth ``spans`` of ``kind``, ``start`` and ``end``; a
    candidate is positive if it matches one exactly. A quarter of the texts is held out to calibrate,
    per kind, the margin at which a candidate is positive with at least ``min_probability``. If
    there are no training candidates, the selector accepts nothing.
    """
    span = col("span")
    is_positive = exists(
        "spans",
        lambda s: (s.kind == span.kind) & (s.start == span.start) & (s.end == span.end),
    )
    candidates_df = annotated_df.select(
        "text",
        "spans",
        explode(
            generate_candidate_spans(null_to_empty("text"), LENIENT_GENERATORS)
        ).alias("span"),
    ).select(
        xxhash64("text", "span").alias("draw"),
        "span.kind",
        feature_array(span).alias("features"),
        is_positive.eqNullSafe(True).cast("double").alias("label"),
        (hash_bucket(_CALIBRATION_FOLDS, "text") == 0).alias("calibrates"),
    )
    with temporary_tables():
        sample_df = materialize(
            materialize(candidates_df).frame.orderBy("draw").limit(sample_rows)
        ).frame
        train_df = sample_df.filter("NOT calibrates").withColumn(
            "features", array_to_vector("features")
        )
        if train_df.isEmpty():
            return SpanSelector("0D", {})
        classifier = GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=5
        )
        margin_sql = _model_to_sql(
            classifier.setSeed(0).setCheckpointInterval(-1).fit(train_df)
        )
        row_margin = expr(
            f"transform(array(struct(features)), span -> {margin_sql})[0]"
        )
        scored_df = sample_df.filter("calibrates").select(
            "kind", "label", row_margin.alias("margin")
        )
        return SpanSelector(
            margin_sql, calibrate_thresholds(scored_df, min_probability)
        )


@lru_cache(maxsize=1)
def default_selector(spark: SparkSession) -> SpanSelector:
    """Train a selector on synthetic examples. Cached per session, since it depends on no table."""
    return fit_selector(generate_synthetic_examples(spark))


def calibrate_thresholds(
    scored_df: DataFrame, min_probability: float
) -> dict[str, float]:
    """Return, per ``kind``, the margin where the isotonic fit of ``label`` reaches ``min_probability``.

    This is where the cumulative sum of ``label - min_probability``, in descending margin order,
    peaks. The threshold is the midpoint between that margin and the next lower one.
    """
    margin_desc_window = Window.partitionBy("kind").orderBy(desc("margin"))
    gains_df = scored_df.groupBy("kind", "margin").agg(
        F.sum(col("label") - min_probability).alias("gain")
    )
    next_margin = coalesce(
        lead("margin").over(margin_desc_window), least("margin", lit(0.0))
    )
    thresholds_df = gains_df.select(
        "kind",
        F.sum("gain").over(margin_desc_window).alias("gain"),
        ((col("margin") + next_margin) / 2).alias("threshold"),
    )
    best_threshold = F.max(struct("gain", "threshold")).threshold
    return dict(
        sorted(
            thresholds_df.filter("gain > 0")
            .groupBy("kind")
            .agg(best_threshold)
            .collect()
        )
    )


def _model_to_sql(model: GBTClassificationModel) -> str:
    def node_to_sql(lines: Iterator[str], weight: float) -> str:
        line = next(lines).strip()
        if line.startswith("Predict: "):
            return f"{weight * float(line.removeprefix('Predict: '))!r}D"
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = node_to_sql(lines, weight)
        _ = next(lines)
        right = node_to_sql(lines, weight)
        return f"IF(span.features[{feature}] <= {threshold}D, {left}, {right})"

    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return f"({' + '.join(map(node_to_sql, tree_dumps, model.treeWeights))})"
