"""Survival model definitions: the preprocessing stages, features and classifier of each."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from foldwise.models.base import Classifier
from foldwise.models.linear import LinearSvm, LogisticClassifier
from foldwise.models.naive_bayes import GaussianNaiveBayes
from foldwise.models.trees.boosting import BoostedTrees
from foldwise.models.trees.forest import ExtraTrees, RandomForest
from foldwise.operators.encodings import (
    GreaterThan,
    Equals,
    OneHot,
    RobustScaled,
    Standardized,
)
from foldwise.operators.impute import GroupImputer
from foldwise.operators.mapper import FeatureMapper
from foldwise.operators.stage import Stage
from foldwise.plans.passengers import preparation as steps
from foldwise.plans.passengers.inputs import ID, LABEL
from foldwise.runtime.scratch import MaterializedTable

_CLASSIFIER_PARAMS = {"label_col": LABEL, "id_cols": (ID,)}
_NUMERIC_COLS = ("pclass", "age", "sibsp", "parch", "fare")
_DERIVED_NUMERIC_COLS = ("title_rank", "fare_bin", "age_bin", "fare_per_person")


@dataclass(frozen=True)
class PipelineSpec:
    """An end-to-end pipeline that predicts survival from passenger rows."""

    preparation: Sequence[Stage]
    mapper: FeatureMapper
    classifier: Classifier

    @property
    def stages(self) -> list[Stage]:
        return [*self.preparation, self.mapper, self.classifier]

    def fit(self, train_df: DataFrame) -> PipelineModel:
        return Pipeline(stages=self.stages).fit(train_df)


def boosted(titles: MaterializedTable) -> PipelineSpec:
    features = [
        "age",
        OneHot("sex", two_classes="pair"),
        "title_rank",
        OneHot("title_label"),
        OneHot("family_type"),
        "age_bin",
        "fare_per_person",
    ]
    imputer = _build_fallback_imputer(
        ["age", "title_rank", "age_bin", "fare_per_person"]
    )
    classifier = BoostedTrees(
        trees=100,
        learning_rate=0.1,
        max_depth=3,
        min_child_weight=5,
        **_CLASSIFIER_PARAMS,
    )
    return PipelineSpec(
        [*steps.fill_then_bin_stages(titles), imputer],
        _build_feature_mapper(features),
        classifier,
    )


def boosted_all_features(titles: MaterializedTable) -> PipelineSpec:
    """Build the boosted trees pipeline with every feature available after preprocessing."""
    base = boosted(titles)
    nullable_cols = ["fare", "fare_bin", "age_class", "surname_count"]
    preparation = [
        *base.preparation,
        steps.frequency_encoder("surname", "ticket"),
        _build_fallback_imputer(nullable_cols),
    ]
    categorical_features = map(OneHot, ("pclass", "title", "deck", "embarked"))
    extra_features = [
        *categorical_features,
        "sibsp",
        "parch",
        "family_size",
        "ticket_count",
        *nullable_cols,
    ]
    return PipelineSpec(
        preparation,
        _build_feature_mapper([*base.mapper.features, *extra_features]),
        base.classifier,
    )


def extra_trees(titles: MaterializedTable) -> PipelineSpec:
    features = [
        OneHot("pclass", two_classes="plain"),
        OneHot("sex", two_classes="pair"),
        "sibsp",
        "parch",
        OneHot("title_label"),
        OneHot("family_type"),
        "age_bin",
        "fare_per_person",
    ]
    imputer = _build_fallback_imputer(
        ["age_bin", "fare_per_person"], ["title_label", "family_type"]
    )
    classifier = ExtraTrees(
        trees=1000,
        criterion="entropy",
        max_depth=10,
        min_split=4,
        min_leaf=4,
        **_CLASSIFIER_PARAMS,
    )
    return PipelineSpec(
        [*steps.fill_then_bin_stages(titles), imputer],
        _build_feature_mapper(features),
        classifier,
    )


def large_forest(titles: MaterializedTable) -> PipelineSpec:
    """Build a random forest pipeline that gives "Miss." the same title rank as children."""
    title_rank = when(col("title") == "Miss.", 0).otherwise(col("title_rank"))
    preparation = [
        *steps.bin_then_fill_stages(
            titles.view(titles.frame.withColumn("title_rank", title_rank))
        ),
        _build_fallback_imputer(["age", "fare", *_DERIVED_NUMERIC_COLS], ["title"]),
        steps.frequency_encoder("ticket"),
    ]
    numeric_cols = [
        "age",
        "sibsp",
        "parch",
        "fare",
        "family_size",
        *_DERIVED_NUMERIC_COLS,
        "ticket_count",
    ]
    mapper = _build_feature_mapper(
        [GreaterThan("pclass"), *numeric_cols, OneHot("title"), OneHot("sex")]
    )
    return PipelineSpec(
        preparation,
        mapper,
        RandomForest(trees=1000, features_per_split=5, **_CLASSIFIER_PARAMS),
    )


def deck_forest(titles: MaterializedTable) -> PipelineSpec:
    preparation = [
        *steps.bin_then_fill_stages(titles),
        _build_fallback_imputer(_DERIVED_NUMERIC_COLS, ["title", "embarked"]),
        steps.frequency_encoder("ticket"),
    ]
    numeric_cols = ["sibsp", "parch", *_DERIVED_NUMERIC_COLS, "ticket_count"]
    categorical_features = map(OneHot, ("title", "sex", "deck", "embarked"))
    mapper = _build_feature_mapper(
        [GreaterThan("pclass"), *numeric_cols, *categorical_features]
    )
    return PipelineSpec(
        preparation,
        mapper,
        RandomForest(trees=100, features_per_split=7, **_CLASSIFIER_PARAMS),
    )


def wide_bin_forest(titles: MaterializedTable) -> PipelineSpec:
    preparation = [
        *steps.bin_then_fill_stages(titles, steps.FARE_STEP10, steps.AGE_STEP12),
        steps.frequency_encoder("surname", "ticket"),
        _build_fallback_imputer(
            ["age", "fare", "surname_count", *_DERIVED_NUMERIC_COLS],
            ["title", "embarked"],
        ),
    ]
    numeric_cols = [
        "age",
        "sibsp",
        "parch",
        "fare",
        "fare_per_person",
        "surname_count",
        "ticket_count",
    ]
    threshold_features = map(
        GreaterThan, ("pclass", "title_rank", "family_size", "fare_bin", "age_bin")
    )
    categorical_features = map(OneHot, ("title", "sex", "deck", "embarked"))
    mapper = _build_feature_mapper(
        [*numeric_cols, *threshold_features, *categorical_features]
    )
    return PipelineSpec(
        preparation,
        mapper,
        RandomForest(trees=100, features_per_split=7, **_CLASSIFIER_PARAMS),
    )


def naive_bayes() -> PipelineSpec:
    imputer = GroupImputer(
        dict.fromkeys(_NUMERIC_COLS, "median"), ("pclass", "sex"), "overall"
    )
    classifier = GaussianNaiveBayes(probability_col="probability", **_CLASSIFIER_PARAMS)
    return PipelineSpec(
        [imputer],
        _build_feature_mapper([*_NUMERIC_COLS, Equals("sex", "male")]),
        classifier,
    )


def logistic() -> PipelineSpec:
    """Build an L1 logistic regression pipeline for the output of ``table_fills.PooledFill``."""
    features = [
        GreaterThan("pclass"),
        OneHot("title"),
        OneHot("sex"),
        Standardized("age"),
        *map(RobustScaled, ("sibsp", "parch", "fare")),
        OneHot("embarked"),
        OneHot("deck"),
    ]
    classifier = LogisticClassifier(
        "l1", cost=1.0, max_iterations=1000, **_CLASSIFIER_PARAMS
    )
    return PipelineSpec([], _build_feature_mapper(features), classifier)


def pooled_forest() -> PipelineSpec:
    """Build a random forest pipeline for the output of ``table_fills.PooledFill``."""
    mapper = _build_feature_mapper(
        [*_NUMERIC_COLS, *map(OneHot, ("title", "sex", "embarked", "deck"))]
    )
    return PipelineSpec([], mapper, RandomForest(trees=1000, **_CLASSIFIER_PARAMS))


def baseline_forest() -> PipelineSpec:
    """Build a random forest pipeline for the output of ``table_fills.ConstantFill``."""
    mapper = _build_feature_mapper(
        [*_NUMERIC_COLS, "sex_code", "cabin_code", "embarked_code"]
    )
    return PipelineSpec([], mapper, RandomForest(trees=100, **_CLASSIFIER_PARAMS))


def linear_svm() -> PipelineSpec:
    """Build a linear SVM pipeline for the output of ``table_fills.KnownAges``."""
    mapper = _build_feature_mapper(
        ["pclass", "age", "sibsp", "parch", "sex_code", "cabin_code"]
    )
    return PipelineSpec(
        [], mapper, LinearSvm("squared_hinge", cost=1.0, **_CLASSIFIER_PARAMS)
    )


def _build_feature_mapper(features: Sequence) -> FeatureMapper:
    """Build a feature mapper that replaces remaining nulls with zero.

    After imputation, nulls remain only in columns with no training values, which become constant.
    """
    return FeatureMapper(features, null_as=0.0)


def _build_fallback_imputer(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> GroupImputer:
    """Build an imputer for nulls left after group imputation.

    It uses the median or mode of all preprocessed training rows.
    """
    return GroupImputer(
        dict.fromkeys(numeric_cols, "median") | dict.fromkeys(categorical_cols, "mode")
    )
