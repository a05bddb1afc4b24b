"""Passenger preprocessing stages and the impute-then-bin and bin-then-impute pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foldwise.functions.text import SURNAME_PATTERN, TITLE_PATTERN
from foldwise.operators.derive import (
    Bin,
    RegexExtract,
    FirstChar,
    Product,
    RangeLabel,
    Ratio,
    ColumnSum,
)
from foldwise.operators.frequency import FrequencyEncoder
from foldwise.operators.impute import (
    ConstantImputer,
    GroupImputer,
    GroupImputerModel,
    impute_from_donor_groups,
)
from foldwise.operators.lookup import Lookup
from foldwise.operators.ordinal import OrdinalEncoder
from foldwise.operators.stage import Stage
from foldwise.operators.tables import union_all
from foldwise.plans.passengers.inputs import ID
from foldwise.runtime.scratch import MaterializedTable

# Sentinel values for constant imputation of missing strings and ages.
MISSING_TEXT = "N/A"
MISSING_AGE = 100

# Grouping keys for imputing missing values from similar passengers.
BY_TITLE = ("pclass", "sex", "title")
BY_TITLE_LABEL = ("pclass", "sex", "title_label")
BY_TITLE_RANK = ("pclass", "sex", "title_rank")

TITLE = RegexExtract("title", "name", TITLE_PATTERN)
SURNAME = RegexExtract("surname", "name", SURNAME_PATTERN)
DECK_OR_U = FirstChar("deck", "cabin", default="U")
DECK_OR_UNKNOWN = FirstChar("deck", "cabin", default="Unknown")
FAMILY_SIZE = ColumnSum("family_size", ("sibsp", "parch"), plus=1)
FAMILY_TYPE = RangeLabel(
    "family_type", "family_size", {"solo": 1, "small": 2, "big": 5}
)
FARE_PER_PERSON = Ratio("fare_per_person", "fare", "family_size")
AGE_CLASS = Product("age_class", "age", "pclass")

# Fare and age bins. CUT bins are 0-based and map negative values to null. STEP bins are 1-based,
# with bin 0 reserved for zero fares.
FARE_CUT = Bin("fare_bin", "fare", (1, *range(5, 100, 5)), minimum=0)
AGE_CUT = Bin("age_bin", "age", range(4, 64, 6), minimum=0)
FARE_STEP5 = Bin("fare_bin", "fare", range(5, 101, 5), first=1, zero_bin=0)
FARE_STEP10 = Bin("fare_bin", "fare", range(10, 101, 10), first=1, zero_bin=0)
AGE_STEP6 = Bin("age_bin", "age", range(4, 65, 6), first=1)
AGE_STEP12 = Bin("age_bin", "age", range(4, 65, 12), first=1)


def title_stages(titles: MaterializedTable) -> list[Stage]:
    """Return stages that add ``title``, ``title_rank`` and ``title_label``."""
    return [TITLE, Lookup(titles, ["title"])]


def frequency_encoder(*columns: str) -> FrequencyEncoder:
    """Return an encoder that adds ``<column>_count``, counted across training and scored rows."""
    return FrequencyEncoder({name: f"{name}_count" for name in columns}, ID)


def group_imputation_stages(titles: MaterializedTable) -> list[Stage]:
    """Return stages that impute fare and port by title, and age by the coarser title label."""
    return [
        *title_stages(titles),
        GroupImputer({"fare": "median", "embarked": "mode"}, BY_TITLE),
        GroupImputer({"age": "median"}, BY_TITLE_LABEL),
    ]


def fill_then_bin_stages(titles: MaterializedTable) -> list[Stage]:
    """Return stages that impute missing values first, so bins reflect the imputed values."""
    base_stages = [SURNAME, DECK_OR_U, FAMILY_SIZE, FAMILY_TYPE]
    return [
        *base_stages,
        *group_imputation_stages(titles),
        FARE_CUT,
        AGE_CUT,
        FARE_PER_PERSON,
        AGE_CLASS,
    ]


def bin_then_fill_stages(
    titles: MaterializedTable, fare_bin: Bin = FARE_STEP5, age_bin: Bin = AGE_STEP6
) -> list[Stage]:
    """Return stages that bin observed ages first, then impute missing bins with the group mode."""
    base_stages = [
        SURNAME,
        DECK_OR_UNKNOWN,
        FAMILY_SIZE,
        age_bin,
        *title_stages(titles),
    ]
    strategies = {
        "fare": "median",
        "age": "median",
        "age_bin": "mode",
        "embarked": "mode",
    }
    return [
        *base_stages,
        GroupImputer(strategies, BY_TITLE_RANK),
        fare_bin,
        FARE_PER_PERSON,
        AGE_CLASS,
    ]


def label_encoding_stages(*columns: str) -> list[Stage]:
    """Return stages that add ``<column>_code``, treating missing values as a separate category."""
    return [
        ConstantImputer(dict.fromkeys(columns, MISSING_TEXT)),
        OrdinalEncoder({name: f"{name}_code" for name in columns}),
    ]


def build_imputation_pool(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union all test rows with the training rows that have a non-null port, and extract titles."""
    return TITLE.transform(union_all([train_df.dropna(subset=["embarked"]), test_df]))


def fit_pooled_age_imputer(
    pooled_df: DataFrame, mark_origin: bool = False
) -> GroupImputerModel:
    """Fit a median age imputer by class, sex and title, using donor groups for two rare titles."""
    title, pclass = col("title"), col("pclass")
    recipient_donor_pairs = [
        (title == "Dona.", title == "Lady."),
        ((title == "Ms.") & (pclass == 3), (title == "Ms.") & (pclass == 2)),
    ]
    imputed_df = impute_from_donor_groups(pooled_df, "age", recipient_donor_pairs)
    return GroupImputer({"age": "median"}, BY_TITLE, mark_origin=mark_origin).fit(
        imputed_df
    )


def fit_pooled_fare_imputer(
    pooled_df: DataFrame, mark_origin: bool = False
) -> GroupImputerModel:
    """Fit an ungrouped median fare imputer on the most common passenger type, third-class Mr."""
    third_class_mr_df = pooled_df.filter((col("pclass") == 3) & (col("title") == "Mr."))
    return GroupImputer({"fare": "median"}, mark_origin=mark_origin).fit(
        third_class_mr_df
    )
