"""DuckDB reference queries that verify the passenger encodings and feature matrices."""

from __future__ import annotations

from foldwise.plans.passengers.features_sql import FILL_THEN_BIN_CTES
from foldwise.plans.passengers.sql_fragments import (
    WITH_PASSENGERS,
    distinct_classes_sql,
    one_hot_sql,
)


def _category_index_sql(expr: str) -> str:
    """Build a correlated subquery for the training category index of ``expr``, null if unseen."""
    return f"""(
        SELECT place FROM (
            SELECT known, row_number() OVER (ORDER BY known) - 1 AS place
            FROM (SELECT DISTINCT {expr} AS known FROM train) WHERE known IS NOT NULL
        ) WHERE known = {expr})"""


def _width(expr: str) -> str:
    return f"(SELECT count(DISTINCT {expr}) FROM train)"


def _code(column: str) -> str:
    expr = f"coalesce({column}, 'N/A')"
    return (
        f"coalesce({_category_index_sql(expr)}, {_width(expr)})::INT AS {column}_code"
    )


def _with_classes(table: str, train_table: str, *columns: str) -> str:
    return f"(SELECT *, {', '.join(distinct_classes_sql(name, train_table) for name in columns)} FROM {table})"


def _scaled(column: str, table: str, center: str, scale: str) -> str:
    return (
        f"({column} - (SELECT {center} FROM {table}))"
        f" / (SELECT if({scale} = 0, 1, {scale}) FROM {table})"
    )


def _standard_scale_sql(column: str, table: str) -> str:
    return _scaled(column, table, f"avg({column})", f"stddev_pop({column})")


def _robust_scale_sql(column: str, table: str) -> str:
    iqr = f"quantile_cont({column}, 0.75) - quantile_cont({column}, 0.25)"
    return _scaled(column, table, f"median({column})", iqr)


def _impute_median_sql(column: str) -> str:
    return f"coalesce({column}, (SELECT median({column}) FROM filled_first WHERE source = 'train'))"


def _decode_sql(column: str) -> str:
    return (
        f"if(list_contains({column}_classes, {column}), {column}, {column}_classes[1])"
    )


def _slot_names_sql(column: str, binary_mode: str = "single") -> str:
    names = f"['{column}_' || c FOR c IN {column}_classes]"
    names_by_mode = {
        "plain": names,
        "single": f"({names})[2:]",
        "pair": f"list_reverse({names})",
    }
    return f"if(len({column}_classes) = 2, {names_by_mode[binary_mode]}, {names})"


LABEL_CODES = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, {_code("sex")}, {_code("cabin")}, {_code("embarked")},
    coalesce(age, 100) AS age
FROM passengers
"""

CATEGORY_INDICATORS = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, {one_hot_sql("pclass", "plain")} AS pclass_flags,
    {one_hot_sql("sex")} AS sex_flags, {one_hot_sql("sex", "pair")} AS sex_pair,
    {one_hot_sql("embarked")} AS embarked_flags
FROM {_with_classes("passengers", "train", "pclass", "sex", "embarked")}
"""

TICKET_SURNAME_INDICATORS = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, {_category_index_sql("ticket")} AS ticket_slot, {_width("ticket")} AS ticket_width,
    {_category_index_sql("surname")} AS surname_slot, {_width("surname")} AS surname_width
FROM passengers
"""

DECODE_INDICATORS = f"""{WITH_PASSENGERS}
SELECT passenger_id, {_decode_sql("sex")} AS sex, {_decode_sql("embarked")} AS embarked
FROM {_with_classes("test", "train", "sex", "embarked")}
"""

SCALE_PASSENGER_NUMBERS = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, {_standard_scale_sql("age", "train")} AS age_scaled,
    {_robust_scale_sql("sibsp", "train")} AS sibsp_scaled, {_robust_scale_sql("parch", "train")} AS parch_scaled,
    {_robust_scale_sql("fare", "train")} AS fare_scaled,
    (pclass > 0)::INT AS pclass_flag, (fare > 0)::INT AS fare_flag
FROM passengers
"""

BOOSTED_FEATURE_MATRIX = f"""{WITH_PASSENGERS}, {FILL_THEN_BIN_CTES}
SELECT source, passenger_id, survived,
    flatten([[{_impute_median_sql("age")}], {one_hot_sql("sex", "pair")}, [{_impute_median_sql("title_rank")}],
        {one_hot_sql("title_label")}, {one_hot_sql("family_type")},
        [{_impute_median_sql("age_bin")}, {_impute_median_sql("fare_per_person")}]])::DOUBLE[] AS features
FROM {_with_classes("filled_first", "train", "sex", "title_label", "family_type")}
"""

LOGISTIC_FEATURE_MATRIX = f"""{WITH_PASSENGERS},
kept AS (
    SELECT passenger_id, survived, pclass, title, sex, sibsp, parch, embarked,
        coalesce(initial, 'Unknown') AS deck, coalesce(fare, median(fare) OVER ()) AS fare,
        coalesce(age, if(title IS NULL, NULL, median(age) OVER (PARTITION BY pclass, sex, title)),
            median(age) OVER ()) AS age
    FROM train WHERE embarked IS NOT NULL
),
matrix AS (
    SELECT passenger_id, survived,
        flatten([[(pclass > 0)::INT], {one_hot_sql("title")}, {one_hot_sql("sex")},
            [{_standard_scale_sql("age", "kept")}, {_robust_scale_sql("sibsp", "kept")}, {_robust_scale_sql("parch", "kept")},
                {_robust_scale_sql("fare", "kept")}],
            {one_hot_sql("embarked")}, {one_hot_sql("deck")}])::DOUBLE[] AS features
    FROM {_with_classes("kept", "kept", "title", "sex", "embarked", "deck")}
)
SELECT *, [round_even(x * 100, 0) / 100 FOR x IN features] AS rounded FROM matrix
"""

FEATURE_SLOT_NAMES = f"""{WITH_PASSENGERS},
classes AS {_with_classes("range(1)", "train", "pclass", "sex", "title_label", "family_type")},
named AS (
    SELECT 'boosted' AS model,
        flatten([['age'], {_slot_names_sql("sex", "pair")}, ['title_rank'], {_slot_names_sql("title_label")},
            {_slot_names_sql("family_type")}, ['age_bin', 'fare_per_person']]) AS features
    FROM classes
    UNION ALL
    SELECT 'extra_trees',
        flatten([{_slot_names_sql("pclass", "plain")}, {_slot_names_sql("sex", "pair")}, ['sibsp', 'parch'],
            {_slot_names_sql("title_label")}, {_slot_names_sql("family_type")}, ['age_bin', 'fare_per_person']])
    FROM classes
)
SELECT model, unnest(range(len(features)))::INT AS slot, unnest(features) AS feature FROM named
"""
