"""Shared SQL fragments for the DuckDB reference queries used to test the passenger queries."""

from __future__ import annotations

FIELDS = "pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked"


def derived_features_sql(table: str) -> str:
    """Build a query that replaces NaN with NULL and adds row-level derived passenger features."""
    return rf"""
    SELECT * FROM (
        SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare),
            nullif(regexp_extract(name, '(?s), (.*?\.)', 1), '') AS title,
            nullif(left(name, strpos(name, ',')), '') AS surname,
            nullif(left(cabin, 1), '') AS initial,
            sibsp + parch + 1 AS family_size,
            CASE WHEN family_size >= 5 THEN 'big' WHEN family_size >= 2 THEN 'small'
                WHEN family_size = 1 THEN 'solo' END AS family_type
        FROM {table}
    ) LEFT JOIN honorifics USING (title)"""


def bin_index_sql(value: str, edges: str) -> str:
    return f"if({value} IS NULL, NULL, len([e FOR e IN {edges} IF e < {value}]))::INT"


def distinct_classes_sql(column: str, table: str) -> str:
    return (
        f"(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), []) FROM {table}"
        f" WHERE {column} IS NOT NULL) AS {column}_classes"
    )


def one_hot_sql(column: str, two_classes: str = "single") -> str:
    """Build a one-hot expression. Requires the column's ``distinct_classes_sql`` in scope."""
    one_hot = f"[(c IS NOT DISTINCT FROM {column})::INT FOR c IN {column}_classes]"
    is_second_class = f"({column}_classes[2] IS NOT DISTINCT FROM {column})::INT"
    binary_encodings = {
        "plain": one_hot,
        "single": f"[{is_second_class}]",
        "pair": f"[{is_second_class}, 1 - {is_second_class}]",
    }
    return f"if(len({column}_classes) = 2, {binary_encodings[two_classes]}, {one_hot})"


def naive_bayes(training_sql: str, scoring_sql: str) -> str:
    """Build Gaussian naive Bayes CTEs, with the predictions in ``verdicts``.

    Both input queries must return passengers with a ``fit`` number identifying the model.
    """
    numeric_cols = ("pclass", "age", "sibsp", "parch", "fare")
    overall_medians = ", ".join(
        f"median({column}::DOUBLE) AS {column}" for column in numeric_cols
    )
    imputed_values = ", ".join(
        f"coalesce(p.{column}, g.m.{column}, o.{column})" for column in numeric_cols
    )
    group_medians = ", ".join(
        f"{column} := median({column}::DOUBLE)" for column in numeric_cols
    )
    return f"""
    fitting AS ({training_sql}),
    both_sides AS (
        SELECT true AS fits, * FROM fitting
        UNION ALL BY NAME SELECT false AS fits, * FROM ({scoring_sql})
    ),
    slots AS (
        SELECT fits, p.fit, passenger_id, survived, unnest(range(6)) AS slot,
            unnest([{imputed_values}, (p.sex IS NOT DISTINCT FROM 'male')::DOUBLE]) AS x
        FROM both_sides p
        LEFT JOIN (
            SELECT fit, pclass, sex, struct_pack({group_medians}) AS m FROM fitting GROUP BY 1, 2, 3
        ) g ON g.fit = p.fit AND g.pclass = p.pclass AND g.sex = p.sex
        JOIN (SELECT fit, {overall_medians} FROM fitting GROUP BY fit) o ON o.fit = p.fit
    ),
    smoothing AS (
        SELECT fit, 1e-9 * max(v) AS epsilon, max(n) AS total
        FROM (SELECT fit, var_pop(x) AS v, count(*) AS n FROM slots WHERE fits GROUP BY fit, slot)
        GROUP BY fit
    ),
    densities AS (
        SELECT fit, survived AS outcome, slot, count(*) / max(total) AS prior, avg(x) AS mu,
            var_pop(x) + max(epsilon) AS v
        FROM slots JOIN smoothing USING (fit) WHERE fits GROUP BY 1, 2, 3
    ),
    scores AS (
        SELECT fit, passenger_id, survived, outcome,
            ln(max(prior)) - sum(ln(2 * pi() * v) + (x - mu) ^ 2 / v) / 2 AS score
        FROM slots JOIN densities USING (fit, slot) WHERE NOT fits GROUP BY 1, 2, 3, 4
    ),
    verdicts AS (
        SELECT fit, passenger_id, survived,
            first(outcome ORDER BY score DESC, outcome) AS predicted,
            if(count(*) = 1, 1, 1 / (1 + exp(min(score) - max(score)))) AS probability
        FROM scores GROUP BY 1, 2, 3
    )"""


_TRAIN_TEST_UNION = """(
    SELECT 'train' AS source, * FROM passengers_train
    UNION ALL BY NAME SELECT 'test' AS source, * FROM passengers_test)"""

# Defines the passengers, train and test CTEs, plus the training statistics by_title and by_label.
WITH_PASSENGERS = f"""
WITH passengers AS ({derived_features_sql(_TRAIN_TEST_UNION)}),
train AS (SELECT * FROM passengers WHERE source = 'train'),
test AS (SELECT * FROM passengers WHERE source = 'test'),
by_title AS (
    SELECT pclass, sex, title, count(*) AS members, median(age) AS median_age,
        median(fare) AS median_fare,
        first(embarked ORDER BY times DESC, embarked) AS mode_embarked
    FROM (
        SELECT *, count(embarked) OVER (PARTITION BY pclass, sex, title, embarked) AS times
        FROM train WHERE title IS NOT NULL
    ) GROUP BY 1, 2, 3
),
by_label AS (SELECT pclass, sex, title_label, median(age) AS label_age FROM train GROUP BY 1, 2, 3)
"""

# Defines the CTEs feed (deduplicated messages) and newest (the latest message per passenger).
FEED_CTES = f"""
feed AS ({derived_features_sql("(SELECT DISTINCT * FROM passenger_feed)")}),
newest AS (
    SELECT * FROM feed WHERE passenger_id IS NOT NULL QUALIFY
        row_number() OVER (PARTITION BY passenger_id ORDER BY changed_at DESC, message_id DESC) = 1
)"""
