"""DuckDB reference queries that verify missing value imputation."""

from __future__ import annotations

from foldwise.plans.passengers.features_sql import BIN_THEN_FILL_CTES
from foldwise.plans.passengers.sql_fragments import WITH_PASSENGERS


def _filled(column: str, fill_expr: str) -> str:
    return (
        f"coalesce(p.{column}, {fill_expr}) AS {column},"
        f" p.{column} IS NULL AND {fill_expr} IS NOT NULL AS filled"
    )


_POOL_CTE = (
    "pool AS (SELECT * FROM passengers WHERE source = 'test' OR embarked IS NOT NULL)"
)

IMPUTE_FARE = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, {_filled("fare", "median_fare")}
FROM passengers p LEFT JOIN by_title USING (pclass, sex, title)
"""

IMPUTE_PORT = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, {_filled("embarked", "mode_embarked")}
FROM passengers p LEFT JOIN by_title USING (pclass, sex, title)
"""

IMPUTE_AGE = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, coalesce(p.age, label_age, (SELECT median(age) FROM train)) AS age,
    CASE WHEN p.age IS NOT NULL THEN 'given' WHEN label_age IS NOT NULL THEN 'group'
        ELSE 'overall' END AS filled_from
FROM passengers p LEFT JOIN by_label USING (pclass, sex, title_label)
"""

IMPUTE_AGE_BIN = f"""{WITH_PASSENGERS}, {BIN_THEN_FILL_CTES}
SELECT source, passenger_id, {_filled("age_bin", "rank_bin")}
FROM binned p LEFT JOIN by_rank USING (pclass, sex, title_rank)
"""

IMPUTE_AGE_POOLED = f"""{WITH_PASSENGERS}, {_POOL_CTE},
pooled AS (
    SELECT pclass, sex, title, median(coalesce(borrowed, age)) AS pooled_age
    FROM (
        SELECT *, CASE
            WHEN title = 'Dona.' THEN (SELECT median(age) FROM pool WHERE title = 'Lady.')
            WHEN title = 'Ms.' AND pclass = 3
                THEN (SELECT median(age) FROM pool WHERE title = 'Ms.' AND pclass = 2)
            END AS borrowed
        FROM pool
    ) GROUP BY 1, 2, 3
)
SELECT passenger_id, {_filled("age", "pooled_age")}
FROM test p LEFT JOIN pooled USING (pclass, sex, title)
"""

FILL_FARE_FILTERED_MEDIAN = f"""{WITH_PASSENGERS}, {_POOL_CTE}
SELECT passenger_id,
    {_filled("fare", "(SELECT median(fare) FROM pool WHERE pclass = 3 AND title = 'Mr.')")}
FROM test p
"""

FILL_FROM_OWN_CLASS = f"""{WITH_PASSENGERS}
SELECT passenger_id, pclass, coalesce(fare, avg(fare) OVER own_class) AS fare,
    coalesce(age, median(age) OVER own_class) AS age
FROM test WINDOW own_class AS (PARTITION BY pclass)
"""

STRICT_FILL_CHECK = f"""{WITH_PASSENGERS}
SELECT * FROM (
    SELECT passenger_id,
        unnest([if(coalesce(age, median_age) IS NULL, 'age', NULL),
            if(coalesce(fare, median_fare) IS NULL, 'fare', NULL),
            if(coalesce(embarked, mode_embarked) IS NULL, 'embarked', NULL)]) AS column_name,
        pclass, sex, title,
        CASE WHEN title IS NULL THEN 'null_key' WHEN members IS NULL THEN 'unseen_group'
            ELSE 'empty_group' END AS reason
    FROM test LEFT JOIN by_title USING (pclass, sex, title)
) WHERE column_name IS NOT NULL
"""

IMPUTE_AGE_PER_FOLD = f"""{WITH_PASSENGERS},
folded AS (
    SELECT *, ntile(10) OVER (PARTITION BY survived ORDER BY passenger_id)::INT AS fold FROM train
),
from_others AS (
    SELECT scored AS fold, pclass, sex, title_label, median(age) AS group_median
    FROM (SELECT *, unnest(range(1, 11))::INT AS scored FROM folded) f
    WHERE scored <> f.fold GROUP BY 1, 2, 3, 4
)
SELECT passenger_id, fold, group_median, coalesce(age, group_median) AS age
FROM folded LEFT JOIN from_others USING (fold, pclass, sex, title_label)
"""
