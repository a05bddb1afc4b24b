"""DuckDB reference queries that independently verify the passenger reports."""

from __future__ import annotations

from foldwise.plans.passengers.sql_fragments import (
    FIELDS,
    WITH_PASSENGERS,
    derived_features_sql,
)
from foldwise.sources.schemas import SCHEMAS


def _column_profile_sql(source: str, column: str, data_type: str) -> str:
    numeric_expr = "NULL::DOUBLE" if data_type == "string" else f"{column}::DOUBLE"
    distinct_expr = (
        f"count(DISTINCT {column})" if data_type == "string" else "NULL::BIGINT"
    )
    return f"""
    SELECT '{source}' AS source, '{column}' AS column_name, '{data_type}' AS data_type,
        count({column}) AS non_null, count(*) - count({column}) AS missing, min({numeric_expr}) AS minimum,
        quantile_cont({numeric_expr}, 0.25) AS q1, quantile_cont({numeric_expr}, 0.5) AS median,
        avg({numeric_expr}) AS mean, quantile_cont({numeric_expr}, 0.75) AS q3, max({numeric_expr}) AS maximum,
        {distinct_expr} AS distinct_values
    FROM {source}"""


def _table_comparison_sql(
    pair_name: str, left: str, right: str, columns: str, same_columns: bool
) -> str:
    left, right = (f"SELECT {columns} FROM {table}" for table in (left, right))
    return f"""
    SELECT '{pair_name}' AS pair, {same_columns} AS same_columns,
        (SELECT count(*) FROM ({left} EXCEPT ALL {right})) AS only_left,
        (SELECT count(*) FROM ({right} EXCEPT ALL {left})) AS only_right"""


SURVIVAL_BY_CLASS_SEX_TITLE = f"""{WITH_PASSENGERS}
SELECT pclass, sex, title_label, count(*) AS passengers, count(survived) AS labelled,
    avg(survived) AS survival_rate, avg(coalesce(age, label_age)) AS mean_age,
    count(*) - count(coalesce(age, label_age)) AS ages_missing
FROM passengers LEFT JOIN by_label USING (pclass, sex, title_label) GROUP BY 1, 2, 3
"""

PASSENGERS_STACKED = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, survived, {FIELDS} FROM passengers
"""

PASSENGER_PREVIEW = f"""{WITH_PASSENGERS}
SELECT row_number() OVER (ORDER BY passenger_id)::INT AS row_no, passenger_id, survived, {FIELDS}
FROM train QUALIFY row_no <= 6
"""

PASSENGER_PROFILE = WITH_PASSENGERS + " UNION ALL ".join(
    _column_profile_sql(source, field.name, field.dataType.simpleString())
    for source in ("train", "test")
    for field in SCHEMAS[f"passengers_{source}"]
)

PASSENGER_COLUMN_INFO = f"""
SELECT source, column_name, data_type, non_null, missing FROM ({PASSENGER_PROFILE})
"""

MISSING_VALUE_ROWS = f"""{WITH_PASSENGERS}
SELECT * FROM (
    SELECT source, passenger_id,
        unnest([if(age IS NULL, 'age', NULL), if(fare IS NULL, 'fare', NULL),
            if(embarked IS NULL, 'embarked', NULL)]) AS column_name,
        pclass, name, sex, ticket
    FROM passengers
) WHERE column_name IS NOT NULL
"""

SURVIVAL_COUNTS_BY_SEX = """
SELECT sex, survived, count(*) AS passengers FROM passengers_train GROUP BY 1, 2
"""

AGE_HISTOGRAM_BY_SURVIVAL = f"""{WITH_PASSENGERS},
binned AS (
    SELECT *, if(lo = hi, 1, least(floor(15 * (age - lo) / (hi - lo)) + 1, 15))::INT AS bin
    FROM (SELECT *, min(age) OVER () AS lo, max(age) OVER () AS hi FROM train WHERE age IS NOT NULL)
)
SELECT bin, survived, lo + (bin - 1) * (hi - lo) / 15 AS age_from,
    lo + bin * (hi - lo) / 15 AS age_to, count(*) AS passengers
FROM binned GROUP BY 1, 2, 3, 4
"""

GROUP_FILL_STATISTICS = f"""{WITH_PASSENGERS}
SELECT pclass, sex, title, members AS passengers, median_age, median_fare, mode_embarked
FROM by_title
"""

TABLES_EQUAL_CHECK = f"""{WITH_PASSENGERS},
messages AS ({derived_features_sql("passenger_feed")})
SELECT *, same_columns AND only_left = 0 AND only_right = 0 AS is_equal FROM (
    {_table_comparison_sql("train_train", "train", "train", "*", True)} UNION ALL
    {_table_comparison_sql("train_test", "train", "test", f"passenger_id, {FIELDS}", False)} UNION ALL
    {_table_comparison_sql("test_feed", "test", "messages", f"passenger_id, {FIELDS}", False)} UNION ALL
    {_table_comparison_sql("feed_distinct", "messages", "(SELECT DISTINCT * FROM messages)", "*", True)}
)
"""
