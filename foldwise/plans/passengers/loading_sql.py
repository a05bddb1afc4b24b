"""DuckDB reference queries that verify passenger CSV parsing and export."""

from __future__ import annotations

from foldwise.plans.passengers.sql_fragments import WITH_PASSENGERS

_DECIMAL_PATTERN = r"'-?([0-9]+\.?[0-9]*|\.[0-9]+)'"

_WITH_FIELDS = f"""
WITH headers AS (
    SELECT DISTINCT file_name, line_text AS header, string_split(line_text, ',') AS names
    FROM passenger_lines WHERE line_no = 1
),
lines AS (
    SELECT file_name, line_no, names,
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS raw_fields
    FROM (SELECT DISTINCT * FROM passenger_lines) JOIN headers USING (file_name)
    WHERE line_text <> '' AND line_text <> header
),
fields AS (
    SELECT *, if(content IN ('', 'NA', 'N/A', 'NaN'), NULL, content) AS field
    FROM (
        SELECT *, if(starts_with(raw_field, '"'),
            replace(regexp_extract(raw_field, '^"((?:[^"]|"")*)', 1), '""', '"'),
            raw_field) AS content
        FROM (
            SELECT file_name, line_no, unnest(names) AS column_name, unnest(raw_fields) AS raw_field
            FROM lines WHERE len(raw_fields) = len(names)
        )
    )
),
checked AS (
    SELECT file_name, line_no, map(list(column_name), list(field)) AS f,
        bool_or(field IS NULL AND column_name NOT IN ('Age', 'Fare', 'Cabin', 'Embarked')) AS gap,
        bool_or(field IS NOT NULL AND NOT CASE
            WHEN column_name = 'PassengerId'
                THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN column_name IN ('Pclass', 'SibSp', 'Parch')
                THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS INT) IS NOT NULL
            WHEN column_name IN ('Age', 'Fare') THEN regexp_full_match(field, {_DECIMAL_PATTERN})
            WHEN column_name = 'Survived' THEN regexp_full_match(field, '0*[01]')
            WHEN column_name = 'Sex' THEN field IN ('male', 'female')
            ELSE true END) AS bad
    FROM fields GROUP BY 1, 2
)"""

PASSENGER_CSV_INGEST = f"""{_WITH_FIELDS}
SELECT file_name, line_no, f['PassengerId']::BIGINT AS passenger_id, f['Survived']::INT AS survived,
    f['Pclass']::INT AS pclass, f['Name'] AS name, f['Sex'] AS sex, f['Age']::DOUBLE AS age,
    f['SibSp']::INT AS sibsp, f['Parch']::INT AS parch, f['Ticket'] AS ticket,
    f['Fare']::DOUBLE AS fare, f['Cabin'] AS cabin, f['Embarked'] AS embarked
FROM checked WHERE NOT gap AND NOT bad
"""

PASSENGER_CSV_LOAD_REPORT = f"""{_WITH_FIELDS}
SELECT file_name, count(line_no) AS data_lines, count(line_no) - count(gap) AS wrong_width,
    count(*) FILTER (gap) AS missing_required, count(*) FILTER (NOT gap AND bad) AS bad_value,
    count(*) FILTER (NOT gap AND NOT bad) AS accepted
FROM headers LEFT JOIN lines USING (file_name) LEFT JOIN checked USING (file_name, line_no)
GROUP BY file_name
"""

CSV_TYPE_INFERENCE = f"""{_WITH_FIELDS}
SELECT file_name, column_no, column_name,
    CASE WHEN count(field) = 0 THEN NULL
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, {_DECIMAL_PATTERN})) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(field) AS non_null
FROM (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
    FROM headers
) LEFT JOIN fields USING (file_name, column_name)
GROUP BY 1, 2, 3
"""

PASSENGER_CSV_EXPORT = f"""{WITH_PASSENGERS}
SELECT passenger_id, survived, pclass, nullif(name, 'N/A') AS name, nullif(sex, 'N/A') AS sex, age,
    sibsp, parch, nullif(ticket, 'N/A') AS ticket, fare, nullif(cabin, 'N/A') AS cabin,
    nullif(embarked, 'N/A') AS embarked
FROM train
"""
