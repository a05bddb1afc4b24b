"""DuckDB reference queries that verify the passenger features."""

from __future__ import annotations

from foldwise.plans.passengers.sql_fragments import WITH_PASSENGERS, bin_index_sql


def _frequency_sql(column: str) -> str:
    return f"""if({column} IS NULL, NULL, if(source = 'train',
        count(*) OVER (PARTITION BY {column}, source),
        count(*) OVER (PARTITION BY {column}))) AS {column}_count"""


def _fare_bin_sql(step: int) -> str:
    return (
        f"if(fare = 0, 0, 1 + {bin_index_sql('fare', f'range({step}, 101, {step})')})"
    )


def _age_bin_sql(step: int) -> str:
    return f"1 + {bin_index_sql('age', f'range(4, 65, {step})')}"


_FARE_CUT = f"if(fare < 0, NULL, {bin_index_sql('fare', '([1] || range(5, 96, 5))')})"
_AGE_CUT = f"if(age < 0, NULL, {bin_index_sql('age', 'range(4, 59, 6)')})"

# Defines filled_first: passengers with missing values imputed before binning.
FILL_THEN_BIN_CTES = f"""
filled_first AS (
    SELECT *, {_FARE_CUT} AS fare_bin, {_AGE_CUT} AS age_bin,
        fare / nullif(family_size, 0) AS fare_per_person
    FROM (
        SELECT * REPLACE (coalesce(fare, median_fare) AS fare, coalesce(age, label_age) AS age,
            coalesce(embarked, mode_embarked) AS embarked)
        FROM passengers
        LEFT JOIN by_title USING (pclass, sex, title)
        LEFT JOIN by_label USING (pclass, sex, title_label)
    )
)"""

# Defines binned (passengers with age binned before imputation) and by_rank (group statistics).
BIN_THEN_FILL_CTES = f"""
binned AS (SELECT *, {_age_bin_sql(6)} AS age_bin FROM passengers),
by_rank AS (
    SELECT pclass, sex, title_rank, median(fare) AS rank_fare, median(age) AS rank_age,
        first(age_bin ORDER BY bin_times DESC, age_bin) AS rank_bin,
        first(embarked ORDER BY port_times DESC, embarked) AS rank_port
    FROM (
        SELECT *, count(age_bin) OVER (PARTITION BY pclass, sex, title_rank, age_bin) AS bin_times,
            count(embarked) OVER (PARTITION BY pclass, sex, title_rank, embarked) AS port_times
        FROM binned WHERE source = 'train'
    ) GROUP BY 1, 2, 3
)"""

NAME_FEATURES = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, surname, title, title_rank, title_label FROM passengers
"""

CABIN_FAMILY_FEATURES = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, coalesce(initial, 'U') AS deck, family_size, family_type,
    fare / nullif(family_size, 0) AS fare_per_person, age * pclass AS age_class
FROM passengers
"""

FARE_AGE_BINS = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, {_FARE_CUT} AS fare_cut, {_AGE_CUT} AS age_cut,
    {_fare_bin_sql(5)} AS fare_step5, {_fare_bin_sql(10)} AS fare_step10,
    {_age_bin_sql(6)} AS age_step6, {_age_bin_sql(12)} AS age_step12
FROM passengers
"""

SINGLE_TABLE_GROUP_FEATURES = f"""{WITH_PASSENGERS}
SELECT passenger_id, {_frequency_sql("surname")}, {_frequency_sql("ticket")},
    coalesce(age, median_age) AS age
FROM train LEFT JOIN by_title USING (pclass, sex, title)
"""

SURNAME_FREQUENCY = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, surname, {_frequency_sql("surname")} FROM passengers
"""

TICKET_FREQUENCY = f"""{WITH_PASSENGERS}
SELECT source, passenger_id, ticket, {_frequency_sql("ticket")} FROM passengers
"""

FEATURES_FILL_THEN_BIN = f"""{WITH_PASSENGERS}, {FILL_THEN_BIN_CTES}
SELECT source, passenger_id, surname, title, title_rank, title_label,
    coalesce(initial, 'U') AS deck, family_size, family_type, {_frequency_sql("ticket")},
    fare, embarked, age, fare_bin, age_bin, fare_per_person, age * pclass AS age_class
FROM filled_first
"""

FEATURES_BIN_THEN_FILL = f"""{WITH_PASSENGERS}, {BIN_THEN_FILL_CTES}
SELECT source, passenger_id, surname, title, title_rank, coalesce(initial, 'Unknown') AS deck,
    family_size, {_frequency_sql("surname")}, {_frequency_sql("ticket")}, age_bin, fare, age,
    embarked, {_fare_bin_sql(5)} AS fare_bin, fare / nullif(family_size, 0) AS fare_per_person,
    age * pclass AS age_class
FROM (
    SELECT * REPLACE (coalesce(age_bin, rank_bin) AS age_bin, coalesce(fare, rank_fare) AS fare,
        coalesce(age, rank_age) AS age, coalesce(embarked, rank_port) AS embarked)
    FROM binned LEFT JOIN by_rank USING (pclass, sex, title_rank)
)
"""
