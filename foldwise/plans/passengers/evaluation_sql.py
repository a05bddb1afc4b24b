"""DuckDB reference queries that verify fold assignment and cross-validation."""

from __future__ import annotations

from foldwise.plans.passengers.sql_fragments import WITH_PASSENGERS, naive_bayes

_TRAINING_SPLITS = "SELECT * FROM (SELECT *, unnest(range(1, 11)) AS fit FROM folded) WHERE fit <> fold"

STRATIFIED_FOLDS = """
SELECT passenger_id, survived, (ntile(10) OVER by_outcome)::INT AS fold_of_10,
    (ntile(5) OVER by_outcome)::INT AS fold_of_5
FROM passengers_train WINDOW by_outcome AS (PARTITION BY survived ORDER BY passenger_id)
"""

CROSS_VALIDATION_SCORES = f"""{WITH_PASSENGERS},
folded AS (
    SELECT *, ntile(10) OVER (PARTITION BY survived ORDER BY passenger_id) AS fold FROM train
),
{naive_bayes(_TRAINING_SPLITS, "SELECT *, fold AS fit FROM folded")}
SELECT *, avg(accuracy) OVER () AS mean_accuracy, stddev_pop(accuracy) OVER () AS std_accuracy
FROM (
    SELECT fit::INT AS fold, count(*) AS passengers,
        count(*) FILTER (predicted = survived) AS correct, correct / count(*) AS accuracy
    FROM verdicts GROUP BY fit
)
"""
