"""DuckDB reference query that verifies scoring with the saved naive Bayes model."""

from __future__ import annotations

from foldwise.plans.passengers.sql_fragments import WITH_PASSENGERS, naive_bayes

SAVED_MODEL_SCORING = f"""{WITH_PASSENGERS},
{naive_bayes("SELECT *, 0 AS fit FROM train", "SELECT *, 0 AS fit FROM test")}
SELECT passenger_id, predicted, probability FROM verdicts
"""
