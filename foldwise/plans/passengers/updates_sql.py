"""DuckDB reference queries that independently verify the final state of the incremental tables."""

from __future__ import annotations

from foldwise.plans.passengers.sql_fragments import FEED_CTES, FIELDS, WITH_PASSENGERS

PASSENGER_FEED_UPSERT = f"""{WITH_PASSENGERS}, {FEED_CTES}
SELECT passenger_id, message_id, {FIELDS} FROM newest
UNION ALL
SELECT passenger_id, NULL, {FIELDS} FROM test ANTI JOIN newest USING (passenger_id)
"""

SURNAME_COUNTS_REFRESH = f"""{WITH_PASSENGERS}, {FEED_CTES},
later AS (SELECT surname, passenger_id FROM test UNION SELECT surname, passenger_id FROM feed)
SELECT surname, count(*) FILTER (trained) AS train_count,
    count(*) FILTER (NOT trained) AS added_count, count(*) AS surname_count
FROM (
    SELECT surname, true AS trained FROM train
    UNION ALL
    SELECT surname, false FROM later ANTI JOIN train USING (passenger_id)
    WHERE passenger_id IS NOT NULL
) WHERE surname IS NOT NULL GROUP BY surname
"""
