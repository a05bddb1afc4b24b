"""DuckDB reference queries that independently verify the passenger streams' final results."""

from __future__ import annotations

from foldwise.plans.passengers.sql_fragments import (
    FEED_CTES,
    WITH_PASSENGERS,
    naive_bayes,
)

_TICKET_COUNTS_CTE = (
    "tickets AS (SELECT ticket, count(*) AS trained FROM train GROUP BY ticket)"
)

STREAM_PASSENGER_SCORING = f"""{WITH_PASSENGERS}, {FEED_CTES},
{naive_bayes("SELECT *, 0 AS fit FROM train", "SELECT *, 0 AS fit FROM newest")}
SELECT passenger_id, message_id, predicted, probability
FROM verdicts JOIN newest USING (passenger_id)
"""

STREAM_PASSENGER_FEATURES = f"""{WITH_PASSENGERS}, {FEED_CTES}, {_TICKET_COUNTS_CTE}
SELECT message_id, passenger_id, title, title_label, coalesce(age, label_age) AS age,
    coalesce(fare, median_fare) AS fare, coalesce(embarked, mode_embarked) AS embarked,
    if(ticket IS NULL, NULL, coalesce(trained, 0)) AS train_ticket_count
FROM feed
LEFT JOIN by_title USING (pclass, sex, title)
LEFT JOIN by_label USING (pclass, sex, title_label)
LEFT JOIN tickets USING (ticket)
"""

STREAM_TICKET_FREQUENCY = f"""{WITH_PASSENGERS}, {FEED_CTES}, {_TICKET_COUNTS_CTE}
SELECT ticket, count(*) AS feed_count, coalesce(max(trained), 0) AS train_count,
    feed_count + train_count AS ticket_count
FROM (SELECT * FROM newest ANTI JOIN train USING (passenger_id)) LEFT JOIN tickets USING (ticket)
WHERE ticket IS NOT NULL GROUP BY ticket
"""

STREAM_DAILY_MISSING_COUNTS = f"""WITH {FEED_CTES}
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, count(*) AS messages,
    count(*) - count(age) AS missing_age, count(*) - count(fare) AS missing_fare,
    count(*) - count(cabin) AS missing_cabin, count(*) - count(embarked) AS missing_embarked
FROM feed GROUP BY 1
"""
