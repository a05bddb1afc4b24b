"""Independent DuckDB reference queries for naive Bayes and brute-force nearest neighbor search."""

from __future__ import annotations

from foldwise.plans.digits.images_sql import WITH_IMAGES

DIGIT_NAIVE_BAYES = f"""{WITH_IMAGES},
densities AS (
    SELECT label AS digit, pixel, count(*) AS members, if(min(z) = max(z), min(z), avg(z)) AS mu,
        if(min(z) = max(z), 0, var_pop(z)) + 1e-9 AS v
    FROM scaled WHERE source = 'train' AND deviation > 0 GROUP BY 1, 2
)
SELECT scan_id, first(digit ORDER BY score DESC, digit) AS predicted
FROM (
    SELECT scan_id, digit, ln(max(members)) - fsum(ln(v) + (z - mu) ^ 2 / v) / 2 AS score
    FROM scaled JOIN densities USING (pixel) WHERE source = 'test' GROUP BY 1, 2
) GROUP BY scan_id
"""

DIGIT_NEAREST_NEIGHBORS = f"""{WITH_IMAGES},
points AS (SELECT source, scan_id, label, list(z ORDER BY pixel) AS x FROM scaled GROUP BY 1, 2, 3),
nearest AS (
    SELECT q.scan_id, p.scan_id AS neighbor, p.label, row_number() OVER (
        PARTITION BY q.scan_id ORDER BY list_distance(q.x, p.x), p.scan_id) AS place
    FROM points q JOIN points p ON q.source = 'test' AND p.source = 'train' QUALIFY place <= 5
)
SELECT scan_id, first(label ORDER BY votes DESC, label) AS predicted, max(votes)::INT AS votes,
    max(closest) AS nearest_scan_id
FROM (
    SELECT scan_id, label, count(*) AS votes, max(neighbor) FILTER (place = 1) AS closest
    FROM nearest GROUP BY 1, 2
) GROUP BY scan_id
"""

NEIGHBOR_SEARCH_TOP_RANKS = f"""{WITH_IMAGES},
folded AS (
    SELECT *, unnest([1, 2, 3]) AS fit
    FROM dots JOIN (
        SELECT scan_id, ntile(3) OVER (PARTITION BY label ORDER BY scan_id) AS fold
        FROM digits_train
    ) USING (scan_id)
    WHERE source = 'train'
),
scales AS (
    SELECT fit, pixel, unnest(['raw', 'standard']) AS scaling, unnest([0, mean]) AS center,
        unnest([1, if(deviation = 0, 1, deviation)]) AS divisor
    FROM (
        SELECT fit, pixel, avg(darkness) AS mean, stddev_pop(darkness) AS deviation
        FROM folded WHERE fit <> fold GROUP BY 1, 2
    )
),
points AS (
    SELECT scaling, fit, fold, scan_id, label,
        list((darkness - center) / divisor ORDER BY pixel) AS x
    FROM folded JOIN scales USING (fit, pixel) GROUP BY 1, 2, 3, 4, 5
),
nearest AS (
    SELECT q.scaling, q.scan_id, q.label AS truth, p.label, row_number() OVER (
        PARTITION BY q.scaling, q.scan_id ORDER BY list_distance(q.x, p.x), p.scan_id) AS place
    FROM points q JOIN points p USING (scaling, fit)
    WHERE q.fold = q.fit AND p.fold <> p.fit QUALIFY place <= 9
),
verdicts AS (
    SELECT scaling, neighbors, truth = first(label ORDER BY votes DESC, label) AS is_right
    FROM (
        SELECT scaling, neighbors, scan_id, truth, label, count(*) AS votes
        FROM (SELECT *, unnest([1, 3, 5, 7, 9]) AS neighbors FROM nearest)
        WHERE place <= neighbors GROUP BY 1, 2, 3, 4, 5
    ) GROUP BY scaling, neighbors, scan_id, truth
)
SELECT scaling, neighbors, count(*) FILTER (is_right) AS correct, correct / count(*) AS accuracy,
    rank() OVER (ORDER BY correct DESC)::INT AS score_rank
FROM verdicts GROUP BY 1, 2 QUALIFY score_rank <= 3
"""
