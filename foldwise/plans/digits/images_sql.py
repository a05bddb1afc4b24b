"""Independent DuckDB reference queries for image ingestion, ID assignment and scaling."""

from __future__ import annotations

from foldwise.sources.schemas import PIXELS

_PIXEL_ARRAY = f"[{', '.join(PIXELS)}] AS pixels"

# Shared CTEs: images, dots (one row per image and pixel), scaling, and scaled (dots with z-scores).
WITH_IMAGES = f"""
WITH images AS (
    SELECT 'train' AS source, scan_id, label, {_PIXEL_ARRAY} FROM digits_train
    UNION ALL SELECT 'test', scan_id, NULL, {_PIXEL_ARRAY} FROM digits_test
),
dots AS (
    SELECT source, scan_id, label, unnest(range(784))::INT AS pixel, unnest(pixels) AS darkness
    FROM images
),
scaling AS (
    SELECT pixel, avg(darkness) AS mean, stddev_pop(darkness) AS deviation,
        if(deviation = 0, 1, deviation) AS divisor
    FROM dots WHERE source = 'train' GROUP BY pixel
),
scaled AS (SELECT *, (darkness - mean) / divisor AS z FROM dots JOIN scaling USING (pixel))
"""

DIGIT_CSV_INGEST = """
WITH lines AS (
    SELECT file_name, line_no, line_text, header,
        if(starts_with(header, 'label'), 'train', 'test') AS source,
        [try_cast(field AS DOUBLE) FOR field IN string_split(line_text, ',')] AS numbers
    FROM (SELECT DISTINCT * FROM digit_lines)
    JOIN (
        SELECT DISTINCT file_name, line_text AS header FROM digit_lines WHERE line_no = 1
    ) USING (file_name)
    WHERE line_text <> '' AND line_text <> header
)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY file_name, line_no) AS image_id,
    file_name, line_no,
    len(numbers) = len(string_split(header, ','))
        AND regexp_full_match(line_text, '[0-9]+(,[0-9]+)*') AND list_max(numbers) <= 255
        AND (source = 'test' OR numbers[1] <= 9) AS valid,
    if(valid AND source = 'train', numbers[1], NULL)::INT AS label,
    if(valid, numbers[-784:], NULL)::INT[] AS pixels
FROM lines
"""

DIGIT_DATASET_SHAPE = f"""{WITH_IMAGES}
SELECT source, count(*) AS images, max(len(pixels))::INT AS features,
    if(source = 'train', count(DISTINCT label), NULL)::INT AS classes
FROM images GROUP BY source
"""

DIGIT_IMAGE_GRIDS = f"""{WITH_IMAGES}
SELECT row_number() OVER (ORDER BY scan_id) AS image_id, scan_id,
    [pixels[i * 28 + 1 : i * 28 + 28] FOR i IN range(28)] AS grid
FROM images WHERE source = 'test'
"""

DIGIT_HOLDOUT_SPLIT = """
SELECT scan_id, row_number() OVER (ORDER BY scan_id) AS image_id, label,
    if(image_id <= 9 * count(*) OVER () // 10, 'fit', 'validation') AS split
FROM digits_train
"""

PIXEL_STATISTICS = f"""{WITH_IMAGES}
SELECT pixel, pixel // 28 AS grid_row, pixel % 28 AS grid_col, mean, deviation, divisor FROM scaling
"""

STANDARDIZE_PIXELS = f"""{WITH_IMAGES}
SELECT scan_id, list(z ORDER BY pixel) AS features
FROM scaled WHERE source = 'test' GROUP BY scan_id
"""
