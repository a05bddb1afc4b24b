"""DuckDB reference query that independently verifies the pixel statistics stream's final result."""

from __future__ import annotations

from foldwise.plans.digits.images_sql import WITH_IMAGES

STREAM_CLASS_PIXEL_STATISTICS = f"""{WITH_IMAGES}
SELECT label, pixel, count(*) AS images, avg(darkness) AS mean, var_pop(darkness) AS variance
FROM dots WHERE source = 'train' GROUP BY 1, 2
"""
