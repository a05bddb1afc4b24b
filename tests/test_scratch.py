"""Tests for broadcast size estimation and scratch table cleanup."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array, format_string, lit

from foldwise.runtime import files
from foldwise.runtime.arrow import map_matrices
from foldwise.runtime.limits import BROADCAST_BYTES, MODEL_BYTES
from foldwise.runtime.scratch import with_scratch_cleanup, materialize, temporary_tables
from foldwise.runtime.session import session_settings
from foldwise.runtime.sharing import share
from foldwise.runtime.tasks import run_in_parallel
from foldwise.sources.raw_lines import build_header_metadata, extract_header_lines
from foldwise.sources.schemas import PIXELS


def test_header_size_estimate_uses_uncompressed_bytes(spark):
    header = ",".join(["label", *PIXELS])
    lines_df = spark.range(50_000).select(
        format_string("train_%06d.csv", "id").alias("file_name"),
        lit(1).alias("line_no"),
        lit(header).alias("line_text"),
    )
    headers = materialize(extract_header_lines(lines_df))
    metadata = build_header_metadata(lines_df)
    assert files.get_size_bytes(spark, headers.scratch_folder) < BROADCAST_BYTES.default
    assert headers.bytes > 50_000 * len(header) and not headers.is_small
    assert metadata.frame.toArrow().nbytes <= metadata.bytes <= BROADCAST_BYTES.default


def test_size_estimate_handles_nested_types_and_nulls(spark):
    nested_expr = (
        "array(named_struct('texts', map(1, repeat('x', 999))), NULL) AS `a.b`"
    )
    assert (
        999
        < materialize(spark.range(1).selectExpr(nested_expr, "string(NULL) AS c")).bytes
        < 1100
    )


def test_broadcasting_oversized_model_raises(spark):
    with session_settings(spark, {MODEL_BYTES.key: 1000}):
        with pytest.raises(ValueError, match=MODEL_BYTES.key):
            share(spark, np.zeros(200))
        with pytest.raises(ValueError, match=MODEL_BYTES.key):
            map_matrices(spark, max, "int", {0: np.zeros(200)}, lit(0), array())


def test_cleanup_deletes_only_unretained_scratch_tables(spark, tmp_path):
    with temporary_tables():
        with temporary_tables() as scope:
            temporary = materialize(spark.range(1))
            retained = scope.keep(materialize(spark.range(2)))
            persistent = materialize(spark.range(3), str(tmp_path / "named"))
        assert (
            not files.exists(spark, temporary.scratch_folder)
            and retained.frame.count() == 2
        )
    assert (
        not files.exists(spark, retained.scratch_folder)
        and persistent.frame.count() == 3
    )


def test_job_cleanup_covers_all_threads_and_preserves_result(spark):
    tables = []

    @with_scratch_cleanup
    def job():
        tables.extend(
            run_in_parallel(
                spark, lambda num_rows: materialize(spark.range(num_rows)), [2, 3]
            )
        )
        return tables[0].frame.union(tables[1].frame)

    assert job().count() == 5
    assert not any(files.exists(spark, table.scratch_folder) for table in tables)
