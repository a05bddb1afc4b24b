"""Tests for running a corpus query from the command line."""

from __future__ import annotations

from foldwise.__main__ import main
from foldwise.llm.__main__ import QUERIES
from tests.llm.corpus import read_parquet_rows


def test_query_writes_output_files_and_result(spark, small_data, tmp_path):
    main(
        ["archived_captures", "--input", small_data, "--output", str(tmp_path)], QUERIES
    )
    assert len(QUERIES) == 10 and list(tmp_path.glob("archives/*.warc.gz"))
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_parquet_rows(small_data, "pages")
    )
