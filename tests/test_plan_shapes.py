"""Tests that physical plans scale to large tables."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from foldwise.plans.digits import images
from foldwise.plans.passengers import features, fills, matrices, reports


@pytest.fixture
def plan_of(spark, small_data, capsys, monkeypatch):
    """Capture a query's plan and, if ``include_writes`` is set, the plan of each table it writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def explain(query, include_writes: bool = False) -> str:
        if include_writes:
            monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query", [features.name_features, fills.impute_age, matrices.boosted_feature_matrix]
)
def test_preprocessing_avoids_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not [
        pattern for pattern in (") Exchange", "Python", "NestedLoop") if pattern in plan
    ]


@pytest.mark.parametrize(
    "query",
    [
        images.digit_image_grids,
        matrices.ticket_surname_indicators,
    ],
)
def test_plans_avoid_single_partition_shuffles_and_cross_joins(
    plan_of, tight_limits, query
):
    plan = plan_of(query, include_writes=True)
    assert plan.count("== Physical Plan ==") > 1
    assert not [
        pattern
        for pattern in ("SinglePartition", "Cartesian", "NestedLoop")
        if pattern in plan
    ]


def test_counts_are_broadcast_only_below_threshold(plan_of, request):
    assert "SortMergeJoin" not in plan_of(features.ticket_frequency)
    request.getfixturevalue("tight_limits")
    plan = plan_of(features.ticket_frequency)
    assert "SortMergeJoin" in plan and "_salt" in plan


def test_pixel_scaling_avoids_python_udfs(plan_of):
    assert "Python" not in plan_of(images.standardize_pixels, include_writes=True)


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<survived:int,sex:string>" in plan_of(
        reports.survival_counts_by_sex
    )
    assert "ticket" not in plan_of(fills.impute_fare)
    assert "pixel" not in plan_of(images.digit_dataset_shape)
