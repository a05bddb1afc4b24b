"""Test minimax sharding against a dynamic programming reference over all shard boundaries."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from foldwise.llm import queries, sharding
from foldwise.llm.sharding import find_minimax_boundaries, with_shards, write_shards
from foldwise.runtime.scratch import measure_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    read_parquet_rows,
    write_tables,
)


def min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    prefix_sums = capacities = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        capacities = [
            np.maximum(capacities[:i], end - prefix_sums[:i]).min()
            for i, end in enumerate(prefix_sums, 1)
        ]
    return capacities[-1]


def compute_shard_sizes(spark, sizes: list[int], num_shards: int) -> list[int]:
    table = pa.table(
        {"rank": range(1, len(sizes) + 1), "size": sizes, "end": np.cumsum(sizes)}
    )
    boundaries = find_minimax_boundaries(
        measure_table(spark.createDataFrame(table)), num_shards
    )
    assert len({0, *boundaries, len(sizes)}) == min(
        num_shards, len(sizes)
    ) + 1 and boundaries == sorted(boundaries)
    return [int(shard.sum()) for shard in np.split(np.array(sizes), boundaries)]


@pytest.mark.parametrize("seed", range(6))
def test_minimizes_max_shard_size(spark, monkeypatch, seed):
    monkeypatch.setattr(sharding, "_FAN_OUT", 8)
    rng = random.Random(seed)
    sizes = [
        int(rng.paretovariate(0.8 + seed / 3) * 9) for _ in range(rng.randint(200, 700))
    ]
    assert max(compute_shard_sizes(spark, sizes, 2 + 2 * seed)) == min_shard_capacity(
        sizes, 2 + 2 * seed
    )


@pytest.mark.parametrize(
    "sizes", [[5] * 6, [1, 9, 1], [0] * 9, [0, 0, 7, 0, 0, 0, 7, 0], [3] * 5]
)
def test_avoids_empty_shards_when_possible(spark, sizes):
    assert max(compute_shard_sizes(spark, sizes, 5)) == min_shard_capacity(sizes, 5)


def test_skewed_group_leaves_other_shards_balanced(spark):
    sizes = compute_shard_sizes(spark, [1] * 1000 + [5000] + [1] * 2000, 7)
    assert sizes == [500, 500, 5000, 500, 500, 500, 500]


def test_assigns_and_writes_shards_with_nulls_duplicates_and_column_collisions(
    spark, any_limits, tmp_path
):
    group_keys = [None, None, "a", "b", *["hot"] * 60, "c"]
    sizes = [None, -3, 4, 4, *[1] * 60, 9]
    sort_keys = [None, 1, 2, 3, *[4] * 61]
    columns = {"rank": group_keys, "size": sizes, "row": sort_keys}
    df = spark.createDataFrame(pa.table(columns)).withColumn("shard", lit("x"))
    sharded_df = with_shards(df, 3, "size", "rank", "row")
    assert sharded_df.columns == ["rank", "size", "row", "shard", "slot"]
    rows = sharded_df.collect()
    assert {r["rank"]: r.shard for r in rows} == {
        None: 0,
        "a": 0,
        "b": 0,
        "c": 1,
        "hot": 2,
    }
    assert sorted(row.slot for row in rows if row.shard == 2) == list(range(60))
    write_shards(sharded_df, str(tmp_path / "shards"), file_rows=25)
    assert spark.read.parquet(str(tmp_path / "shards" / "shard=2")).count() == 60
    assert with_shards(df.limit(0), 3, "size", "rank", "row").collect() == []


def test_query_assigns_duplicate_texts_to_same_shard(spark, medium_data, tmp_path):
    texts = [
        row["text"] for row in read_parquet_rows(medium_data, "documents")
    ] + EDGE_CASE_TEXTS
    data_dir = write_tables(tmp_path, documents=make_documents_table(texts))
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    group_sizes = Counter()
    shard_by_content = {}
    for row in sorted(queries.shard_assignments(spark, data_dir).collect()):
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert shard_by_content.setdefault(content, row.shard) == row.shard
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        group_sizes[content] += row.size
    assert list(slots_by_shard) == list(range(40)) and sum(
        map(len, slots_by_shard.values())
    ) == len(texts)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == min_shard_capacity(
        list(group_sizes.values()), 40
    )
