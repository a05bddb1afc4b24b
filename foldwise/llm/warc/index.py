"""Build a global capture index, ordered by URL key and timestamp, with an external merge sort.

Each task sorts its captures into a run, and Spark range-partitions all runs on the same boundaries.
One task merges the run segments of each key range with a loser tree. Boundaries use the full sort
key, so a URL with many captures can span several ranges; its history is reconciled afterwards.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lag,
    length,
    lit,
    lower,
    lpad,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    substring_index,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from foldwise.llm.expressions import bind, null_to_empty
from foldwise.llm.warc.archives import CAPTURE_SCHEMA
from foldwise.llm.warc.loser_tree import merge_runs
from foldwise.runtime.scratch import with_scratch_cleanup, materialize
from foldwise.runtime.tasks import ship_package, task_count

# Skips the scheme and user info, then captures the host, port, path and query.
_URL_PARTS = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?"
    r"([^/?#]*?)(:[0-9]+)?(/[^?#]*)?(?:\?([^#]*))?(?:#|\z)"
)


def url_key(url: Column | str) -> Column:
    """Convert a URL to a SURT-style key: ``http://www.A.org/b?y&x#z`` becomes ``org,a)/b?x&y``.

    Case, scheme, user info, a leading ``www``, ports 80 and 443, and the fragment are ignored.
    """

    def to_surt(lower_url: Column) -> Column:
        host, port, path, query = (
            regexp_extract(lower_url, _URL_PARTS, i) for i in range(1, 5)
        )
        host_labels = split(regexp_replace(host, r"^www[0-9]*\.", ""), r"\.")
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        base_key = concat(
            array_join(reverse(host_labels), ","),
            regexp_replace(port, "^:(80|443)$", ""),
            lit(")/"),
            substring(path, 2, length(path)),
        )
        return concat_ws("?", base_key, when(query != "", sorted_query))

    return bind(lower(null_to_empty(url)), to_surt)


@with_scratch_cleanup
def build_capture_index(captures: DataFrame, range_rows: int = 25_000) -> DataFrame:
    """Index the captures, adding ``url_key``, ``position``, ``capture_no`` and ``changed``.

    ``position`` is the 0-based row number ordered by URL key and timestamp, with ties broken by
    capture id, file and offset, and nulls first. ``capture_no`` is the 1-based row number within a
    URL key. ``changed`` is true for a key's first capture and whenever the payload differs from the
    previous capture. Duplicate rows each get a position, input columns outside ``CAPTURE_SCHEMA``
    are dropped, and empty input produces an empty index. Each task merges up to roughly
    ``range_rows`` captures.
    """
    spark = captures.sparkSession
    ship_package(spark)
    keyed = captures.select(*CAPTURE_SCHEMA.names, url_key("url").alias("url_key"))
    runs = materialize(_build_sorted_runs(keyed))
    num_ranges = max(task_count(spark), math.ceil(runs.rows / range_rows))
    partitioned = runs.frame.repartitionByRange(num_ranges, "sort_key", "counter")

    history_fields = StructType.fromDDL("place long, capture_no long, changed boolean")
    merged = partitioned.mapInArrow(
        _merge_range, StructType([*keyed.schema.toNullable(), *history_fields])
    )
    return _reconcile_ranges(
        materialize(merged.withColumn("range", spark_partition_id())).frame,
        keyed.columns,
    )


def _build_sorted_runs(captures: DataFrame) -> DataFrame:
    """Sort each partition, adding ``sort_key``, a ``run`` id and a globally increasing ``counter``."""
    runs = captures.withColumn("sort_key", _sort_key()).sortWithinPartitions("sort_key")
    id_cols = {"run": spark_partition_id(), "counter": monotonically_increasing_id()}
    return runs.withColumns(id_cols)


def _sort_key() -> Column:
    """Build a binary key whose lexicographic order matches the index order."""

    def to_sortable_hex(value: Column) -> Column:
        min_long = lit(-(1 << 63))
        return lpad(F.hex(coalesce(value, min_long).bitwiseXOR(min_long)), 16, "0")

    fields = [
        col("url_key"),
        to_sortable_hex(unix_micros("captured_at")),
        to_sortable_hex(col("capture_id")),
        substring_index(null_to_empty("file"), "/", -1),
        to_sortable_hex(col("offset")),
    ]
    return concat_ws("\0", *fields).cast("binary")


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    # A shuffle does not guarantee row order, so sort by the counter to restore each run segment.
    table = pa.Table.from_batches(input_batches).sort_by("counter")
    entries = list(zip(table["sort_key"].to_pylist(), itertools.count()))
    _, starts = np.unique(table["run"].to_numpy(), return_index=True)
    segments = [
        entries[start:end] for start, end in itertools.pairwise([*starts, len(entries)])
    ]
    merged = table.take([row_idx for _, row_idx in merge_runs(segments)])
    yield from _with_capture_history(
        merged.drop_columns(["sort_key", "run", "counter"])
    ).to_batches()


def _with_capture_history(merged: pa.Table) -> pa.Table:
    """Add ``place``, ``capture_no`` and ``changed``, computed within this range only."""
    urls = merged["url_key"].to_numpy()
    digests = merged["payload_digest"].to_numpy()
    row_idx = np.arange(len(merged))
    is_first = np.append(True, urls[1:] != urls[:-1])
    history = {
        "place": row_idx,
        "capture_no": row_idx - np.maximum.accumulate(row_idx * is_first) + 1,
        "changed": is_first | np.append(True, digests[1:] != digests[:-1]),
    }
    return pa.table(dict(zip(merged.column_names, merged.columns)) | history)


def _reconcile_ranges(merged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert range-local positions and histories to global ones, using a summary row per range."""
    summaries = merged.groupBy("range").agg(
        count("*").alias("captures"),
        max_by(struct("url_key", "capture_no", "payload_digest"), "place").alias(
            "last"
        ),
    )
    range_window = Window.orderBy("range")
    running_count = F.sum("last.capture_no").over(
        range_window.partitionBy("last.url_key")
    )
    range_ends = summaries.withColumn(
        "last", col("last").withField("capture_no", running_count)
    )
    range_offsets = range_ends.select(
        "range",
        (F.sum("captures").over(range_window) - col("captures")).alias("shift"),
        lag("last").over(range_window).alias("previous"),
    )
    previous = col("previous")
    capture_no = col("capture_no")
    is_same_url = previous.url_key.eqNullSafe(col("url_key"))
    is_unchanged = (
        is_same_url
        & (capture_no == 1)
        & expr("previous.payload_digest <=> payload_digest")
    )
    return merged.join(materialize(range_offsets).for_join, "range").select(
        *columns,
        (col("shift") + col("place")).alias("position"),
        when(is_same_url, capture_no + previous.capture_no)
        .otherwise(capture_no)
        .alias("capture_no"),
        (col("changed") & ~is_unchanged).alias("changed"),
    )
