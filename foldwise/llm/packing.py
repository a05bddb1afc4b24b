"""Pack documents into training sequences of several allowed lengths, without truncation.

Only lengths are shuffled. They are hash-partitioned into groups of bounded size, regardless of
source or content, and each group is packed independently. Each group is a random sample of the
corpus, so its packing efficiency is close to that of the full corpus.
"""

from __future__ import annotations

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from foldwise.functions.numeric import hash_bucket, integer_divide
from foldwise.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    extract_matches,
    split_words,
)
from foldwise.runtime.groups import distribute_groups
from foldwise.runtime.scratch import materialize, temporary_tables

# Cost in tokens for each sequence length: fixed overhead, token count and quadratic attention.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096)
}

PLACEMENT_COLUMNS = (
    "copy",
    "piece",
    "start",
    "n_tokens",
    "sequence_id",
    "capacity",
    "offset",
)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Run best-fit bin packing and return each item's bin and offset, and each bin's capacity.

    Works best with ``lengths`` in descending order. Each item goes into the open bin, of any
    capacity, where it leaves the least free space. If it fits in none, a new bin is opened using
    the capacity with the lowest cost per remaining token it could hold. Finally, each bin is
    resized to the cheapest capacity that fits its contents.
    """
    bins, offsets, bin_loads = [], [], []
    free_spaces: list[int] = []
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect.bisect_left(free_spaces, length)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        else:
            options = [
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
            ]
            _, free_space = min(option for option in options if option[1] >= length)
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bins.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if not bins_by_free_space[free_space - length]:
            bisect.insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)

    sizes_by_cost = sorted(costs, key=lambda size: (costs[size], size))
    return (
        bins,
        offsets,
        [next(size for size in sizes_by_cost if size >= load) for load in bin_loads],
    )


def pack_items(
    items: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    group_pieces: int = 32_768,
) -> DataFrame:
    """Pack rows of ``key`` and ``length``, returning ``key`` and ``PLACEMENT_COLUMNS`` per chunk.

    Only items that exceed the maximum sequence length are split, into chunks of that length plus a
    remainder. Each chunk begins at token ``start`` of its item and is placed at ``offset`` in a
    sequence of size ``capacity``. Duplicate rows are all packed, with a 0-based ``copy`` index. An
    item with a null or non-positive length yields one empty chunk assigned to no sequence. Ties are
    broken by key, so the result does not depend on the input partitioning.
    """
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one positive sequence length")

    def pack_group(group: pa.Table) -> pa.Table:
        sort_keys = [("n_tokens", "descending"), ("draw", "ascending")]
        group = group.sort_by(sort_keys)
        bins, offsets, capacities = map(
            np.array, pack_best_fit(group["n_tokens"].to_pylist(), costs)
        )
        columns = {name: group[name] for name in chunk_cols} | {
            "sequence_id": bins * num_groups + group["group"].to_numpy(),
            "capacity": capacities[bins].astype(np.int32),
            "offset": offsets.astype(np.int32),
        }
        return pa.table(columns)

    with temporary_tables() as scope:
        chunks = materialize(_split_items(items, max(costs)))
        chunk_cols = chunks.frame.columns
        num_groups = max(1, math.ceil(chunks.rows / group_pieces))
        bucketed = chunks.frame.filter("n_tokens > 0").withColumns(
            {
                "draw": xxhash64(*chunk_cols),
                "group": hash_bucket(num_groups, *chunk_cols),
            }
        )
        placement_schema = StructType.fromDDL(
            "sequence_id long, capacity int, offset int"
        )
        schema = StructType([*chunks.frame.schema, *placement_schema])
        packed = distribute_groups(bucketed, ["group"], num_groups).applyInArrow(
            pack_group, schema
        )
        empty_chunks = chunks.frame.filter("n_tokens = 0")
        return scope.keep(
            materialize(packed.unionByName(empty_chunks, allowMissingColumns=True))
        ).frame


def pack_documents(
    documents: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_texts: bool = False,
) -> DataFrame:
    """Pack documents, returning the id and ``PLACEMENT_COLUMNS`` per chunk. See ``pack_items``.

    Each word counts as one token. A null text has no tokens, a null id is packed like any other,
    and all other columns are dropped. ``with_texts`` adds each chunk's text; concatenating the
    chunks in order reproduces the original text.
    """
    key = struct(col(id_col).alias("id"), xxhash64(text_col).alias("digest")).alias(
        "key"
    )
    packed = pack_items(
        documents.select(key, F.size(split_words(text_col)).alias("length")), costs
    )
    columns = [col("key.id").alias(id_col), *PLACEMENT_COLUMNS]
    if not with_texts:
        return packed.select(*columns)
    # Deduplicate and join on the same key so the texts are shuffled only once.
    join_key = key.cast(packed.schema["key"].dataType).alias("key")
    texts = documents.select(join_key, col(text_col).alias("text")).dropDuplicates(
        ["key"]
    )
    text_chunks = texts.select(
        "key", _chunk_text(col("text"), max(costs)).alias("parts")
    )
    return packed.join(text_chunks, "key").select(
        *columns, get("parts", "piece").alias(text_col)
    )


def assemble_sequences(
    chunks: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per packed sequence, with its ``n_tokens`` and its ``pieces`` in order.

    A sequence never has more chunks than tokens, so its capacity bounds the row size.
    """
    chunk = struct("offset", "n_tokens", id_col, text_col)
    by_sequence = chunks.filter("sequence_id IS NOT NULL").groupBy(
        "sequence_id", "capacity"
    )
    return by_sequence.agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list(chunk)).alias("pieces"),
    )


def _split_items(items: DataFrame, max_length: int) -> DataFrame:
    length = greatest(col("length").cast("long"), lit(0)).alias("length")
    last_chunk = integer_divide(greatest(col("length") - 1, lit(0)), max_length).cast(
        "int"
    )
    start = col("piece").cast("long") * max_length
    n_tokens = least(col("length") - start, lit(max_length)).cast("int")
    return (
        items.select("key", length)
        .groupBy("key", "length")
        .count()
        .withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
        .withColumn("piece", explode(sequence(lit(0), last_chunk)))
        .select(
            "key", "copy", "piece", start.alias("start"), n_tokens.alias("n_tokens")
        )
    )


def _chunk_text(text: Column, max_words: int) -> Column:
    """Split text into chunks of up to ``max_words`` words, preserving whitespace.

    A text with no words yields a single chunk.
    """
    chunks = extract_matches(
        text,
        rf"\G{WHITESPACE_PATTERN}*+(?:{WORD_PATTERN}+{WHITESPACE_PATTERN}*+){{1,{max_words}}}+",
    )
    is_long = (octet_length(text) > 2 * max_words) & text.rlike(WORD_PATTERN)
    return when(is_long, chunks).otherwise(array(text))
