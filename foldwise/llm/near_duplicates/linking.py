"""Cluster LSH candidates into verified components without comparing all pairs in a bucket.

Documents in the same component need no comparison. Each document is therefore first compared only
with its bucket leaders, which resolves a cluster of near-duplicates in linear time. If a bucket
still spans several components, pivots sampled from outside the largest one are compared with all
members of other components and then removed from the bucket. Each pass samples more pivots until
every bucket is resolved. Nothing is capped, so the components match an all-pairs comparison.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
)

from foldwise.functions.numeric import hash_bucket
from foldwise.llm.near_duplicates.components import (
    connected_components,
    relabel_with_components,
)
from foldwise.llm.near_duplicates.signatures import PARITY_WORDS
from foldwise.operators.lookup import lookup_join
from foldwise.runtime.scratch import MaterializedTable, materialize

log = logging.getLogger(__name__)

# Pivots per bucket in the first pass, and the growth factor for each later pass.
_PIVOT_COUNT = 16

# Target number of bucket members compared with the bucket's pivots in one task.
_MEMBERS_PER_SLICE = 256

_SAMPLING_RANGE = 1 << 30


def cluster_candidates(
    candidates: MaterializedTable, least_percent: int
) -> MaterializedTable:
    """Return ``id`` and ``component`` for each LSH candidate that has a verified match.

    ``candidates`` has ``id``, ``buckets``, ``leaders``, ``size``, ``parity`` and ``shingles``.
    """
    candidates_df = candidates.frame
    leader_pairs = candidates_df.select(
        col("id").alias("a"), explode("leaders").alias("b")
    )
    edges = materialize(
        _verify_pairs(leader_pairs.filter("a != b"), candidates, least_percent)
    )
    components = connected_components(edges)

    members = candidates_df.select(
        "id", "size", "parity", explode("buckets").alias("bucket")
    )
    for iteration in itertools.count(1):
        labeled = relabel_with_components(
            members.withColumn("component", col("id")), "component", components
        )
        unresolved = materialize(_find_unresolved_buckets(labeled))
        if not unresolved.rows:
            break
        flagged = materialize(
            _with_pivots(labeled, unresolved, _PIVOT_COUNT**iteration)
        )
        pairs = materialize(_generate_pivot_pairs(flagged.frame, least_percent))
        edges = (
            materialize(_verify_pairs(pairs.frame, candidates, least_percent))
            if pairs.rows
            else pairs
        )
        log.info(
            "%d open buckets gave %d pairs, %d links",
            unresolved.rows,
            pairs.rows,
            edges.rows,
        )
        if edges.rows:
            existing_edges = components.frame.filter("id != component").toDF("a", "b")
            components = connected_components(
                materialize(existing_edges.union(edges.frame))
            )
        if (
            unresolved.frame.agg(F.max("outsiders")).first()[0]
            <= _PIVOT_COUNT**iteration
        ):
            break
        members = flagged.frame.filter(~col("is_pivot")).select(*members.columns)
    return components


def _verify_pairs(
    pairs: DataFrame, candidates: MaterializedTable, least_percent: int
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold.

    The shingle set of ``b`` is not shuffled once per pair.
    """
    for side in ("a", "b"):
        sets = candidates.frame.select(
            col("id").alias(side), col("shingles").alias(f"of_{side}")
        )
        pairs = lookup_join(pairs, candidates.view(sets), [side])
    overlap = size(array_intersect("of_a", "of_b")).cast("long")
    total_size = (size("of_a") + size("of_b")).cast("long")
    return pairs.filter(
        (100 + least_percent) * overlap >= least_percent * total_size
    ).select("a", "b")


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "component")).component.alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        ceil(F.sum("count") / _MEMBERS_PER_SLICE).cast("int").alias("slices"),
    )
    return buckets.filter("outsiders > 0")


def _with_pivots(
    members: DataFrame, unresolved: MaterializedTable, num_pivots: int
) -> DataFrame:
    """Return the members of unresolved buckets with an ``is_pivot`` flag.

    About ``num_pivots`` pivots are sampled per bucket from outside its largest component.
    """
    sample_value = hash_bucket(_SAMPLING_RANGE, "id", lit(num_pivots)) / _SAMPLING_RANGE
    is_pivot = (col("component") != col("largest")) & (
        sample_value * col("outsiders") < num_pivots
    )
    joined = lookup_join(members, unresolved, ["bucket"], "id").filter(
        "outsiders IS NOT NULL"
    )
    return joined.select(*members.columns, "slices", is_pivot.alias("is_pivot"))


def _generate_pivot_pairs(members: DataFrame, least_percent: int) -> DataFrame:
    all_salts = explode(sequence(lit(0), col("slices") - 1))
    pivots = members.filter("is_pivot").select(
        "bucket", struct("*").alias("pivot"), all_salts
    )
    salted_members = members.select(
        "bucket", struct("*"), hash_bucket(col("slices"), "id")
    )
    joined = pivots.toDF("bucket", "pivot", "slice").join(
        salted_members.toDF("bucket", "other", "slice"), ["bucket", "slice"]
    )
    pivot, other = col("pivot"), col("other")
    needs_comparison = (pivot.component != other.component) & (
        ~other.is_pivot | (pivot.id < other.id)
    )
    candidate_pairs = joined.filter(
        needs_comparison & _may_be_similar(pivot, other, least_percent)
    )
    return candidate_pairs.select(other.id.alias("a"), pivot.id.alias("b")).distinct()


def _may_be_similar(left: Column, right: Column, least_percent: int) -> Column:
    """Return false only if set sizes or parity bitmaps prove the pair is below the threshold."""
    hamming_distances = [
        bit_count(left.parity[i].bitwiseXOR(right.parity[i]))
        for i in range(PARITY_WORDS)
    ]
    min_difference = greatest(sum(hamming_distances), F.abs(left.size - right.size))
    return (100 + least_percent) * min_difference <= (100 - least_percent) * (
        left.size + right.size
    )
