"""Cluster near-duplicates using MinHash, LSH banding, exact verification and union-find."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    mode,
    when,
)

from foldwise.llm.batches import to_list_array, map_arrow_slices
from foldwise.llm.near_duplicates.components import relabel_with_components
from foldwise.llm.near_duplicates.linking import cluster_candidates
from foldwise.llm.near_duplicates.signatures import LshBanding, ShingleSets
from foldwise.operators.lookup import lookup_join
from foldwise.runtime.arrow import from_matrix
from foldwise.runtime.scratch import MaterializedTable, materialize, temporary_tables


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``least_percent``.

    Every match is verified on the full shingle sets. The default banding has a false negative rate
    of about one in two million at exactly 80% similarity, and far less for more similar pairs. A
    lower threshold needs fewer rows per band. Ids must be integers.

    Documents with no words, a null text or a null id never match. Rows with the same id are treated
    as the same document. Columns other than the id and the text are ignored.
    """

    shingle_words: int = 5
    least_percent: int = 80
    banding: LshBanding = LshBanding()
    id_col: str = "doc_id"
    text_col: str = "text"

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for every row.

        ``component_id`` is the smallest id in the component, and that document is marked as kept.
        A row with a null id has a null component and is kept.
        """
        texts = documents.select(col(self.id_col).cast("long"), self.text_col).toDF(
            "id", "text"
        )
        with temporary_tables() as scope:
            sketches = materialize(self._sketches(texts))
            canonicalized = _with_canonical_id(sketches.frame)
            representatives = canonicalized.filter(
                "id = first_copy AND fingerprint IS NOT NULL"
            )
            candidates = materialize(
                self._with_sets(
                    materialize(_find_lsh_candidates(representatives)), texts
                )
            )
            components = cluster_candidates(candidates, self.least_percent)
            initial_labels = canonicalized.selectExpr(
                "id", "size AS n_shingles", "first_copy AS component_id"
            )
            clustered = relabel_with_components(
                initial_labels, "component_id", components
            )
            flagged = clustered.withColumn("kept", expr("id <=> component_id"))
            return scope.keep(
                materialize(flagged.withColumnRenamed("id", self.id_col))
            ).frame

    def drop(self, documents: DataFrame) -> DataFrame:
        """Keep one document per cluster and deduplicate repeated rows, preserving all columns."""
        id_stats = self.groups(documents).groupBy(self.id_col)
        id_stats = id_stats.agg(F.max("kept").alias("kept"), count("*").alias("n_rows"))
        duplicate_ids = materialize(id_stats.filter("NOT kept OR n_rows > 1"))
        deduplicated = documents.join(duplicate_ids.for_join, self.id_col, "left_anti")
        repeated_ids = duplicate_ids.view(duplicate_ids.frame.filter("kept"))
        if not repeated_ids.frame.isEmpty():
            repeated_rows = documents.join(
                repeated_ids.for_join, self.id_col, "left_semi"
            )
            deduplicated = deduplicated.union(
                repeated_rows.dropDuplicates([self.id_col, self.text_col])
            )
        return deduplicated.to(documents.schema)

    def _sketches(self, texts: DataFrame) -> DataFrame:
        def compute_sketches(batch: pa.Array) -> pa.Array:
            sets = ShingleSets.of(batch, self.shingle_words)
            fingerprints = pa.array(sets.fingerprints(), pa.binary())
            fields = [
                pa.array(sets.sizes),
                fingerprints,
                from_matrix(self.banding.buckets(sets)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["size", "fingerprint", "buckets"]
            )

        return_type = "size long, fingerprint binary, buckets array<long>"
        sketch_col = map_arrow_slices(
            texts.sparkSession, compute_sketches, return_type, col("text")
        )
        sketches = texts.select("id", sketch_col.alias("sketch")).select(
            "id", "sketch.*"
        )
        return sketches.withColumn(
            "fingerprint", when(isnotnull("id"), col("fingerprint"))
        )

    def _with_sets(self, candidates: MaterializedTable, texts: DataFrame) -> DataFrame:
        """Add full shingle sets for the candidates only, as they are far larger than sketches."""

        def compute_shingle_sets(batch: pa.Array) -> pa.Array:
            sets = ShingleSets.of(batch, self.shingle_words)
            shingles = to_list_array(sets.values.view(np.int64), sets.sizes)
            fields = [pa.array(sets.sizes), from_matrix(sets.parities()), shingles]
            return pa.StructArray.from_arrays(fields, ["size", "parity", "shingles"])

        return_type = "size long, parity array<long>, shingles array<long>"
        set_col = map_arrow_slices(
            texts.sparkSession, compute_shingle_sets, return_type, col("text")
        )
        ids = materialize(candidates.frame.select("id"))
        candidate_texts = (
            texts.join(ids.for_join, "id", "left_semi")
            .distinct()
            .join(candidates.frame, "id")
        )
        return candidate_texts.withColumn("set", set_col).select(
            *candidates.frame.columns, "set.*"
        )


def _with_canonical_id(sketches: DataFrame) -> DataFrame:
    """Add ``first_copy``, the smallest id with an identical shingle set.

    Only that document needs to be included in the near-duplicate search.
    """
    by_fingerprint = sketches.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    duplicates = by_fingerprint.agg(
        F.min("id").alias("first_copy"), count("*").alias("n")
    ).filter("n > 1")
    joined = lookup_join(
        sketches, materialize(duplicates.drop("n")), ["fingerprint"], "id"
    )
    return joined.withColumn("first_copy", coalesce("first_copy", "id"))


def _find_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Return documents that share ``buckets``, with their smallest and most frequent ``leaders``.

    A bucket's leader is its smallest document id.
    """
    entries = sketches.select("id", explode("buckets").alias("bucket"))
    id_ranges = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets = materialize(id_ranges.filter("leader < last").drop("last"))
    members = lookup_join(entries, shared_buckets, ["bucket"], "id").filter(
        "leader IS NOT NULL"
    )
    leaders = array_distinct(array(F.min("leader"), mode("leader", deterministic=True)))
    return members.groupBy("id").agg(
        collect_set("bucket").alias("buckets"), leaders.alias("leaders")
    )
