"""Incremental batch updates to the persisted passenger tables."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from foldwise.functions.numeric import integer_divide
from foldwise.operators.lookup import filter_new_keys
from foldwise.operators.tables import latest_per_key, union_all
from foldwise.plans.passengers.inputs import ID, read_test, read_train
from foldwise.plans.passengers.preparation import SURNAME
from foldwise.runtime.scratch import materialize, temporary_tables
from foldwise.sources.batches import AppendTable, KeyedTable
from foldwise.sources.outputs import JobOutput
from foldwise.sources.schemas import MESSAGE_ORDER, PASSENGER_FIELDS
from foldwise.sources.tables import read_table

FEED_BATCHES = 3


def passenger_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new passengers and corrections from the feed into the stored test passenger table.

    The feed is processed in batches by arrival time. Message IDs are recorded after each batch is
    merged, and a rerun processes all unrecorded messages regardless of their arrival timestamps.
    A batch interrupted before its IDs are recorded is merged again, which is idempotent.
    """
    feed_df = read_table(spark, data_dir, "passenger_feed")
    output = JobOutput(spark, output_dir)
    schema = feed_df.schema.toDDL()
    passengers = KeyedTable(
        spark, output.path("passengers"), schema, [ID], MESSAGE_ORDER
    )
    quarantine = KeyedTable(spark, output.path("quarantine"), schema, ["message_id"])
    merged_messages = AppendTable(
        spark, output.path("merged_messages"), "message_id long"
    )

    passengers.upsert(0, union_all([feed_df.limit(0), read_test(spark, data_dir)]))
    if merged_messages.batches():
        feed_df = materialize(
            feed_df.join(merged_messages.read(), "message_id", "left_anti")
        ).frame
    for batch_df in _split_by_arrival_time(feed_df, FEED_BATCHES):
        quarantine.upsert(
            quarantine.next_batch(), batch_df.filter(col(ID).isNull()).distinct()
        )
        latest_df = latest_per_key(
            batch_df.filter(col(ID).isNotNull()), [ID], MESSAGE_ORDER
        )
        passengers.upsert(passengers.next_batch(), latest_df)
        merged_messages.append(merged_messages.next_batch(), batch_df)
    return passengers.read().select(ID, "message_id", *PASSENGER_FIELDS)


def surname_counts_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored surname counts from the test table, then from the feed."""
    counts = SurnameCounts.starting_from(
        read_train(spark, data_dir), JobOutput(spark, output_dir)
    )
    counts.merge(read_test(spark, data_dir))
    counts.merge(read_table(spark, data_dir, "passenger_feed"))
    return counts.table.read()


@dataclass(frozen=True)
class SurnameCounts:
    """Persisted surname counts, with a log of counted passengers to prevent double counting.

    Each batch first logs its passengers and then updates the counts, using the same batch ID.
    """

    table: KeyedTable
    counted: AppendTable
    training_ids: DataFrame

    @classmethod
    def starting_from(cls, train_df: DataFrame, output: JobOutput) -> SurnameCounts:
        """Open the tables, seed training counts on first use and complete any interrupted batch."""
        schema = (
            "surname string, train_count long, added_count long, surname_count long"
        )
        table = KeyedTable(
            output.spark, output.path("surname_counts"), schema, ["surname"]
        )
        counted = AppendTable(
            output.spark, output.path("counted"), f"surname string, {ID} long"
        )
        table.upsert(
            0,
            _count_surnames(
                _extract_surnames(train_df), "train_count", zero="added_count"
            ),
        )
        counts = cls(table, counted, train_df.select(ID))
        if counted.has(table.next_batch()):
            counts._add_up(table.next_batch())
        return counts

    @temporary_tables()
    def merge(self, passengers_df: DataFrame) -> None:
        """Count each new (surname, passenger ID) pair once, excluding training passengers."""
        batch_id = self.table.next_batch()
        candidates = filter_new_keys(
            materialize(_extract_surnames(passengers_df).distinct()),
            self.training_ids,
            [ID],
        )
        self.counted.append(
            batch_id,
            filter_new_keys(candidates, self.counted.read(), ["surname", ID]).frame,
        )
        self._add_up(batch_id)

    def _add_up(self, batch_id: int) -> None:
        increments_df = _count_surnames(
            self.counted.read_batch(batch_id), "added_count", zero="train_count"
        )
        self.table.upsert(batch_id, self.table.plus(batch_id, increments_df))


def _split_by_arrival_time(feed_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into equal arrival-time intervals. Each filter is pushed down to the scan."""
    arrival_micros = unix_micros("received_at")
    interval_micros = (
        integer_divide(F.max(arrival_micros) - F.min(arrival_micros), num_batches) + 1
    )
    min_arrival, step = feed_df.agg(F.min(arrival_micros), interval_micros).first()
    if min_arrival is None:
        return []
    bounds = [
        timestamp_micros(lit(min_arrival + step * i)) for i in range(num_batches + 1)
    ]
    return [
        feed_df.filter((col("received_at") >= start) & (col("received_at") < end))
        for start, end in pairwise(bounds)
    ]


def _extract_surnames(passengers_df: DataFrame) -> DataFrame:
    return SURNAME.transform(passengers_df).select("surname", ID).dropna()


def _count_surnames(surnames_df: DataFrame, count_col: str, zero: str) -> DataFrame:
    row_count = count("*")
    return surnames_df.groupBy("surname").agg(
        row_count.alias(count_col),
        lit(0).cast("long").alias(zero),
        row_count.alias("surname_count"),
    )
