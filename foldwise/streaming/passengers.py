"""Streaming jobs over the feed of new passengers and corrections.

Results are independent of arrival order, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from foldwise.functions.dates import utc_date
from foldwise.operators.frequency import FrequencyEncoder
from foldwise.operators.lookup import filter_new_keys
from foldwise.operators.persistence import load_or_fit
from foldwise.operators.tables import latest_per_key
from foldwise.plans.passengers import recipes
from foldwise.plans.passengers.inputs import ID, read_titles, read_train
from foldwise.plans.passengers.preparation import group_imputation_stages
from foldwise.runtime.scratch import materialize
from foldwise.sources.batches import AppendTable, KeyedTable
from foldwise.sources.outputs import JobOutput
from foldwise.sources.schemas import MESSAGE_ORDER, PASSENGER_FIELDS
from foldwise.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    run_available_now,
    make_idempotent_handler,
    read_distinct_messages,
    read_stream,
)

_MESSAGE_SCHEMA = f"{ID} long, changed_at timestamp, message_id long"


def stream_passenger_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming messages, keeping the prediction for each passenger's latest message."""
    output = JobOutput(spark, output_dir)
    feed_df = read_stream(spark, data_dir, "passenger_feed")
    model = load_or_fit(
        spark,
        output.path("model"),
        lambda: recipes.naive_bayes().fit(read_train(spark, data_dir)),
    )
    schema = f"{_MESSAGE_SCHEMA}, predicted int, probability double"
    predictions = KeyedTable(
        spark, output.path("predictions"), schema, [ID], MESSAGE_ORDER
    )
    quarantine = KeyedTable(
        spark, output.path("quarantine"), feed_df.schema.toDDL(), ["message_id"]
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.upsert(batch_id, batch_df.filter(col(ID).isNull()).distinct())
        latest_df = latest_per_key(
            batch_df.filter(col(ID).isNotNull()), [ID], MESSAGE_ORDER
        )
        predictions.upsert(batch_id, model.transform(latest_df))

    run_available_now(
        feed_df.writeStream.foreachBatch(
            make_idempotent_handler(predictions, score_batch)
        ),
        output,
    )
    return predictions.read().drop("changed_at")


def stream_passenger_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute features once per distinct message, using statistics fitted on the training set."""
    output = JobOutput(spark, output_dir)

    def fit_pipeline() -> PipelineModel:
        imputation_stages = group_imputation_stages(read_titles(spark, data_dir))
        ticket_encoder = FrequencyEncoder({"ticket": "train_ticket_count"})
        return Pipeline(stages=[*imputation_stages, ticket_encoder]).fit(
            read_train(spark, data_dir)
        )

    model = load_or_fit(spark, output.path("model"), fit_pipeline)
    features = AppendTable(
        spark,
        output.path("features"),
        f"message_id long, {ID} long, title string, title_label string, age double, fare double,"
        " embarked string, train_ticket_count long",
    )

    def append_features(batch_df: DataFrame, batch_id: int) -> None:
        features.append(batch_id, model.transform(materialize(batch_df).frame))

    writer = read_distinct_messages(spark, data_dir, ID, *PASSENGER_FIELDS).writeStream
    run_available_now(
        writer.foreachBatch(make_idempotent_handler(features, append_features)),
        output,
        ROCKSDB_STATE_SETTINGS,
    )
    return features.read()


def stream_ticket_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ticket counts as passengers are added or change tickets.

    Only tickets affected by a batch are updated: each passenger in the batch decrements the count
    of their previous ticket and increments the count of their current one.
    """
    output = JobOutput(spark, output_dir)
    train_df = read_train(spark, data_dir)
    frequency_model = load_or_fit(
        spark,
        output.path("model"),
        lambda: FrequencyEncoder({"ticket": "train_count"}).fit(train_df),
    )
    ticket_holders = KeyedTable(
        spark,
        output.path("holders"),
        f"{_MESSAGE_SCHEMA}, ticket string",
        [ID],
        MESSAGE_ORDER,
    )
    schema = "ticket string, feed_count long, train_count long, ticket_count long"
    ticket_counts = KeyedTable(spark, output.path("ticket_counts"), schema, ["ticket"])

    def update_ticket_counts(batch_df: DataFrame, batch_id: int) -> None:
        latest_messages = materialize(latest_per_key(batch_df, [ID], MESSAGE_ORDER))
        ticket_holders.upsert(
            batch_id, filter_new_keys(latest_messages, train_df, [ID]).frame
        )
        decrements_df, increments_df = (
            ticket_holders.read(before_batch_id, among=latest_messages).select(
                "ticket", lit(delta).alias("change")
            )
            for before_batch_id, delta in ((batch_id, -1), (batch_id + 1, 1))
        )
        deltas_by_ticket = decrements_df.union(increments_df).dropna().groupBy("ticket")
        feed_counts_df = ticket_counts.plus(
            batch_id, deltas_by_ticket.agg(F.sum("change").alias("feed_count"))
        )
        total = col("feed_count") + col("train_count")
        ticket_counts.upsert(
            batch_id,
            frequency_model.transform(feed_counts_df).withColumn("ticket_count", total),
        )

    feed_df = read_stream(spark, data_dir, "passenger_feed").filter(col(ID).isNotNull())
    writer = feed_df.select(ID, *MESSAGE_ORDER, "ticket").writeStream
    run_available_now(
        writer.foreachBatch(
            make_idempotent_handler(ticket_counts, update_ticket_counts)
        ),
        output,
    )
    return ticket_counts.read().filter("feed_count > 0")


def stream_daily_missing_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values per UTC change date, updating past dates when late messages arrive."""
    output = JobOutput(spark, output_dir)
    monitored_cols = ("age", "fare", "cabin", "embarked")
    aggregations = {"messages": count("*")} | {
        f"missing_{name}": count_if(col(name).isNull()) for name in monitored_cols
    }
    schema = ", ".join(["change_date date", *(f"{name} long" for name in aggregations)])
    daily_counts = KeyedTable(
        spark, output.path("daily_missing_counts"), schema, ["change_date"]
    )

    def update_daily_counts(batch_df: DataFrame, batch_id: int) -> None:
        messages_by_date = batch_df.groupBy(utc_date("changed_at").alias("change_date"))
        batch_counts_df = messages_by_date.agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
        daily_counts.upsert(batch_id, daily_counts.plus(batch_id, batch_counts_df))

    writer = read_distinct_messages(
        spark, data_dir, "changed_at", *monitored_cols
    ).writeStream
    run_available_now(
        writer.foreachBatch(make_idempotent_handler(daily_counts, update_daily_counts)),
        output,
        ROCKSDB_STATE_SETTINGS,
    )
    return daily_counts.read()
