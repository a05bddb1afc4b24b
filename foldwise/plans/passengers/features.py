"""Features derived from names, cabins, families, fares, ages and shared tickets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from foldwise.operators.frequency import FrequencyEncoder
from foldwise.operators.impute import GroupImputer
from foldwise.operators.tables import union_with_source
from foldwise.operators.validation import Stages
from foldwise.plans.passengers import preparation as steps
from foldwise.plans.passengers.inputs import (
    ID,
    fit_and_transform,
    read_test,
    read_titles,
    read_train,
)
from foldwise.runtime.scratch import materialize
from foldwise.runtime.tasks import run_in_parallel
from foldwise.sources.outputs import JobOutput, Snapshot


def name_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the surname and title from each name and add the title's social rank and label."""
    stages = [steps.SURNAME, *steps.title_stages(read_titles(spark, data_dir))]
    return fit_and_transform(
        spark, data_dir, stages, ["surname", "title", "title_rank", "title_label"]
    )


def cabin_family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive deck, family size and type, fare per person and age * class, without imputation."""
    stages = [
        steps.DECK_OR_U,
        steps.FAMILY_SIZE,
        steps.FAMILY_TYPE,
        steps.FARE_PER_PERSON,
        steps.AGE_CLASS,
    ]
    return fit_and_transform(
        spark, data_dir, stages, [stage.output_col for stage in stages]
    )


def fare_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin fare and age with each set of bin edges used by the models."""
    binners = {
        "fare_cut": steps.FARE_CUT,
        "age_cut": steps.AGE_CUT,
        "fare_step5": steps.FARE_STEP5,
        "fare_step10": steps.FARE_STEP10,
        "age_step6": steps.AGE_STEP6,
        "age_step12": steps.AGE_STEP12,
    }
    stages = [replace(stage, output_col=name) for name, stage in binners.items()]
    return fit_and_transform(spark, data_dir, stages, list(binners))


def single_table_group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surnames and tickets and impute age by group median, on the training set only."""
    train_df = PipelineModel([steps.SURNAME, steps.TITLE]).transform(
        read_train(spark, data_dir)
    )
    estimators = [
        GroupImputer({"age": "median"}, steps.BY_TITLE),
        FrequencyEncoder({"surname": "surname_count", "ticket": "ticket_count"}),
    ]
    model = PipelineModel(
        run_in_parallel(spark, lambda stage: stage.fit(train_df), estimators)
    )
    return model.transform(train_df).select(ID, "surname_count", "ticket_count", "age")


def surname_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per surname across the training set and the table being scored."""
    stages = [steps.SURNAME, steps.frequency_encoder("surname")]
    return fit_and_transform(spark, data_dir, stages, ["surname", "surname_count"])


def ticket_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per ticket across the training set and the table being scored."""
    stages = [steps.frequency_encoder("ticket")]
    return fit_and_transform(spark, data_dir, stages, ["ticket", "ticket_count"])


def features_fill_then_bin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full feature table, imputing from training group statistics before binning."""
    encoder = steps.frequency_encoder("ticket")
    stages = steps.fill_then_bin_stages(read_titles(spark, data_dir))
    name_cols = ["surname", "title", "title_rank", "title_label"]
    travel_group_cols = ["deck", "family_size", "family_type", "ticket_count"]
    imputed_cols = [
        "fare",
        "embarked",
        "age",
        "fare_bin",
        "age_bin",
        "fare_per_person",
        "age_class",
    ]
    prepared_df = _prepare_with_snapshots(
        stages, encoder, data_dir, JobOutput(spark, output_dir)
    )
    return prepared_df.select(
        "source", ID, *name_cols, *travel_group_cols, *imputed_cols
    )


def features_bin_then_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full feature table, binning age before imputing by class, sex and title rank."""
    encoder = steps.frequency_encoder("surname", "ticket")
    stages = steps.bin_then_fill_stages(read_titles(spark, data_dir))
    name_cols = ["surname", "title", "title_rank"]
    travel_group_cols = ["deck", "family_size", "surname_count", "ticket_count"]
    imputed_cols = [
        "age_bin",
        "fare",
        "age",
        "embarked",
        "fare_bin",
        "fare_per_person",
        "age_class",
    ]
    prepared_df = _prepare_with_snapshots(
        stages, encoder, data_dir, JobOutput(spark, output_dir)
    )
    return prepared_df.select(
        "source", ID, *name_cols, *travel_group_cols, *imputed_cols
    )


def _prepare_with_snapshots(
    stages: Stages, encoder: FrequencyEncoder, data_dir: str, output: JobOutput
) -> DataFrame:
    """Fit once on the training set and snapshot each transformed table as ``prepared_<source>``.

    Each table is materialized so the joins run only once for both the snapshot and the result.
    The ``encoder`` counts come last in the output, but are joined first to keep shuffled rows narrow.
    """
    spark = output.spark
    tables = {"train": read_train(spark, data_dir), "test": read_test(spark, data_dir)}
    join_key_stages = [steps.SURNAME] if "surname" in encoder.output_cols else []
    frequency_model = Pipeline(stages=[*join_key_stages, encoder]).fit(tables["train"])
    model = Pipeline(stages=list(stages)).fit(tables["train"])
    count_cols = encoder.output_cols.values()

    def prepare_table(source: str) -> DataFrame:
        snapshot = Snapshot(output.folder, f"prepared_{source}")
        prepared_df = model.transform(frequency_model.transform(tables[source]))
        reordered_df = prepared_df.select(
            *prepared_df.drop(*count_cols).columns, *count_cols
        )
        return snapshot.transform(materialize(reordered_df).frame)

    return union_with_source(
        dict(zip(tables, run_in_parallel(spark, prepare_table, tables)))
    )
