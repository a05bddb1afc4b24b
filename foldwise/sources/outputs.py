"""Writers for a job's predictions, snapshots and reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldwise.operators.stage import Stage
from foldwise.runtime import files
from foldwise.runtime.scratch import scratch_path
from foldwise.sources.csv_files import write_csv, write_small_csv

# Prefix format for output names that include the run's timestamp.
TIME_PREFIX_FORMAT = "%Y-%m-%d_%H%M-"

MAX_REPORT_ROWS = 100_000

log = logging.getLogger("foldwise")


class JobOutput:
    """The output directory of one job. A rerun overwrites only that job's outputs.

    If no directory is given, outputs go to scratch space and last until the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        started: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder or scratch_path(spark, "output")
        self.started = started or datetime.now()

    def path(self, name: str) -> str:
        return files.join(self.folder, name)

    def replaceable_path(self, name: str) -> str:
        """Return the output path after checking that it is safe to overwrite."""
        files.require_replaceable(self.spark, self.path(name))
        return self.path(name)

    def stamped(self, name: str) -> str:
        """Prefix ``name`` with the job's start time, to the minute."""
        return self.started.strftime(TIME_PREFIX_FORMAT) + name

    def table(self, name: str, df: DataFrame, null_token: str = "") -> None:
        """Write a DataFrame of any size as a directory of CSV files."""
        write_csv(df, self.replaceable_path(name), null_token, mode="overwrite")
        log.info("wrote %s", self.path(name))

    def predictions(self, name: str, df: DataFrame, aliases: Mapping[str, str]) -> None:
        """Write the columns in ``aliases`` under their new names, globally sorted by the first."""
        renamed_df = df.select(
            *[col(column).alias(alias) for column, alias in aliases.items()]
        )
        self.table(name, renamed_df.orderBy(renamed_df.columns[0]))

    def lines(self, name: str, df: DataFrame, column: str, order_by: str) -> None:
        """Write one text column with no header or key, globally sorted by ``order_by``."""
        sorted_df = df.orderBy(order_by).select(column)
        sorted_df.write.mode("overwrite").text(self.replaceable_path(name))
        log.info("wrote %s", self.path(name))

    def report(self, name: str, summary: DataFrame) -> None:
        """Log a summary, such as one row per fold or feature, and save it as ``<name>.csv``."""
        rows = summary.take(MAX_REPORT_ROWS + 1)
        if len(rows) > MAX_REPORT_ROWS:
            raise ValueError(f"{name} is too long for a report; write it as a table")
        text = write_small_csv(
            self.spark, self.path(f"{name}.csv"), summary.columns, rows
        )
        log.info("%s\n%s", name, text)


@dataclass
class Snapshot(Stage, Transformer):
    """A pass-through pipeline stage that writes its input as CSV."""

    folder: str
    name: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        JobOutput(dataset.sparkSession, self.folder).table(self.name, dataset)
        return dataset
