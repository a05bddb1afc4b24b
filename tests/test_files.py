"""Tests for CSV round trips, raw file ingestion, incremental tables and shared storage."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from foldwise.operators.tables import create_small_table
from foldwise.plans.digits.images import digit_dataset_shape
from foldwise.plans.passengers import loading, loading_sql
from foldwise.runtime import files
from foldwise.runtime.scratch import get_checkpoint_root, materialize
from foldwise.runtime.session import session_settings
from foldwise.sources.batches import AppendTable, KeyedTable
from foldwise.sources.csv_files import read_csv, read_lines, write_csv
from foldwise.sources.digit_files import load_digit_files
from foldwise.sources.outputs import JobOutput
from foldwise.sources.passenger_files import load_passenger_files, parse_passenger_lines
from foldwise.sources.tables import read_table
from tests.awkward_tables import PASSENGER_FILES
from tests.helpers import assert_same_table, read_csv_rows, run_sql


def test_read_csv_infers_schema_by_default(spark, tmp_path):
    rows = [(1, 0.1, 'Doe, Mr. J "Jack" \\'), (2, None, None)]
    df = create_small_table(spark, rows, "id int, fare double, name string")
    write_csv(df, str(tmp_path / "table"))
    assert_same_table(read_csv(spark, str(tmp_path / "table")).toArrow(), df.toArrow())


def test_rerun_overwrites_sorted_predictions_and_preserves_other_files(
    spark, tmp_path, tight_limits
):
    (tmp_path / "notes.txt").write_text("keep me")
    output = JobOutput(spark, str(tmp_path), started=datetime(2024, 1, 2, 3, 4))
    for num_rows in (500, 200):
        df = spark.range(num_rows).repartition(3)
        output.predictions(output.stamped("guesses"), df, {"id": "Id"})
    written_rows = read_csv_rows(tmp_path / "2024-01-02_0304-guesses")
    assert written_rows == [{"Id": str(i)} for i in range(200)]
    assert (tmp_path / "notes.txt").exists()


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "guesses").mkdir()
    (tmp_path / "guesses" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        JobOutput(spark, str(tmp_path)).table("guesses", spark.range(3))


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long.csv": [f"line {n}" * (n % 3) for n in range(400)] + ["end"],
        "short.csv": ["x"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.files.openCostInBytes": 0,
    }
    with session_settings(spark, split_conf):
        actual = sorted(read_lines(spark, str(tmp_path)).collect())
    assert actual == [
        (name, *line)
        for name in lines_by_file
        for line in enumerate(lines_by_file[name], 1)
    ]


def test_raw_file_ingestion_matches_line_table_ingestion(spark, awkward_data, tmp_path):
    (tmp_path / "passenger_lines").mkdir()
    for name, lines in PASSENGER_FILES.items():
        (tmp_path / "passenger_lines" / name).write_bytes("\r\n".join(lines).encode())
    actual = loading.passenger_csv_ingest(spark, str(tmp_path)).toArrow()
    assert_same_table(actual, run_sql(loading_sql.PASSENGER_CSV_INGEST, awkward_data))


def test_ingestion_is_idempotent_and_quarantines_invalid_lines(
    spark, awkward_data, tmp_path
):
    lines_df = read_table(spark, awkward_data, "passenger_lines")
    for batch_df in (lines_df.filter("file_name = 'train_b.csv'"), lines_df, lines_df):
        loaded = load_passenger_files(batch_df, str(tmp_path))
    assert loaded.table.batches() == [0, 1]
    assert loaded.accepted().count() == 7
    rejected = {row.line_no: row for row in loaded.quarantined().collect()}
    reasons = [rejected[line_no].reason for line_no in sorted(rejected)]
    assert reasons == ["wrong_width"] * 2 + ["missing_required"] + ["bad_value"] * 6
    assert rejected[6].line_text == PASSENGER_FILES["train_b.csv"][5]


def test_image_ids_are_stable_when_files_arrive_out_of_order(
    spark, awkward_data, tmp_path
):
    lines_df = read_table(spark, awkward_data, "digit_lines")
    for batch_df in (lines_df.filter("file_name = 'train_b.csv'"), lines_df, lines_df):
        loaded = load_digit_files(batch_df, str(tmp_path))
    actual = sorted(loaded.accepted().select("source", "image_id", "label").collect())
    assert actual == [
        ("test", 1, None),
        ("train", 1, 7),
        ("train", 9, 3),
        ("train", 10, 3),
    ]
    reasons = [row.reason for row in loaded.quarantined().orderBy("image_id").collect()]
    assert reasons == ["out_of_range"] * 3 + ["bad_value"] * 3 + ["wrong_width"]


def test_raises_on_schema_mismatch(spark, tmp_path):
    spark.range(1).toDF("pixel0").write.parquet(str(tmp_path / "digits_train.parquet"))
    spark.range(1).toDF("pixel1").write.parquet(str(tmp_path / "digits_test.parquet"))
    with pytest.raises(ValueError, match="label is absent.*pixel0 is bigint, not int"):
        read_table(spark, str(tmp_path), "digits_train")
    with pytest.raises(ValueError, match="differ in the pixel columns"):
        digit_dataset_shape(spark, str(tmp_path))


def test_uncommitted_batch_is_ignored_and_committed_batch_is_immutable(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.range(9).write.options(**no_marker_options).parquet(str(tmp_path / "batch=0"))
    assert table.read().count() == 0
    for num_rows in (3, 5):
        table.append(0, spark.range(num_rows))
    assert table.read().count() == 3


def test_upsert_keeps_latest_version_across_compactions(spark, tmp_path):
    schema = "key int, version int"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], ["version"], compact_every=3
    )
    for batch_id, changes in enumerate(
        [[(1, None), (2, 5)], [(1, 7)], [(3, 1)], [(1, 6), (2, 8)]]
    ):
        table.upsert(batch_id, create_small_table(spark, changes, schema))
    assert sorted(table.read().collect()) == [(1, 7), (2, 8), (3, 1)]
    assert sorted(table.read(before=2).collect()) == [(1, 7), (2, 5)]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_materialize_writes_to_checkpoint_dir_and_records_size(spark):
    materialized = materialize(spark.range(100).filter(col("id") % 4 == 0))
    assert materialized.rows == 25 and materialized.is_small
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized.frame.inputFiles())


def test_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_atomic_write_preserves_existing_file(spark, tmp_path):
    path = str(tmp_path / "model.bin")
    with files.open_atomic_write(spark, path) as handle:
        handle.write(b"first")
    with pytest.raises(InterruptedError), files.open_atomic_write(
        spark, path
    ) as handle:
        handle.write(b"sec")
        raise InterruptedError
    with files.open_read(spark, path) as handle:
        assert handle.read() == b"first"


def test_reads_and_writes_via_hadoop_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./data", tmp_path.as_uri()
    )
    for content in (b"first", bytes(range(256))):
        with files.open_atomic_write(
            spark, "viewfs://far/data/models/model.bin"
        ) as handle:
            handle.write(content)
        with files.open_read(spark, "viewfs://far/data/models/model.bin") as handle:
            assert handle.read() == content


def test_parses_each_numeric_passenger_field_once(spark, capsys):
    # This passenger record is synthetic.
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    rows = [
        ("a.csv", 1, header),
        ("a.csv", 2, '7,2,3,"Doe, Mr. J",male,22.5,1,0,T1,7.25,,S'),
    ]
    lines_df = create_small_table(
        spark, rows, "file_name string, line_no long, line_text string"
    )
    parsed_df = parse_passenger_lines(lines_df)
    parsed_df.explain()
    assert capsys.readouterr().out.count("RLIKE") == 7
    assert parsed_df.select("survived", "age", "reason").collect() == [
        (None, 22.5, "bad_value")
    ]
