"""Parsing and validation of raw passenger files, whose columns may come in any order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    transform,
    when,
)

from foldwise.functions.csv_fields import parse_header, parse_values, parse_as
from foldwise.sources.raw_lines import LoadedFiles, data_lines, build_header_metadata

# Rejection reasons in priority order. Only the first match is reported.
REJECT_REASONS = ("wrong_width", "missing_required", "bad_value")


@dataclass(frozen=True)
class Field:
    """A CSV column's source header, target name and type, and validation constraints."""

    header: str
    name: str
    data_type: str
    nullable: bool = False
    may_be_absent: bool = False
    allowed: tuple = ()


FIELDS = (
    Field("PassengerId", "passenger_id", "bigint"),
    Field("Survived", "survived", "int", may_be_absent=True, allowed=(0, 1)),
    Field("Pclass", "pclass", "int"),
    Field("Name", "name", "string"),
    Field("Sex", "sex", "string", allowed=("male", "female")),
    Field("Age", "age", "double", nullable=True),
    Field("SibSp", "sibsp", "int"),
    Field("Parch", "parch", "int"),
    Field("Ticket", "ticket", "string"),
    Field("Fare", "fare", "double", nullable=True),
    Field("Cabin", "cabin", "string", nullable=True),
    Field("Embarked", "embarked", "string", nullable=True),
)


def parse_passenger_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed fields, with a rejection ``reason`` if it is invalid."""
    headers = build_header_metadata(
        lines, width=lambda header: size(parse_header(header)), places=_field_indices
    )
    df = data_lines(lines, headers).withColumn("values", parse_values(col("line_text")))

    casts = {}
    columns = []
    has_missing = lit(False)
    has_invalid = lit(False)
    for i, field in enumerate(FIELDS):
        position = col("places")[i]
        text = get("values", position)
        value, casts[field.name] = col(field.name), parse_as(text, field.data_type)
        if field.allowed:
            value = when(value.isin(*field.allowed), value)
        if not field.nullable:
            has_missing |= (
                text.isNull() & (position >= 0)
                if field.may_be_absent
                else text.isNull()
            )
        has_invalid |= text.isNotNull() & value.isNull()
        columns.append(value.alias(field.name))

    checks = (size("values") != col("width"), has_missing, has_invalid)
    reason = coalesce(*map(when, checks, REJECT_REASONS)).alias("reason")
    # Cast the fields first, since Spark would repeat the expression in every conditional branch.
    return df.withColumns(casts).select(
        "file_name", "line_no", *columns, reason, "line_text"
    )


def load_passenger_files(lines: DataFrame, table_dir: str) -> LoadedFiles:
    """Incrementally load new files into the table in ``table_dir``."""
    columns_ddl = ", ".join(f"{field.name} {field.data_type}" for field in FIELDS)
    loaded = LoadedFiles.at(lines.sparkSession, table_dir, columns_ddl)
    loaded.load(lines, parse_passenger_lines)
    return loaded


def _field_indices(header: Column) -> Column:
    """Return each field's 0-based index in the header, or -1 if it is absent."""
    expected = lit([field.header for field in FIELDS])
    indices = transform(
        expected, lambda name: array_position(parse_header(header), name) - 1
    )
    return indices.cast("array<int>")
