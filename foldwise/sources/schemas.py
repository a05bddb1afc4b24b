"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IMAGE_SIDE = 28
DIGIT_CLASSES = 10
MAX_PIXEL_VALUE = 255
PIXELS = [f"pixel{i}" for i in range(IMAGE_SIDE * IMAGE_SIDE)]

PASSENGER_FIELDS = {
    "pclass": IntegerType(),
    "name": StringType(),
    "sex": StringType(),
    "age": DoubleType(),
    "sibsp": IntegerType(),
    "parch": IntegerType(),
    "ticket": StringType(),
    "fare": DoubleType(),
    "cabin": StringType(),
    "embarked": StringType(),
}

# Ordering columns used to select the latest message for each passenger.
MESSAGE_ORDER = ("changed_at", "message_id")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PIXEL_FIELDS = dict.fromkeys(PIXELS, IntegerType())
_RAW_LINES_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
_LAYER_FIELDS = {
    "layer_no": IntegerType(),
    "kind": StringType(),
    "shape": ArrayType(IntegerType()),
    "weights": ArrayType(FloatType()),
    "bias": ArrayType(FloatType()),
}

SCHEMAS = {
    "passengers_train": _build_schema(
        passenger_id=LongType(), survived=IntegerType(), **PASSENGER_FIELDS
    ),
    "passengers_test": _build_schema(passenger_id=LongType(), **PASSENGER_FIELDS),
    "passenger_feed": _build_schema(
        message_id=LongType(),
        passenger_id=LongType(),
        changed_at=TimestampType(),
        received_at=TimestampType(),
        **PASSENGER_FIELDS,
    ),
    "passenger_lines": _RAW_LINES_SCHEMA,
    "honorifics": _build_schema(
        title=StringType(), title_rank=IntegerType(), title_label=StringType()
    ),
    "digits_train": _build_schema(
        scan_id=LongType(), label=IntegerType(), **_PIXEL_FIELDS
    ),
    "digits_test": _build_schema(scan_id=LongType(), **_PIXEL_FIELDS),
    "digit_lines": _RAW_LINES_SCHEMA,
    "network_layers": _build_schema(
        layer_id=LongType(), network=StringType(), **_LAYER_FIELDS
    ),
    "network_checkpoints": _build_schema(
        run_id=LongType(),
        epoch=IntegerType(),
        layer_count=IntegerType(),
        **_LAYER_FIELDS,
    ),
}
