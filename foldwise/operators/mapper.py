"""Stages that fit column encodings and apply them, as separate columns or as one feature array."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit

from foldwise.functions.numeric import nan_to_null
from foldwise.operators.encodings import Passthrough
from foldwise.operators.splits import FULL_SPLIT, expr_by_split
from foldwise.operators.stage import SplitEstimator, SplitModel
from foldwise.runtime.tasks import run_in_parallel


@dataclass(frozen=True)
class FittedEncoding:
    """An encoding and its fitted state for each split."""

    encoding: Passthrough
    states: dict[int, tuple]

    @property
    def state(self) -> tuple:
        """The state fitted on the full training set."""
        return self.states.get(FULL_SPLIT, ())

    @property
    def common_state(self) -> tuple | None:
        """The state shared by all splits (the usual case), or ``None`` if they differ."""
        distinct_states = set(self.states.values()) or {()}
        return distinct_states.pop() if len(distinct_states) == 1 else None

    def value(self) -> Column:
        return expr_by_split(self.states, self.encoding.encode, ())


@dataclass
class ColumnEncoder(SplitEstimator):
    """Adds one named column per encoding."""

    output_cols: Mapping[str, Passthrough]

    def fit_splits(self, df: DataFrame) -> ColumnEncoderModel:
        fitted = _fit_encodings(df, list(self.output_cols.values()))
        return ColumnEncoderModel(dict(zip(self.output_cols, fitted)))


@dataclass
class ColumnEncoderModel(SplitModel):
    """Applies the encodings fitted by a ``ColumnEncoder``."""

    output_cols: dict[str, FittedEncoding]

    def transform_splits(self, df: DataFrame) -> DataFrame:
        input_cols = [fitted.encoding.column for fitted in self.output_cols.values()]
        encoded_cols = {
            name: fitted.value() for name, fitted in self.output_cols.items()
        }
        return nan_to_null(df, input_cols).withColumns(encoded_cols)

    def decode(self, name: str, threshold: float = 0.5) -> Column:
        """Decode the indicator column ``name`` back to its class label."""
        fitted = self.output_cols[name]
        return fitted.encoding.decode(fitted.state, col(name), threshold)


@dataclass
class FeatureMapper(SplitEstimator):
    """Assembles the encoded ``features`` into an array, in order. Plain column names pass through.

    Attributes:
        null_as: Optional fill value for null slots.
    """

    features: Sequence[Passthrough | str]
    output_col: str = "features"
    null_as: float | None = None

    @property
    def encodings(self) -> list[Passthrough]:
        return [
            Passthrough(entry) if isinstance(entry, str) else entry
            for entry in self.features
        ]

    @property
    def input_cols(self) -> list[str]:
        return list(dict.fromkeys(encoding.column for encoding in self.encodings))

    def fit_splits(self, df: DataFrame) -> FeatureMapperModel:
        fitted = _fit_encodings(df, self.encodings)
        return FeatureMapperModel(fitted, self.output_col, self.null_as)


@dataclass
class FeatureMapperModel(SplitModel):
    """Builds feature arrays and exposes the name of each slot."""

    features: list[FittedEncoding]
    output_col: str
    null_as: float | None

    def transform_splits(self, df: DataFrame) -> DataFrame:
        input_cols = [fitted.encoding.column for fitted in self.features]
        # Adjacent features whose state is the same in all splits share one array to avoid copying.
        arrays = []
        for varies_by_split, group in groupby(
            self.features, lambda fitted: fitted.common_state is None
        ):
            if varies_by_split:
                arrays += map(self._array_by_split, group)
            else:
                slots = (fitted.encoding.slots(fitted.common_state) for fitted in group)
                arrays.append(self._array(chain.from_iterable(slots)))
        features = arrays[0] if len(arrays) == 1 else concat(*arrays)
        return nan_to_null(df, input_cols).withColumn(self.output_col, features)

    def slot_names(self) -> list[str]:
        """Return the column name for plain or scaled slots and ``column_value`` for indicators."""
        return [
            name
            for fitted in self.features
            for name in fitted.encoding.slot_names(fitted.state)
        ]

    def _array_by_split(self, fitted: FittedEncoding) -> Column:
        return expr_by_split(
            fitted.states, lambda state: self._array(fitted.encoding.slots(state)), ()
        )

    def _array(self, slots: Iterable[Column]) -> Column:
        fill_value = lit(self.null_as).cast("double")
        return array(*[coalesce(slot, fill_value) for slot in slots]).cast(
            "array<double>"
        )


def _fit_encodings(
    df: DataFrame, encodings: Sequence[Passthrough]
) -> list[FittedEncoding]:
    """Fit the encodings with one scan per encoding type, reading only that type's columns."""
    df = nan_to_null(df, [encoding.column for encoding in encodings])
    encoding_types = list(dict.fromkeys(map(type, encodings)))

    def fit_states(encoding_type: type[Passthrough]):
        return encoding_type.learn(
            df, sorted({enc.column for enc in encodings if type(enc) is encoding_type})
        )

    states_by_type = dict(
        zip(
            encoding_types, run_in_parallel(df.sparkSession, fit_states, encoding_types)
        )
    )
    return [
        FittedEncoding(enc, states_by_type[type(enc)][enc.column]) for enc in encodings
    ]
