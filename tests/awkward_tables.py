"""Small test tables of edge-case rows. All names and values are synthetic."""

from __future__ import annotations

import random
import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from foldwise.sources.schemas import PIXELS, SCHEMAS

NAN = float("nan")

_SURNAMES = ["Vale"] * 6 + [
    "vale",
    " Vale",
    "Zoë",
    "Zoë",
    "𠮷ル",
    "ｚ",
    'O"Quill',
    "Back\\",
    "",
]
_TITLES = [", Mr."] * 6 + [
    ", Mrs.",
    ", Miss.",
    ", Ms.",
    ", Lady.",
    ", the Countess.",
    ", Master.",
]
_EDGE_CASE_TITLES = [
    ", mr.",
    ",  Mr.",
    ",Mr.",
    ", Jr, Mr.",
    ", Prof.",
    ", no dot",
    " no comma",
    ", .",
]
_CHOICES = {
    "pclass": [1, 2, 3, 3],
    "sex": ["male", "female"],
    "age": [
        None,
        None,
        None,
        NAN,
        -1.0,
        0.0,
        4.0,
        4.5,
        10.0,
        22.0,
        31.25,
        58.0,
        64.0,
        80.0,
    ],
    "sibsp": [0, 0, 0, 1, 4, -1],
    "parch": [0] * 8 + [2],
    "fare": [
        None,
        NAN,
        -6.5,
        0.0,
        1.0,
        1.01,
        5.0,
        7.25,
        95.0,
        100.0,
        512.3292,
        0.1 + 0.2,
    ],
    "cabin": [None, None, None, "", " C1", "C23 C25", "c2", "𠮷7", "Å1", "N/A"],
    "embarked": ["N", "N", "H", "V", "n", "", None],
}

_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)

# These lines are intentionally malformed.
PASSENGER_FILES = {
    "train_b.csv": [
        _HEADER,
        '1,0,3,"Vale, Mr. J ""Jack"", Jr",male,22,1,0,A/5,7.25,,N',
        '2,1,1,"Back\\, Mrs. Ann",female,NA,0,0, T 1 ,N/A,"",NaN',
        "",
        _HEADER,
        '3,1,2,"Vale, Miss. Cut',
        '4,1,2,"Vale, Miss. Open",female,.5,0,0,T2,-6.,C1,"N,H',
        '5,1,2,"Vale, Miss. Wide",female,5,0,0,T2,8,C1,N,',
        ',1,2,"Vale, Miss. Nobody",other,5,0,0,T2,8,C1,N',
        '6,2,2,"Vale, Mr. Twice",male,5,0,0,T2,8,,N',
        '7,1,2,"Vale, Mr. Case",Male,5,0,0,T2,8,,N',
        '8,1,2,"Vale, Mr. Point",male,5,1.0,0,T2,8,,N',
        '9,1,2,"Vale, Mr. Huge",male,5,0,99999999999,T2,8,,N',
        '10,1,2,"Vale, Mr. Comma",male,5,0,0,T2,"12,50",,N',
        '11,1,2,"Vale, Mr. Space",male, 5,0,0,T2,1e3,,N',
        f'9223372036854775807,1,2,"Vale, Mr. {chr(34) * 20_000}",male,5,0,0,T2,8,,N',
        '1,1,3,"Vale, Mr. Again",male,23,1,0,A/5,7.25,,N',
    ],
    "test_a.csv": [
        "PassengerId,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked,Pclass,Name",
        '20,male,40,0,0,T9,8.05,,V,3,"𠮷ル, Mr. Last',
        '2,female,,0,0,T9,,,,1,"Zoë, Dona. Ina"',
    ],
    "Empty.csv": [_HEADER],
}

_BLANK = ["0"] * len(PIXELS)
DIGIT_FILES = {
    "train_b.csv": [
        ",".join(["label", *PIXELS]),
        ",".join(["7", "255", "0000000000012", *_BLANK[2:]]),
        "",
        ",".join(["10", *_BLANK]),
        ",".join(["1", "256", *_BLANK[1:]]),
        ",".join(["1", "99999999999", *_BLANK[1:]]),
        ",".join(["1", "", *_BLANK[1:]]),
        ",".join(["1", " 1", *_BLANK[1:]]),
        ",".join(["1", "-1", *_BLANK[1:]]),
        ",".join(_BLANK),
    ],
    "train_B.csv": [",".join(["label", *PIXELS]), *[",".join(["3", *_BLANK])] * 2],
    "test_a.csv": [",".join(PIXELS), ",".join(PIXELS), ",".join([*_BLANK[1:], "200"])],
}


def make_passenger(
    rng: random.Random, passenger_id: int | None, titles: list[str] = _TITLES
) -> dict:
    """Generate a random passenger. Tickets are skewed: about a third of passengers share one."""
    title = rng.choice(_EDGE_CASE_TITLES if rng.random() < 0.15 else titles)
    ticket = (
        "GRP" if rng.random() < 1 / 3 else rng.choice("Tt") + str(rng.randrange(40))
    )
    sampled_fields = {
        column: rng.choice(choices) for column, choices in _CHOICES.items()
    }
    name = f"{rng.choice(_SURNAMES)}{title} Given "
    return {
        "passenger_id": passenger_id,
        "name": name,
        "ticket": ticket,
        **sampled_fields,
    }


def messages(rng: random.Random, count: int) -> list[dict]:
    """Generate a feed with redeliveries, late arrivals, tied timestamps, nulls and a hot key."""
    feed, start = [], datetime(2024, 3, 1, tzinfo=UTC)
    for message_id in range(count):
        passenger_id = rng.choice(
            [None, 1003, 1003, rng.randrange(0, 600, 3), *range(1000, 1012)]
        )
        fields = make_passenger(
            rng, passenger_id if rng.random() < 0.6 else rng.randrange(1080, 1140)
        )
        changed_at = start + timedelta(hours=12 * rng.randrange(8))
        received_at = changed_at + timedelta(hours=rng.choice([0, 1, 500]))
        message = {name: value for name, value in fields.items() if rng.random() > 0.04}
        message |= {
            "message_id": message_id,
            "changed_at": changed_at,
            "received_at": received_at,
        }
        feed += [message] * rng.choice([1, 1, 1, 3])
    return rng.sample(feed, len(feed))


def make_line_records(files: dict[str, list[str]]) -> list[dict]:
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return rows + rows[:3]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def write_edge_case_tables(output_dir: Path, source_dir: str) -> None:
    """Write the generated edge-case tables and copy the remaining tables from ``source_dir``."""
    rng = random.Random(7)
    train_rows = [
        make_passenger(rng, 3 * i) | {"survived": int(rng.random() < 0.4)}
        for i in range(203)
    ]
    tables = {
        "passengers_train": rng.sample(train_rows, len(train_rows)),
        "passengers_test": [
            make_passenger(rng, 1000 + i, [*_TITLES, ", Dona."]) for i in range(100)
        ],
        "passenger_feed": messages(rng, 150),
        "passenger_lines": make_line_records(PASSENGER_FILES),
        "digit_lines": make_line_records(DIGIT_FILES),
    }
    for name in SCHEMAS:
        if name in tables:
            pq.write_table(
                to_arrow_table(name, tables[name]), output_dir / f"{name}.parquet"
            )
        else:
            shutil.copyfile(
                Path(source_dir, f"{name}.parquet"), output_dir / f"{name}.parquet"
            )
