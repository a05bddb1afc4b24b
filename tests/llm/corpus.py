"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no break space \x1c\x85 and\x00null",
    "ΟΔΟΣ İstanbul STRASSE ǅ é 😀😀 漢字 ٣٤",
    "line\r\nline\r\n\n \n \nline\r\nline",
    "x" * 50_000,
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate a text of random words, each with one to three syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_table(
    texts: Sequence[str | None], ids: Iterable | None = None
) -> pa.Table:
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})


def documents(
    spark: SparkSession, texts: Sequence[str | None], ids: Iterable | None = None
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(texts, ids)).repartition(3)


def write_tables(output_dir: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql_on_table(query: str, data_dir: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against a single table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{Path(data_dir, table_name)}.parquet'"
        )
        return pa.table(connection.sql(query))


def assert_native_without_shuffle(df: DataFrame) -> None:
    """Assert the plan has no Python UDFs or joins, and no shuffle beyond the input repartition."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow|Join", plan)
    assert plan.count("Exchange") <= 1
