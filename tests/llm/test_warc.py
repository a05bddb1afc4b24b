"""Test WARC round trips and check the merged index against a full sort, using synthetic pages."""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import io
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from foldwise.llm import queries
from foldwise.llm.warc.archives import read_captures, write_archives
from foldwise.llm.warc.index import build_capture_index, url_key
from foldwise.llm.warc.loser_tree import merge_runs
from foldwise.llm.warc.records import Record, read_records
from tests.helpers import make_column_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_parquet_rows,
    write_tables,
)

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_pages_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(PAGES_SCHEMA.names, row)) for row in rows], PAGES_SCHEMA
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 0.0, 1, 1.0, 2, 3.0])).map(sorted), max_size=12
    )
)
def test_loser_tree_merge_is_stable(runs):
    assert repr(list(merge_runs(runs))) == repr(
        sorted(item for run in runs for item in run)
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://www.Example.org:80/A?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "https://ann@blog.example.org:8080": "org,example,blog:8080)/",
        "example.org?q": "org,example)/?q",
        None: ")/",
    }
    result_df = make_column_df(spark, list(expected_keys), "url string").withColumn(
        "key", url_key("url")
    )
    assert values(result_df, "key") == list(expected_keys.values())


def test_payloads_round_trip_across_small_archives(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_text(200_000, 0),
    ]
    rows = [
        (page_id, "http://example.org/é \r\nWARC-Type: x", text)
        for page_id, text in enumerate(texts)
    ]
    pages_df = (
        spark.createDataFrame(make_pages_table(rows))
        .withColumn("payload", lit(1))
        .coalesce(2)
    )
    manifest = write_archives(pages_df, str(tmp_path / "a b"), archive_bytes=500)
    captures = sorted(read_captures(manifest, with_payloads=True).collect())
    assert [bytes(capture.payload).decode() for capture in captures] == texts
    assert manifest.count() == len(list((tmp_path / "a b").glob("*.warc.gz"))) > 2
    for capture in captures:
        content = (tmp_path / "a b" / capture.file.rpartition("/")[2]).read_bytes()
        record = gzip.decompress(
            content[capture.offset : capture.offset + capture.length]
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert record.endswith(capture.payload + b"\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path / "a b"))


def test_raises_on_truncated_archive():
    gzip_member = Record(
        {"WARC-Type": "response"}, generate_text(99, 0).encode()
    ).compressed(1)
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(gzip_member + gzip_member[:-9])))


def test_handles_small_payloads_null_ids_duplicates_and_empty_input(spark, tmp_path):
    rows = [
        (1, None, "ab"),
        (2, "", "ab"),
        (3, None, "long"),
        (3, None, "long"),
        (4, None, "long"),
    ]
    pages_df = spark.createDataFrame(make_pages_table([*rows, (None, None, "long")]))
    manifest = write_archives(pages_df, str(tmp_path / "odd"), least_revisit_bytes=3)
    index = build_capture_index(read_captures(manifest)).orderBy("position").collect()
    expected = [(None, None), (1, None), (2, None), (3, 4), (3, 4), (4, None)]
    assert [(row.capture_id, row.refers_to) for row in index] == expected
    empty_manifest = write_archives(pages_df.limit(0), str(tmp_path / "empty"))
    assert build_capture_index(read_captures(empty_manifest)).collect() == []


def test_capture_history_continues_across_range_partitions(
    spark, tight_limits, tmp_path
):
    rng = random.Random(0)
    urls = [f"http://{host}.org/{page}" for host in "abc" for page in range(9)] + [
        "b.org/"
    ] * 20
    table = make_pages_table(
        [(page_id, rng.choice(urls), rng.choice("xxxy")) for page_id in range(900)]
    )
    years = rng.choices(range(1965, 1974), k=900)
    timestamps = [datetime.datetime(year, 1, 1, tzinfo=datetime.UTC) for year in years]
    pages_df = spark.createDataFrame(
        table.append_column("at", pa.array(timestamps))
    ).repartition(5)
    captures_df = read_captures(
        write_archives(pages_df, str(tmp_path / "crawl"), time_col="at")
    )
    index = build_capture_index(captures_df, range_rows=60).collect()
    index.sort(
        key=lambda row: (row.url_key, timestamps[row.capture_id], row.capture_id)
    )
    assert [row.position for row in index] == list(range(900))
    capture_counts, latest_digests = Counter(), {}
    for row in index:
        capture_counts[row.url_key] += 1
        assert row.capture_no == capture_counts[row.url_key]
        assert row.changed == (latest_digests.get(row.url_key) != row.payload_digest)
        latest_digests[row.url_key] = row.payload_digest


def test_query_returns_one_capture_per_page(spark, small_data, tmp_path):
    texts = [row["html"] for row in read_parquet_rows(small_data, "pages")]
    texts += [*EDGE_CASE_TEXTS, *texts[:5], *texts[:2]]
    write_tables(
        tmp_path,
        pages=make_pages_table(
            [(page_id, "a.org", text) for page_id, text in enumerate(texts)]
        ),
    )
    payloads = [(text or "").encode() for text in texts]
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in enumerate(payloads)
    ]
    captures = queries.archived_captures(spark, str(tmp_path)).collect()
    assert sorted(row[:5] for row in captures) == expected
