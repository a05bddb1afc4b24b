"""Write pages to WARC files and read them back, with each task streaming its own files.

The folder must be accessible to every executor through ``pyarrow.fs``. Each file is written to a
temporary path, renamed when complete, and visible to readers only once Spark commits the manifest
that lists it. Task retries therefore neither drop nor duplicate records.
"""

from __future__ import annotations

import datetime
import hashlib
import itertools
import math
import re
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
    unix_micros,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.llm.batches import SLICE_BYTES, slices
from foldwise.llm.warc.records import (
    Record,
    payload_digest,
    read_records,
    split_message,
)
from foldwise.operators.lookup import lookup_join
from foldwise.runtime import files
from foldwise.runtime.scratch import materialize, temporary_tables
from foldwise.runtime.tasks import ship_package, task_count

CAPTURE_SCHEMA = pa.schema(
    {
        "capture_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = re.compile(r"<urn:capture:[^:]*:(-?\d+)>")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_TASK_BYTES = 256 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    time_col: str | None = None,
    collection: str = "pages",
    least_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row to a new ``folder`` and return the manifest (``file``, ``bytes``).

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the row with the largest
    integer id is stored as a response, and the others as revisit records that refer to it. A null
    payload defaults to empty, a missing URL to ``about:blank`` and a missing timestamp to the Unix
    epoch. Rows with a null id are always responses, duplicate rows produce duplicate records, and
    other columns are ignored.
    """
    spark = pages.sparkSession
    if files.exists(spark, files.join(folder, _MANIFEST)):
        raise FileExistsError(f"{folder} already holds archives")
    ship_package(spark)
    payload = coalesce(col(payload_col).cast("binary"), lit(b""))
    captures = pages.select(
        col(id_col).cast("long").alias("id"),
        col(url_col).alias("url"),
        (unix_micros(time_col) if time_col else lit(0)).alias("micros"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        captures.where(octet_length("payload") >= least_revisit_bytes)
        .groupBy("content")
        .agg(F.max("id").alias("original"), F.min("id").alias("earliest"))
        .where("earliest < original")
        .drop("earliest")
    )
    encode = partial(_encode_gzip_member, quote(collection, safe=""), level)
    write_partition = partial(
        _write_files, files.qualify_path(spark, folder), archive_bytes, encode
    )
    with temporary_tables():
        with_originals = lookup_join(
            captures, materialize(originals), ["content"], "id"
        ).drop("content")
        manifest = with_originals.mapInArrow(write_partition, "file string, bytes long")
        manifest.write.parquet(files.join(folder, _MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file`` and ``bytes`` of each archive ``write_archives`` wrote to ``folder``."""
    return spark.read.parquet(files.join(folder, _MANIFEST))


def read_captures(manifest: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Read all response and revisit records in the manifest's files as ``CAPTURE_SCHEMA`` rows.

    Response digests are computed from the payload, and corrupt files raise an error.
    ``with_payloads`` appends a ``payload`` column, which is null for revisit records.
    """
    spark = manifest.sparkSession
    ship_package(spark)
    schema = (
        CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payloads
        else CAPTURE_SCHEMA
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["file"].to_pylist())
        buffer, buffered_bytes = [], 0
        for capture in itertools.chain.from_iterable(
            map(_read_archive_captures, paths)
        ):
            buffer.append(capture)
            buffered_bytes += capture["length"] + len(capture["payload"] or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    num_files, total_bytes = manifest.agg(count("*"), F.sum("bytes")).first()
    num_tasks = min(
        num_files, max(task_count(spark), math.ceil((total_bytes or 0) / _TASK_BYTES))
    )
    partitioned = manifest.select("file").repartitionByRange(max(num_tasks, 1), "file")
    return partitioned.mapInArrow(read_partition, from_arrow_schema(schema))


def _encode_gzip_member(collection: str, level: int, page: dict) -> bytes:
    payload = page["payload"]
    capture_id = page["id"]
    original_id = page["original"]
    is_revisit = None not in (capture_id, original_id) and capture_id != original_id
    captured_at = datetime.datetime(1970, 1, 1) + datetime.timedelta(
        microseconds=page["micros"] or 0
    )
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:capture:{collection}:{digest if capture_id is None else capture_id}>",
        "WARC-Date": f"{captured_at.isoformat()}Z",
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<urn:capture:{collection}:{original_id}>"
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    return Record(
        fields, http_headers if is_revisit else http_headers + payload
    ).compressed(level)


def _write_files(
    folder: str, archive_bytes: int, encode: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in slices(batch)
        for page in chunk.to_pylist()
    )
    members = map(encode, pages)
    fs, dir_path = _resolve_filesystem(folder)
    for file_idx, first_member in enumerate(members):
        fs.create_dir(dir_path)
        temp_path = f"{dir_path}/.{uuid.uuid4().hex}.draft"
        content_hash = hashlib.sha256()
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for member in itertools.chain([first_member], members):
                stream.write(member)
                content_hash.update(member)
                if (size := stream.tell()) >= archive_bytes:
                    break
        # Two task attempts produce the same file name only if the content is identical.
        partition_id = TaskContext.get().partitionId()
        file_name = (
            f"{partition_id:06d}-{file_idx:03d}-{content_hash.hexdigest()[:16]}.warc.gz"
        )
        fs.move(temp_path, f"{dir_path}/{file_name}")
        yield pa.record_batch(
            {"file": [files.join(folder, file_name)], "bytes": [size]}
        )


def _read_archive_captures(path: str) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(fs_path, compression=None, buffer_size=1 << 20) as stream:
        for offset, length, record in read_records(stream):
            if record.fields["warc-type"] in ("response", "revisit"):
                yield _parse_capture(record) | {
                    "file": path,
                    "offset": offset,
                    "length": length,
                }


def _parse_capture(record: Record) -> dict:
    fields, (http_headers, payload) = record.fields, split_message(record.block)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        digest = declared_digest
        size = int(content_length) if content_length.isdigit() else None
        payload = None
    else:
        digest = payload_digest(payload)
        size = len(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest != digest
        ):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return {
        "capture_id": _parse_capture_id(fields["warc-record-id"]),
        "url": fields["warc-target-uri"],
        "captured_at": datetime.datetime.fromisoformat(fields["warc-date"]),
        "record_type": fields["warc-type"],
        "refers_to": _parse_capture_id(fields.get("warc-refers-to", "")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _parse_capture_id(record_id: str) -> int | None:
    match = _RECORD_ID.fullmatch(record_id)
    return int(match[1]) if match else None


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop path for PyArrow. Hadoop paths are unescaped and use s3a or s3n for S3."""
    if path.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
