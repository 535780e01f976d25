"""Write pages to compressed WARC archives, and read archives in parallel as byte-range splits.

Each read task scans its split for the gzip magic number, validates each candidate by decoding it, and emits the
records that start inside the split. No index is needed, and a file of any size can be split across tasks. Tasks open
files through ``pyarrow.fs``, so archives can be stored on a shared mount, HDFS, S3 or GCS.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sensorflock.frames import as_struct
from sensorflock.llm.columns import null_to_empty
from sensorflock.llm.joins import join_salted, partition_aware_salt
from sensorflock.llm.tables import save
from sensorflock.llm.warc_format import (
    ArchiveReader,
    WarcMember,
    encode_member,
    split_message,
)
from sensorflock.storage import filesystem

SPLIT_BYTES = 32 * 2**20
RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
    "headers map<string, string>, payload binary, payload_bytes long, payload_digest string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 8 * 2**20
_BYTES_PER_RECORD = 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one WARC record per row to a new folder, and return a manifest of ``path``, ``records`` and ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and its duplicates become revisit records. Smaller payloads are always responses. Each file is renamed to its final
    path once complete, and a retried task overwrites its own file. The manifest is written last, to ``_manifest``.

    A null payload is treated as empty, and a null URL as ``about:blank``. Null ids rank lowest; rows that tie for the
    largest id are all responses. Other columns are ignored. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    payload = null_to_empty(F.col(payload_col).cast("string")).cast("binary")
    hashed_pages = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    payload_groups = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.count("*").alias("rows"), F.max("id").alias("original"))
    )
    duplicates = save(payload_groups.where(F.col("rows") > 1), "repeated-payloads")
    is_revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(
        F.col("original")
    )
    id_exprs = [
        _record_id("id").alias("record_id"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
    ]
    joined = join_salted(
        hashed_pages, duplicates, "sha1", partition_aware_salt("id"), "left"
    )
    records = joined.select(*id_exprs, "url", "payload", "sha1")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, folder=filesystem.qualified(spark, folder), date=date, level=level
    )
    manifest = records.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/_manifest/files")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/_manifest/files")


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    split_bytes: int = SPLIT_BYTES,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record, regardless of split size.

    The payload of an HTTP record is the message body; its digest is unprefixed base32 SHA-1. A revisit record has a
    null payload and takes the original's size and digest from its own headers. Empty files and folders produce no rows.

    Corrupt data fails the job with its file and byte offset. With ``skip_damaged``, reading resumes at the next valid
    record; an archive stored verbatim inside a payload may then be mistaken for top-level records.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where(F.col("length") > 0)
    )
    start_offsets = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes)
    )
    splits = files.select(
        "path", "length", F.explode(start_offsets).alias("start")
    ).select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, SPLIT_BYTES),
    )
    read_partition = partial(
        _read_ranges,
        schema=to_arrow_schema(as_struct(RECORD_SCHEMA)),
        skip_damaged=skip_damaged,
    )
    return splits.repartition(num_partitions).mapInArrow(read_partition, RECORD_SCHEMA)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id, as a string, from a record id generated by ``write_warc``."""
    return F.url_decode(
        F.nullif(F.regexp_extract(record_id, r"^<urn:page:([^:]*):", 1), F.lit(""))
    )


def _record_id(id_col: str) -> Column:
    return F.format_string(
        "<urn:page:%s:%s>",
        F.url_encode(null_to_empty(F.col(id_col).cast("string"))),
        "sha1",
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path. Hadoop omits percent-encoding and uses ``s3a`` for S3."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    if (first_page := next(pages, None)) is None:
        return
    task_context = TaskContext.get()
    arrow_fs, base_path = _resolve_filesystem(folder)
    filename = f"part-{task_context.partitionId():05d}.warc.gz"
    temp_path = f"{base_path}/.{filename}.attempt-{task_context.taskAttemptId()}"
    arrow_fs.create_dir(base_path)
    record_count = bytes_written = 0
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for page in chain([first_page], pages):
            bytes_written += file.write(_encode_page(page, date, level))
            record_count += 1
    arrow_fs.move(temp_path, f"{base_path}/{filename}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{filename}"],
            "records": [record_count],
            "bytes": [bytes_written],
        }
    )


def _encode_page(page: dict, date: str, level: int) -> bytes:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_member(
        headers,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
        level,
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, skip_damaged: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        arrow_fs, path = _resolve_filesystem(split["path"])
        with arrow_fs.open_input_file(path) as file:
            for member in ArchiveReader(file, split["path"]).members(
                split["start"], split["end"], skip_damaged
            ):
                rows.append(_member_to_row(split["path"], member))
                buffered_bytes += len(member.block) + _BYTES_PER_RECORD
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _member_to_row(path: str, member: WarcMember) -> dict:
    headers = member.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_message(member.block) if is_http else ({}, member.block)
    )
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "path": path,
        "offset": member.start,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
