import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorflock.llm.queries import warc_round_trip
from sensorflock.llm.warc import extract_page_id, read_warc, write_warc
from sensorflock.llm.warc_format import (
    ArchiveReader,
    CorruptArchiveError,
    encode_member,
)
from tests.llm.corpus import generate_text, table, with_conflicting_columns


def resource(record_id: str, block: bytes, level: int = 6) -> bytes:
    return encode_member(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, level
    )


def read_record_ids_by_split(content: bytes, split_bytes: int, **options) -> list[str]:
    reader = ArchiveReader(pa.BufferReader(content), "archive")
    splits = (
        reader.members(offset, min(offset + split_bytes, len(content)), **options)
        for offset in range(0, len(content), split_bytes)
    )
    return [
        member.headers["warc-record-id"] for members in splits for member in members
    ]


def test_pages_round_trip_as_response_or_revisit_records(run_on_corpus, corpus_dir):
    pages = pq.read_table(corpus_dir / "pages.parquet").to_pylist()
    payloads = dict(
        sorted((page["page_id"], (page["html"] or "").encode()) for page in pages)
    )
    canonical_ids = {payload: page_id for page_id, payload in payloads.items()}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]
    assert sorted(row[:5] for row in run_on_corpus(warc_round_trip)) == expected


def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path):
    long_text = generate_text(random.Random(1), 400_000)
    rows = [
        (1, "http://a.example/\r\nWARC-Type: forged", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
        (None, None, long_text),
        (7, "http://b.example/", long_text),
        (7, "http://b.example/", long_text),
        (-2, "http://c.example/", None),
        (-3, "http://d.example/", ""),
    ]
    output_dir = str(tmp_path / "odd folder%20")
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    assert sum(
        file.records
        for file in write_warc(pages_df, output_dir, min_revisit_bytes=1).collect()
    ) == len(rows)
    records_df = read_warc(spark, output_dir, split_bytes=50_000).withColumn(
        "page_id", extract_page_id("record_id").cast("long")
    )
    assert sorted(
        map(
            tuple,
            records_df.select(
                "page_id", "target_uri", "payload", "record_type"
            ).collect(),
        ),
        key=str,
    ) == [
        (-2, "http://c.example/", b"", "response"),
        (-3, "http://d.example/", b"", "response"),
        (
            1,
            "http://a.example/%0D%0AWARC-Type: forged",
            rows[0][2].encode(),
            "response",
        ),
        *[(7, "http://b.example/", long_text.encode(), "response")] * 2,
        (None, "about:blank", None, "revisit"),
    ]
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*/*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


@pytest.mark.parametrize("split", [1, 2, 7, 100, 10**6])
def test_each_record_is_read_once_despite_gzip_magic_bytes_in_payloads(split):
    nested_archive = resource("inner 1", b"x") + resource("inner 2", b"y")
    payloads = [
        b"\x1f\x8b\x08" * 20,
        gzip.compress(b"not a record"),
        nested_archive,
        b"",
    ]
    content = b"".join(
        resource(str(i), block, level=0) for i, block in enumerate(payloads)
    )
    assert read_record_ids_by_split(content, split) == ["0", "1", "2", "3"]


def test_ignores_nested_archive_spanning_multiple_splits():
    rng = random.Random(2)
    nested_archive = b"".join(
        resource("inner", rng.randbytes(3000)) for _ in range(100)
    )
    assert read_record_ids_by_split(
        resource("outer", nested_archive, level=0) + resource("last", b""), 20_000
    ) == ["outer", "last"]


@pytest.mark.parametrize("split", [150, 1000, 10**6])
def test_corrupt_record_raises_or_is_skipped(split):
    # One record is deliberately truncated.
    members = [resource(str(i), random.Random(i).randbytes(200)) for i in range(12)]
    content = b"".join([*members[:6], members[6][:-30], *members[7:]])
    with pytest.raises(CorruptArchiveError):
        read_record_ids_by_split(content, split)
    assert read_record_ids_by_split(content, split, skip_damaged=True) == [
        str(i) for i in range(12) if i != 6
    ]
