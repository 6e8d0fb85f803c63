from __future__ import annotations

import gzip
import hashlib
import random
from base64 import b32encode

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelshift.llm.queries import archived_pages
from parcelshift.llm.warc import read_warc, write_warc
from parcelshift.operators.rows import create_small_dataframe
from tests.llm.corpora import (
    to_multiset,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def make_uncompressed_gzip_member(data: bytes) -> bytes:
    """Build an uncompressed gzip member, so any member embedded in the data appears verbatim."""
    return gzip.compress(data, compresslevel=0)


def test_ignores_records_embedded_in_payloads_in_any_split(spark, tmp_path):
    # Synthetic payloads that mimic archives. The last embedded record ends where its enclosing record does, so a real record follows it.
    embedded_records = record(b"quoted") * 9
    blocks = [
        b"",
        embedded_records,
        make_uncompressed_gzip_member(record(b"quoted")) * 9,
        b"WARC/1.1\r\n",
        b"x" * 900,
        record(b"tail")[:-4],
        b"end",
    ] * 2
    (tmp_path / "a b.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(make_uncompressed_gzip_member(record(block)) for block in blocks)
    )
    (tmp_path / "empty.warc").write_bytes(b"")
    actual = (
        read_warc(spark, str(tmp_path), split_bytes=211)
        .orderBy("file", "offset")
        .collect()
    )
    assert [row.payload for row in actual] == blocks * 2


def test_truncated_record_raises_unless_allow_damaged_is_set(spark, tmp_path):
    # Deliberately corrupted for the test: the second record is truncated.
    (tmp_path / "cut.warc").write_bytes(
        record(b"one") + record(b"two" * 9)[:-9] + record(b"three")
    )
    with pytest.raises(ValueError, match="cut.warc"):
        read_warc(spark, str(tmp_path))
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), allow_damaged=True).collect()
    ] == [b"one"]


def test_uncompressed_archives_round_trip_and_small_payloads_are_never_revisits(
    spark, tmp_path
):
    long_text = random_text(random.Random(0), 600_000)
    rows = [
        (2, "u\r\nWARC-Type: x", long_text),
        (1, None, long_text),
        (3, "é" * 9000, "é"),
        (4, "u", None),
        (4, "u", None),
    ]
    pages = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGES_SCHEMA), "payload", "size", "count"
    )
    files = write_warc(
        pages, str(tmp_path / "out"), min_revisit_bytes=5, compression_level=None
    ).collect()
    assert sum(file.n_records for file in files) == 5
    actual = read_warc(spark, str(tmp_path / "out")).collect()
    assert len({row.record_id for row in actual}) == 5
    assert to_multiset(
        (row.fields["warc-page-id"], row.record_type, row.url, row.payload.decode())
        for row in actual
    ) == to_multiset(
        [
            ("1", "response", None, long_text),
            ("2", "revisit", "u%0D%0AWARC-Type: x", ""),
        ]
        + [
            ("3", "response", "é" * 9000, "é"),
            ("4", "response", "u", ""),
            ("4", "response", "u", ""),
        ]
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, str(tmp_path / "out"))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(
            create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "out")
        ).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_archived_pages_query_deduplicates_payloads_and_writes_valid_gzip(
    spark, small_dir, tmp_path
):
    pages = read_parquet_rows(small_dir, "pages")
    pages += [pages[0], pages[1] | {"page_id": None}, pages[2] | {"page_id": -1}]
    pages += [{"page_id": 90}, {"page_id": 91, "html": ""}]
    pq.write_table(pa.Table.from_pylist(pages), tmp_path / "pages.parquet")
    expected, first_id_by_payload = [], {}
    for page in sorted(
        pages, key=lambda page: (page["page_id"] is None, page["page_id"])
    ):
        payload = (page.get("html") or "").encode()
        record_type = "revisit" if payload in first_id_by_payload else "response"
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page["page_id"],
                len(payload),
                digest,
                record_type,
                first_id_by_payload.get(payload),
            )
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert to_multiset(
        archived_pages(spark, str(tmp_path), str(tmp_path / "out")).collect()
    ) == to_multiset(expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)
