"""Lossless WARC round-trip tests on synthetic pages and records, some deliberately corrupted."""

import base64
import gzip
import hashlib
import json
from collections import Counter

import pytest

from paysift.llm import warc
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (5, "http://a.example/5", "<p>größe 🧾</p>"),
    (3, "http://a.example/3", "<p>größe 🧾</p>"),
    (None, None, "<p>größe 🧾</p>"),
    (7, "http://a.example/\r\nWARC-Type: revisit", None),
    (8, "", ""),
    (-9, "http://b.example", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"),
    (10, "http://b.example/long", "long " * 700_000),
    (10, "http://b.example/long", "long " * 700_000),
]


def make_external_warc_record(record_id: int, block: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\n"
    )
    header += "X-Note: a\r\n b\r\n"
    return f"{header}content-length:{len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("min_bytes", "refers_to"),
    [(0, [3, None, 3, None, 7, None, None, 10]), (100, [None] * 7 + [10])],
)
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, min_bytes, refers_to
):
    folder = str(tmp_path / "the archives")
    pages = corpus.table(spark, PAGES, PAGE_SCHEMA)

    manifest = warc.write_archives(
        pages, str(tmp_path / "streams"), bytes_per_archive=600
    )
    warc.normalize_archives(warc.with_revisits(manifest, min_bytes), folder)
    records = warc.fetch_records(warc.read_index(spark, folder), folder)

    expected = Counter()
    for (page_id, _, html), original_id in zip(PAGES, refers_to, strict=True):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        stored = ("response", payload) if original_id is None else ("revisit", b"")
        expected[page_id, len(payload), digest, original_id, *stored] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "record_type",
        "payload",
    )
    assert Counter(map(tuple, records.select(*columns).collect())) == expected


def test_each_record_is_written_unchanged_as_gzip_member_at_indexed_offset(
    spark, tmp_path
):
    records = [make_external_warc_record(i, bytes(range(256)) * i**5) for i in range(8)]
    content = b"".join(records)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one stream.warc.gz").write_bytes(gzip.compress(content))
    (tmp_path / "in/cut.warc.gz").write_bytes(
        gzip.compress(content[:30]) + gzip.compress(content[30:])
    )
    (tmp_path / "in/plain.warc").write_bytes(content)
    folder = tmp_path / "out"

    for _ in range(2):
        report = warc.normalize_archives(
            warc.list_archives(spark, str(tmp_path / "in")), str(folder)
        )

    assert len(list(folder.iterdir())) == 6
    for row in report.collect():
        stored = (folder / row.archive).read_bytes()
        index = map(
            json.loads, (folder / f"{row.archive}.idx").read_text().splitlines()
        )
        members = [stored[entry["offset"] :][: entry["length"]] for entry in index]
        assert [gzip.decompress(member) for member in members] == records
        assert b"".join(members) == stored and (row.records, row.bytes) == (
            8,
            len(stored),
        )
    filtered_index = warc.read_index(spark, str(folder)).filter(
        "record_id = '<urn:x:1>'"
    )
    fetched = warc.fetch_records(filtered_index, str(folder)).collect()
    assert [row.payload for row in fetched] == [bytes(range(256))] * 3


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(make_external_warc_record(1, b"abc"))[:-12],
        gzip.compress(make_external_warc_record(1, b"abcdefgh")[:-8]),
        make_external_warc_record(1, b"abc") + b"junk",
        b"WARC/1.1\r\nWARC-Type: resource\r\n\r\n",
        b"WARC/1.1\r\nWARC-Type",
    ],
    ids=["cut stream", "cut block", "junk", "no length", "cut head"],
)
def test_corrupt_archive_raises_with_file_name_and_leaves_no_output(tmp_path, content):
    (tmp_path / "out").mkdir()
    (tmp_path / "bad.warc.gz").write_bytes(content)

    with pytest.raises(ValueError, match="bad.warc.gz"):
        warc._normalize_file(
            {"archive": str(tmp_path / "bad.warc.gz")}, str(tmp_path / "out"), 4
        )

    assert not list((tmp_path / "out").iterdir())


def test_empty_input_produces_no_records(spark, tmp_path, output):
    manifest = warc.write_archives(
        corpus.table(spark, [], PAGE_SCHEMA), str(tmp_path / "streams")
    )
    warc.normalize_archives(warc.with_revisits(manifest), output)

    assert warc.fetch_records(warc.read_index(spark, output), output).count() == 0
