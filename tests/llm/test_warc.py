import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from milekeeper.llm.queries import archived_pages
from milekeeper.llm.warc import write_archives
from milekeeper.llm.warc_index import normalise_archives, read_index, read_records
from tests.llm.samples import collect_by_id, apply_document_rules, generate_text, table

# Synthetic pages, including one with a fake record boundary and an injected header field.
PAGES = [
    *(
        (i, f"http://example.org/{i}", "<p>same</p>" if i % 3 else generate_text(i, 50))
        for i in range(30)
    ),
    (30, None, None),
    (31, "", ""),
    (
        32,
        "http://example.org/a b\r\nContent-Length: 1",
        "é😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
    ),
    (33, "http://example.org/long", generate_text(33, 500_000)),
    (34, "http://example.org/twice", "twice"),
    (34, "http://example.org/twice", "twice"),
    (None, "http://example.org/none", "no id"),
]


def create_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def decompress_gzip_members(data):
    """Return the decompressed contents of each gzip member in a file."""
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return members


def make_warc_record(record_id, block):
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:{record_id}>\r\n"
    )
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd pages", "no pages"])
def test_pages_round_trip_through_archives(spark, tmp_path, rows):
    create_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_by_id(
        archived_pages(spark, str(tmp_path), f"{tmp_path}/with space")
    )
    payloads = {
        i: html.encode()
        for i, html in apply_document_rules((i, html) for i, _, html in rows).items()
    }
    assert actual.keys() == payloads.keys()
    for page_id, payload in payloads.items():
        response_id = max(i for i, other in payloads.items() if other == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        assert tuple(actual[page_id]) == (page_id, len(payload), digest, *type_and_ref)


def test_normalisation_preserves_bytes_and_indexes_every_gzip_member(spark, tmp_path):
    write_archives(
        create_pages_df(spark, PAGES).coalesce(1),
        f"{tmp_path}/whole",
        min_revisit_bytes=1,
    )
    manifest = normalise_archives(
        spark, f"{tmp_path}/whole", f"{tmp_path}/seekable"
    ).collect()
    index_df = read_index(spark, f"{tmp_path}/seekable")
    entries = index_df.collect()
    assert sum(row.records for row in manifest) == len(entries) == 35
    assert sum(entry.record_type == "revisit" for entry in entries) == 19
    for row in manifest:
        original, normalised = (
            Path(path.removeprefix("file:")).read_bytes()
            for path in (row.source, row.archive)
        )
        byte_ranges = sorted(
            (e.offset, e.offset + e.length) for e in entries if e.archive == row.archive
        )
        assert decompress_gzip_members(original) == [
            b"".join(decompress_gzip_members(normalised))
        ]
        assert [
            gzip.decompress(normalised[start:end]) for start, end in byte_ranges
        ] == decompress_gzip_members(normalised)

    (record,) = read_records(
        index_df.filter("target_uri = 'http://example.org/3'")
    ).collect()
    assert (record.headers["warc-page-id"], record.payload) == (
        "3",
        generate_text(3, 50).encode(),
    )
    with pytest.raises(FileExistsError):
        normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/seekable")


def test_third_party_and_corrupt_archives(spark, tmp_path):
    first = make_warc_record(1, b"one")
    second = make_warc_record(2, generate_text(2, 5000).encode())
    # The last four files are intentionally corrupt.
    files = {
        "plain": (first + second, 2, False),
        "members": (gzip.compress(first) + gzip.compress(second), 2, False),
        "empty": (gzip.compress(b""), 0, False),
        "cut-stream": (gzip.compress(first + second)[:-500], 1, True),
        "cut-record": (gzip.compress(first + second[:-100]), 1, True),
        "no-length": (first + b"WARC/1.0\r\n\r\n", 1, True),
        "not-warc": (b"<html>", 0, True),
    }
    (tmp_path / "in put").mkdir()
    for name, (data, _, _) in files.items():
        (tmp_path / "in put" / name).write_bytes(data)
    manifest = normalise_archives(
        spark, f"{tmp_path}/in put", f"{tmp_path}/out"
    ).collect()
    actual = {
        row.source.rpartition("/")[2]: (row.records, bool(row.error))
        for row in manifest
    }
    assert actual == {name: tuple(expected) for name, (_, *expected) in files.items()}
    first_records_df = read_records(
        read_index(spark, f"{tmp_path}/out").filter("record_id = '<urn:1>'")
    )
    assert [row.payload for row in first_records_df.collect()] == [b"one"] * 5
