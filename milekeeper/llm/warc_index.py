"""Make WARC archives seekable and read records through their index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses it once and writes each record as a separate gzip member, with a
sidecar offset index. This allows random access to records and splitting an archive across tasks.

Tasks open files through PyArrow, so the folders must be on a file system that both PyArrow and
Spark support: a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from io import BufferedReader, BytesIO
from itertools import groupby
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, regexp_replace

from milekeeper.sources.files import Location

_CHUNK_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**23
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31

# Maps each index column to the WARC header field it is copied from.
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_INDEX_SCHEMA = "offset long, length long, " + ", ".join(
    f"{name} string" for name in _INDEXED_HEADERS
)
_INDEX_SUFFIX = ".idx"

_MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


class MalformedArchiveError(ValueError):
    """Raised when an archive is truncated or does not follow the WARC format."""


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite and index every archive in the folder `source` into the new folder `target`.

    An archive may be single-stream gzip, multi-member gzip or uncompressed. It is streamed, so
    memory use does not depend on file or record size. Files are renamed into place only when
    complete, and task retries are idempotent.

    Returns the manifest, which is also saved as `_manifest` on completion: `source`, `archive`, the
    number of `records`, and an `error` if the archive is corrupt. Records before the corruption
    are kept and indexed. An empty input archive produces an empty output archive.
    """
    folder = Location(spark, target)
    if folder.exists():
        raise FileExistsError(target)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    )
    schema = "source string, archive string, records long, error string"
    manifest = files.select("path").mapInArrow(
        partial(_normalise_batches, folder.absolute(), level), schema
    )
    manifest.write.parquet(f"{target}/_manifest/files")
    return spark.read.schema(schema).parquet(f"{target}/_manifest/files")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return `archive`, `offset`, `length` and main headers per record of a normalised folder."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST"
    )
    name = regexp_replace("_metadata.file_name", f"{re.escape(_INDEX_SUFFIX)}$", "")
    archive = concat(lit(f"{Location(spark, folder).absolute()}/"), name)
    return entries.select(archive.alias("archive"), *entries.columns)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch only the records referenced by the given index rows.

    Returns their `headers`, keyed by lower-case name, and their `payload`: the record's content
    block with any HTTP header removed. Revisit records have an empty payload.
    """
    entries = index.select("archive", "offset", "length")
    # Index rows are tiny compared with the records they point to, so repartition to spread reads.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = entries.repartition(
        num_partitions, "archive", expr(f"offset div {_CHUNK_BYTES}")
    )
    sorted_entries = entries.sortWithinPartitions("archive", "offset")
    return sorted_entries.mapInArrow(
        _fetch_records, "headers map<string, string>, payload binary"
    )


def _normalise_batches(
    target: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for source in batch["path"].to_pylist():
            stem = re.sub(
                r"[^A-Za-z0-9-]+", "-", source.rpartition("/")[2].partition(".")[0]
            )
            archive = f"{target}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
            record_count, error = _normalise_archive(source, archive, level)
            row = {
                "source": source,
                "archive": archive,
                "records": record_count,
                "error": error,
            }
            yield pa.RecordBatch.from_pylist([row], _MANIFEST_SCHEMA)


def _normalise_archive(source: str, archive: str, level: int) -> tuple[int, str | None]:
    """Rewrite and index one archive. Return the number of records copied and the error, if any."""
    record_count = 0
    with (
        _open_decompressed(source) as stream,
        _open_atomic_output(archive + _INDEX_SUFFIX) as index_file,
        _open_atomic_output(archive) as archive_file,
    ):
        try:
            while raw_header := _read_header(stream):
                headers, offset = _parse_header(raw_header), archive_file.tell()
                _copy_record(
                    raw_header, _block_length(headers), stream, archive_file, level
                )
                entry = {"offset": offset, "length": archive_file.tell() - offset}
                entry |= {
                    column: headers.get(field)
                    for column, field in _INDEXED_HEADERS.items()
                }
                index_file.write(json.dumps(entry).encode() + b"\n")
                record_count += 1
        except (MalformedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            return record_count, str(exc)
    return record_count, None


def _copy_record(
    header: bytes, length: int, stream: BinaryIO, sink: BinaryIO, level: int
) -> None:
    """Write a record as one gzip member, finalising the member even if the record is truncated."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    try:
        sink.write(compressor.compress(header))
        while length:
            chunk = stream.read(min(length, _CHUNK_BYTES))
            if not chunk:
                raise MalformedArchiveError("the archive ends inside a record")
            sink.write(compressor.compress(chunk))
            length -= len(chunk)
    finally:
        sink.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise MalformedArchiveError(f"a record starts with {line[:20]!r}")
    header = bytearray(line)
    while header and line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise MalformedArchiveError("a record's header does not end")
        header += line
    return bytes(header)


def _parse_header(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon
    }


def _block_length(headers: dict[str, str]) -> int:
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise MalformedArchiveError(f"a record has the length {length[:20]!r}")
    return int(length)


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive, archive_entries in groupby(entries, lambda entry: entry["archive"]):
        fs, path = _resolve_file_system(archive)
        with fs.open_input_file(path) as archive_file:
            for entry in archive_entries:
                compressed = archive_file.read_at(entry["length"], entry["offset"])
                record = zlib.decompress(compressed, _GZIP_WINDOW)
                records.append(_parse_record(BytesIO(record)))
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: BinaryIO) -> dict:
    headers = _parse_header(_read_header(record))
    block = record.read(_block_length(headers))
    if headers.get("content-type", "").startswith("application/http"):
        header_end = re.search(rb"\r?\n\r?\n", block)
        block = block[header_end.end() :] if header_end else b""
    return {"headers": headers, "payload": block}


@contextmanager
def _open_decompressed(location: str) -> Iterator[BinaryIO]:
    fs, path = _resolve_file_system(location)
    with BufferedReader(
        fs.open_input_stream(path, compression=None), _CHUNK_BYTES
    ) as raw:
        yield gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(_GZIP_MAGIC) else raw


@contextmanager
def _open_atomic_output(location: str) -> Iterator[BinaryIO]:
    """Open a hidden temporary file and rename it to `location` if the `with` block succeeds."""
    fs, path = _resolve_file_system(location)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.pending"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to a PyArrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(//[^/]*)?(/.*)", location, re.DOTALL
    ).groups()
    fs, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority or '//'}/"
    )
    return fs, root.rstrip("/") + path
