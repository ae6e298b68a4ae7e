"""Write web pages as WARC 1.1 archives with payload deduplication."""

from __future__ import annotations

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    transform,
    translate,
    when,
)

from milekeeper.llm.corpus import stage_for_join, deduplicate_by_key, workspace
from milekeeper.sources.scratch import stage

# The revisit profile that the WARC 1.1 standard defines for identical payloads.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) to a new folder, one archive per task.

    Spark compresses each file as a single gzip stream; `warc_index.normalise_archives` makes such
    files seekable. Among pages with identical payloads of at least `min_revisit_bytes`, the one
    with the largest id is written as a response and the rest as revisit records that refer to it.
    `captured_at` defaults to the current time.

    A null `html` becomes an empty payload, a null `url` becomes `urn:page:<id>`, and whitespace and
    control characters in a URL become `%20`. Rows with a null id are dropped, and duplicate ids
    keep the row with the greatest `html`. Other columns are never read. Empty input produces an
    empty archive.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with workspace(pages.sparkSession):
        uri = nullif(regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit(""))
        pages = deduplicate_by_key(
            pages.select("page_id", "url", "html"), "page_id", "html"
        ).select(
            "page_id",
            coalesce(uri, expr("'urn:page:' || page_id")).alias("uri"),
            coalesce("html", lit("")).alias("payload"),
        )
        revisits = stage_for_join(_find_revisits(pages, min_revisit_bytes))
        records = pages.join(revisits, "page_id", "left").select(_record(date))
        # Use the fastest compression level, since normalisation recompresses every record.
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(folder, compression="gzip", lineSep="\r\n\r\n")


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in upper-case Base32, converting 40 bits at a time."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's `page_id` and `original`, grouping by digest rather than payload."""
    eligible = pages.filter(octet_length("payload") >= min_bytes)
    digests = stage(
        eligible.selectExpr("page_id", "uri", "unhex(sha2(payload, 256)) AS digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.max(struct("page_id", "uri")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    revisits = digests.join(stage_for_join(originals), "digest").filter(
        "page_id <> original.page_id"
    )
    return revisits.select("page_id", "original")


def _record(date: str) -> Column:
    """Build a WARC record without its two trailing CRLFs."""
    is_revisit = col("original").isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload"))
    body = when(is_revisit, "").otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "uri", date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE_URI),
        "WARC-Refers-To": when(
            is_revisit, _record_id("original.page_id", "original.uri", date)
        ),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    # A null value makes the whole header line null, so concat_ws skips it.
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(
        "\r\n", lit("WARC/1.1"), *lines, lit(""), concat(http_header, body)
    )


def _record_id(page_id_col: str, uri_col: str, date: str) -> Column:
    """Build a name-based UUID, so that task retries and revisit references derive the same id."""
    digest = md5(concat_ws(" ", col(page_id_col).cast("string"), uri_col, lit(date)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
