"""Read and write web archives in the WARC 1.1 format (ISO 28500).

Each record is a separate gzip member, which allows random access by offset. Duplicate payloads are
stored once, in a ``response`` record; the other pages get a ``revisit`` record that references it.
"""

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unhex, when

from shelfspark.llm import batches, files
from shelfspark.llm.columns import utf8_bytes
from shelfspark.llm.rows import scratch_tables
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import qualify_path

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 << 20

# The standard WARC profile for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7F]")
_READ_BYTES, _BATCH_BYTES = 1 << 14, 4 << 20
_RECORD_FIELDS = {
    "page_id": "long",
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "record_type": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "payload": "binary",
    "file": "string",
    "offset": "long",
    "length": "long",
}
_RECORDS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_FIELDS.items())


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    gzip_level: int = 1,
) -> None:
    """Write a record for each ``page_id``, ``url`` and ``html`` into a new folder of archives.

    ``fetched_at`` is each page's fetch time in UTC; nulls default to the Unix epoch. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets the response.

    Null html becomes an empty payload. A null url or id is omitted from the header and reads back
    as null; revisits never reference a page with a null id. Spaces and control characters in urls
    are percent-encoded. Duplicate rows each get a record of the same type. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    time = coalesce(
        fetched_at.cast("timestamp_ntz"), lit("1970-01-01").cast("timestamp_ntz")
    )
    page_id = col("page_id").cast("long")
    payload = utf8_bytes("html")
    # Deduplicate on SHA-256, since the standard's SHA-1 digest is vulnerable to collision attacks.
    dedup_key = when(F.length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256)))
    captures = pages.select(
        struct(page_id.alias("page_id"), "url", time.alias("fetched_at")).alias("page"),
        payload.alias("payload"),
        dedup_key.alias("content"),
    )
    groups = captures.groupBy("content").agg(
        F.max("page").alias("original"), count("*").alias("n")
    )
    originals = groups.filter(
        (col("n") > 1) & col("original.page_id").isNotNull()
    ).drop("n")
    uri = qualify_path(pages.sparkSession, folder)
    with scratch_tables() as materialize:
        records = lookup(captures, materialize(originals), ["content"]).select(
            "page", "payload", "original"
        )
        write = partial(_write_archives, uri, archive_bytes, gzip_level)
        manifest = batches.map_batches(
            records, write, "file string, n_records long, n_bytes long"
        )
        files.write_manifest(manifest, folder)


def _write_archives(
    folder: str, archive_bytes: int, gzip_level: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    compress = partial(gzip.compress, compresslevel=gzip_level, mtime=0)

    def flush_archive(members: list[bytes]) -> batches.Columns:
        content = b"".join(members)
        file_name = files.write_new_file(folder, ".warc.gz", content)
        return {
            "file": [file_name],
            "n_records": [len(members)],
            "n_bytes": [len(content)],
        }

    members, buffered_bytes = [], 0
    for page, payload, original in batches.iter_rows(rows):
        members.append(compress(_serialize_record(page, payload, original)))
        buffered_bytes += len(members[-1])
        if buffered_bytes >= archive_bytes:
            yield flush_archive(members)
            members, buffered_bytes = [], 0
    if members:
        yield flush_archive(members)


def _serialize_record(page: dict, payload: bytes, original: dict | None) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": _format_warc_date(page),
        "WARC-Target-URI": _escape_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "WARC-Refers-To-Target-URI": _escape_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return (
        _serialize_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _serialize_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _record_id(page: dict, digest: str) -> str:
    """Build a deterministic id so that a revisit can reference a record written by another task."""
    name = f"{page['page_id']} {_format_warc_date(page)} {_escape_uri(page)} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(page: dict) -> str:
    return f"{page['fetched_at'].isoformat()}Z"


def _escape_uri(page: dict) -> str | None:
    return page["url"] and _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), page["url"]
    )


def read_records(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read every record in a folder of archives, with its ``file``, ``offset`` and ``length``.

    ``payload_bytes`` and ``payload_digest`` always describe the full payload. For a revisit,
    ``payload`` is null and ``refers_to`` is the response's page id. Corrupt records raise an error.
    """
    uri = qualify_path(spark, folder)

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for (file,) in batches.iter_rows(rows):
            for record in _iter_records(files.read_file(uri, file), file):
                yield record if with_payloads else record | {"payload": None}

    archives = files.read_manifest(spark, folder).select("file")
    return batches.map_batches(
        archives, lambda rows: _to_column_batches(read(rows)), _RECORDS_SCHEMA
    )


def fetch_records(captures: DataFrame, folder: str) -> DataFrame:
    """Like ``read_records``, but read only the given ``file``, ``offset`` and ``length`` ranges."""
    uri = qualify_path(captures.sparkSession, folder)

    def fetch(rows: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file, offset, length in batches.iter_rows(rows):
            yield from _iter_records(
                files.read_file(uri, file, offset, length), file, offset
            )

    byte_ranges = captures.select("file", "offset", "length")
    return batches.map_batches(
        byte_ranges, lambda rows: _to_column_batches(fetch(rows)), _RECORDS_SCHEMA
    )


def _to_column_batches(records: Iterator[dict]) -> Iterator[batches.Columns]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["length"] + len(record["payload"] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield {name: [row[name] for row in buffer] for name in _RECORD_FIELDS}
            buffer, buffered_bytes = [], 0
    yield {name: [row[name] for row in buffer] for name in _RECORD_FIELDS}


def _iter_records(content: bytes, file: str, base_offset: int = 0) -> Iterator[dict]:
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        end = start
        while not decompressor.eof:
            compressed = content[end : end + _READ_BYTES]
            if not compressed:
                raise ValueError(f"{file} ends in the middle of a record")
            chunks.append(decompressor.decompress(compressed))
            end += len(compressed) - len(decompressor.unused_data)
        location = {"file": file, "offset": base_offset + start, "length": end - start}
        yield _parse_record(b"".join(chunks)) | location
        start = end


def _parse_record(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": get_int_field("WARC-Page-ID"),
        "url": fields.get("WARC-Target-URI"),
        "fetched_at": datetime.fromisoformat(fields["WARC-Date"].removesuffix("Z")),
        "record_type": fields["WARC-Type"],
        "refers_to": get_int_field("WARC-Refers-To-Page-ID"),
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
