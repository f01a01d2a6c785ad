"""Writes pages as WARC 1.1 archives (ISO 28500), one gzip member per record, and reads records by byte range."""

import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.llm.blobs import MemberReader, MemberWriter
from stayput.llm.rows import map_rows
from stayput.llm.texts import as_text
from stayput.operators.lookup import lookup_join
from stayput.session import materialized
from stayput.sources.files import Folder

ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Reads are partitioned into ranges of 2 ** ID_RANGE_BITS bytes per archive to improve locality.
ID_RANGE_BITS = 18

CAPTURE_FIELDS = "page_id long, url string, archive string, offset long, length long"
RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,"
    " html string, archive string, offset long, refers_to_url string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the record locations.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest non-null ID is written as a response and the others as revisits. Duplicate
    rows produce duplicate records. A null URL is written as ``about:blank``. Other columns are ignored. Records are
    never split: an archive rolls over after the record that reaches ``archive_bytes``. Empty input writes no archive.

    Only archives referenced by the returned captures are valid output. Pages are not shuffled as long as the
    duplicate digests fit in a broadcast; otherwise the most frequent digests are salted.
    """
    payload = as_text("html").cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    page = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = materialized(
        df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page).alias("first"), F.count("*").alias("n"))
        .filter("n > 1 AND first IS NOT NULL")
        .select(
            "digest",
            F.col("first.page_id").alias("original_id"),
            F.col("first.url").alias("original_url"),
        )
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_pages, Folder(pages.sparkSession, folder).path, date, archive_bytes
    )
    return materialized(
        map_rows(
            lookup_join(df, originals, ["digest"]), write_partition, CAPTURE_FIELDS
        )
    )


def read_records(captures: DataFrame, folder: str, with_html: bool = True) -> DataFrame:
    """Read and parse the WARC record for each capture, using one range read per record.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload. For responses, both are computed
    from the payload and validated against the headers. For revisits, ``html`` is null, and ``refers_to`` and
    ``refers_to_url`` hold the page ID and URL of the original response.
    """
    locations = captures.select("url", "archive", "offset", "length")
    partitioned = locations.repartition(
        "archive", F.shiftright("offset", ID_RANGE_BITS)
    )
    read_partition = partial(
        _read_captures, Folder(captures.sparkSession, folder).path, with_html
    )
    return map_rows(
        partitioned.sortWithinPartitions("archive", "offset"),
        read_partition,
        RECORD_FIELDS,
    )


def _serialize_message(
    start_line: str, fields: Mapping[str, Any], body: bytes
) -> bytes:
    """Serialize a message in the format shared by WARC and HTTP, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode() + body


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record(fields: Mapping[str, Any], block: bytes) -> bytes:
    return _serialize_message(
        "WARC/1.1", {**fields, "Content-Length": len(block)}, block + b"\r\n\r\n"
    )


def _record_id(*key_parts: Any) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode the URL so it cannot terminate a header line."""
    return quote(url, safe=string.punctuation) if url else NO_URL


def _build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    is_revisit = page["original_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            date, page["page_id"], page["url"], page["digest"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, page["original_id"], page["original_url"], page["digest"]
            ),
            "WARC-Refers-To-Target-URI": _sanitize_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["original_id"],
        }
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    return _record(
        fields,
        _serialize_message(
            "HTTP/1.1 200 OK", headers, b"" if is_revisit else page["payload"]
        ),
    )


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
    }
    block = b"software: stayput\r\nformat: WARC File Format 1.1\r\n"
    return _record({**fields, "Content-Type": "application/warc-fields"}, block)


def _write_pages(
    folder: str, date: str, archive_bytes: int, pages: Iterator[dict]
) -> Iterator[tuple]:
    for first_page in pages:
        with closing(MemberWriter(folder, ".warc.gz")) as archive:
            archive.append(_build_warcinfo_record(archive.name, date))
            for page in chain([first_page], pages):
                yield page["page_id"], page["url"], archive.name, *archive.append(
                    _build_page_record(page, date)
                )
                if archive.size >= archive_bytes:
                    break


def _read_captures(
    folder: str, with_html: bool, captures: Iterator[dict]
) -> Iterator[tuple]:
    with closing(MemberReader(folder)) as reader:
        for capture in captures:
            location = capture["archive"], capture["offset"]
            fields, body = _parse_message(reader.read(*location, capture["length"]))
            headers, payload = _parse_message(body[: int(fields["Content-Length"])])
            size, digest = int(headers["Content-Length"]), fields[
                "WARC-Payload-Digest"
            ].removeprefix("sha256:")
            is_response = fields["WARC-Type"] == "response"
            if is_response and (size, digest) != (
                len(payload),
                hashlib.sha256(payload).hexdigest(),
            ):
                raise ValueError(
                    f"the payload at byte {location[1]} of {location[0]} does not match its digest"
                )
            ids = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
            page_id, refers_to = (value and int(value) for value in ids)
            html = payload.decode() if with_html and is_response else None
            refers_to_url = fields.get("WARC-Refers-To-Target-URI")
            yield page_id, capture["url"], fields[
                "WARC-Type"
            ], refers_to, size, digest, html, *location, refers_to_url
