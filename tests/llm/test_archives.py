"""Tests for WARC archives and their capture index."""

import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest

from stayput.llm import queries
from stayput.llm.capture_index import CaptureIndex, url_key
from stayput.llm.duckdb_sql import ARCHIVED_RECORDS_SQL
from stayput.llm.warc import read_records, write_archives
from stayput.session import session_conf, create_small_df
from tests.llm.corpus import SCHEMAS, generate_text, run_sql, with_conflicting_columns
from tests.support import (
    NO_BROADCAST,
    assert_tables_equal,
    get_dirty_data_dir,
    collect_sorted_tuples,
)

NOON = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)
LARGE, SMALL = "é" * 50, "x" * 99
PAGES = [
    (9, "https://example.org/late", LARGE),
    (3, "http://www.example.org/first", LARGE),
    (None, "https://news.example.org/no-id", LARGE),
    (4, "https://example.net/a", SMALL),
    (5, "https://example.net/a#again", SMALL),
    (5, "https://example.net/a#again", SMALL),
    (6, None, None),
    (
        0,
        "https://example.com/ü \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (7, "https://example.com/long", generate_text(0, 300_000)),
    *[
        (100 + number, "https://busy.example.com/", f"capture {number}")
        for number in range(40)
    ],
]


def pages(spark, rows):
    return with_conflicting_columns(create_small_df(spark, rows, SCHEMAS["pages"]))


def create_urls_df(spark, *urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("odd name%20")
    with session_conf(spark, NO_BROADCAST):
        captures_df = write_archives(
            pages(spark, PAGES), f"{base_dir}/warc", NOON, archive_bytes=2_000
        )
    return base_dir, CaptureIndex.build(
        captures_df, f"{base_dir}/index", block_captures=4
    )


def test_url_key_reverses_host_and_normalizes_url(spark):
    expected_keys = {
        "https://user@WWW.Example.org:443/A?b=C#d": "org,example)/A?b=C",
        "http://a.b.example.org.:8080?q": "org,example,b,a:8080)/?q",
        "example.org": "org,example)/",
        None: ")/",
    }
    assert (
        dict(
            collect_sorted_tuples(
                create_urls_df(spark, *expected_keys).select(
                    "url", url_key("url").alias("key")
                )
            )
        )
        == expected_keys
    )


def test_all_pages_round_trip_through_index(spark, archived):
    base_dir, index = archived

    def build_expected_record(page_id, url, html):
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 3
        record_fields = (
            ("revisit", 3, None) if is_revisit else ("response", None, html or "")
        )
        return (
            page_id,
            url,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    records_df = read_records(index.find(pages(spark, PAGES)), f"{base_dir}/warc")
    actual = collect_sorted_tuples(
        records_df,
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "html",
    )
    assert sorted(actual, key=str) == sorted(
        (build_expected_record(*page) for page in PAGES), key=str
    )


def test_read_pages_restores_html(spark, archived):
    base_dir, index = archived
    restored = collect_sorted_tuples(
        index.read_pages(pages(spark, PAGES), f"{base_dir}/warc")
    )
    assert sorted(restored, key=str) == sorted(
        ((page_id, url, html or "") for page_id, url, html in PAGES), key=str
    )
    assert index.read_pages(create_urls_df(spark), f"{base_dir}/warc").isEmpty()


def test_revisit_resolves_to_response_with_different_url(spark, tmp_path):
    originals = [
        (page_id, url, generate_text(page_id))
        for page_id, url in enumerate([None, "http://Bücher.example/😀 100%25\r\n"])
    ]
    duplicates = [
        (10 + page_id, f"https://mirror.example/{page_id}", html)
        for page_id, _, html in originals
    ]
    captures_df = write_archives(
        pages(spark, originals + duplicates), f"{tmp_path}/warc", NOON
    )
    index = CaptureIndex.build(captures_df, f"{tmp_path}/index")
    assert (
        collect_sorted_tuples(
            index.read_pages(
                create_urls_df(spark, "mirror.example"), f"{tmp_path}/warc", prefix=True
            )
        )
        == duplicates
    )


def test_lookups_by_url_and_by_prefix(spark, archived):
    index = CaptureIndex(spark, archived[1].folder)
    exact_matches_df = index.find(
        create_urls_df(
            spark,
            "example.net/a",
            "http://example.net/a",
            "example.net/b",
            "a.aaa",
            "z.zzz",
        )
    )
    assert collect_sorted_tuples(exact_matches_df, "page_id") == [(4,), (5,), (5,)]
    prefix_matches_df = index.find(
        create_urls_df(spark, "example.org", "example.org/f", "busy.example.com"),
        prefix=True,
    )
    assert collect_sorted_tuples(prefix_matches_df, "page_id") == [
        (3,),
        (9,),
        *[(100 + number,) for number in range(40)],
    ]


def test_archives_parse_as_standard_gzipped_warc(archived):
    headers = []
    for path in (archived[0] / "warc").glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            raw_header, _, remaining = remaining.partition(b"\r\n\r\n")
            headers.append(
                dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode("ascii")))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    capture_headers = [
        header for header in headers if header["WARC-Type"] != "warcinfo"
    ]
    assert (
        len(capture_headers) == len(PAGES) and len(headers) - len(capture_headers) > 4
    )
    (original_record_id,) = (
        header["WARC-Record-ID"] for header in headers if header.get("Page-ID") == "3"
    )
    assert [
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == [original_record_id] * 2


def test_corrupt_index_block_fails_only_lookups_that_read_it(spark, tmp_path):
    pages_df = pages(
        spark,
        [
            (page_id, f"https://example.org/{page_id}", generate_text(page_id))
            for page_id in range(10)
        ],
    ).coalesce(1)
    index = CaptureIndex.build(
        write_archives(pages_df, f"{tmp_path}/warc", NOON),
        f"{tmp_path}/index",
        block_captures=2,
    )
    (shard,) = (
        path
        for path in tmp_path.glob("index/*.gz")
        if b"org/0" in gzip.decompress(path.read_bytes())
    )
    # Deliberately corrupt the first block.
    shard.write_bytes(bytes(20) + shard.read_bytes()[20:])
    assert collect_sorted_tuples(
        read_records(
            index.find(create_urls_df(spark, "example.org/9")), f"{tmp_path}/warc"
        ),
        "html",
    ) == [(generate_text(9),)]
    with pytest.raises(Exception, match="decompressing"):
        index.find(create_urls_df(spark, "example.org/0")).collect()


def test_archive_round_trip_matches_reference_sql(spark):
    assert_tables_equal(
        queries.archive_round_trip(spark, get_dirty_data_dir()),
        run_sql(get_dirty_data_dir(), ARCHIVED_RECORDS_SQL),
    )
