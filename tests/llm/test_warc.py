"""Test WARC archives and their capture index. All test pages and URLs are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime, timezone
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from frostbay.llm import queries
from frostbay.llm.archive_files import SharedFolder
from frostbay.llm.capture_index import url_key
from frostbay.llm.tables import SCHEMAS
from frostbay.llm.warc import read_sites, read_urls, with_payloads, write_archive
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import make_df, sort_rows, generate_text, run_reference_sql

BODY = "é" * 50
PAGES = [
    (5, "http://a.example.org/copy", BODY),
    (3, "https://www.example.org/first", BODY),
    (3, "https://www.example.org/first", BODY),
    (None, "http://example.org/no-id", BODY),
    (6, "http://example.org/short", "x" * 99),
    (7, "http://example.org/short#again", "x" * 99),
    (8, None, None),
    (9, "", ""),
    (10, "http://example.net/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (11, "http://example.net/" + "long" * 500, generate_text("long", 400_000)),
    (12, "not a url: 汉字😀", "<p>"),
    *[(100 + n, "http://hot.example.com/", f"<p>{n}</p>") for n in range(200)],
    *[(400 + n, f"http://example-{n % 7}.com/{n}", f"<p>{n}</p>") for n in range(200)],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warc") / "an archive")
    conflicting_columns = dict.fromkeys(
        ["digest", "original", "key", "payload", "uri"], lit("extra")
    )
    pages_df = make_df(spark, SCHEMAS["pages"], PAGES).withColumns(conflicting_columns)
    capture_time = datetime(2026, 1, 2, tzinfo=timezone.utc)
    write_archive(pages_df, path, capture_time, max_file_bytes=20_000, block_lines=7)
    return path


def test_archive_returns_each_page_once_and_deduplicates_payloads(spark, archive):
    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", None, 3)
            if page_id in (5, None)
            else ("response", payload, None)
        )
        return page_id, len(payload), sha256(payload).hexdigest(), *record_fields

    records_df = read_urls(make_df(spark, SCHEMAS["pages"], PAGES), archive)
    columns = (
        "page_id payload_bytes payload_digest record_type payload refers_to".split()
    )
    assert rows_of(records_df, *columns) == sort_rows(
        build_expected_row(page_id, html) for page_id, _, html in PAGES
    )


def test_revisit_resolves_payload_from_unrequested_response(spark, archive):
    records_df = read_urls(
        make_df(spark, SCHEMAS["pages"], [PAGES[0], PAGES[10]]), archive
    )
    assert rows_of(
        with_payloads(records_df, archive), "page_id", "record_type", "payload"
    ) == [
        (5, "revisit", BODY.encode()),
        (12, "response", b"<p>"),
    ]


def test_files_parse_as_warc_with_sequential_reader(archive):
    records = []
    files = list(Path(archive, "records").iterdir())
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = iter(
                    lambda: stream.readline().decode().removesuffix("\r\n"), ""
                )
                headers = dict(line.split(": ", 1) for line in lines)
                block = stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert block.startswith(b"HTTP/1.1 200 OK\r\n")
                records.append(headers)
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    referenced_ids = [
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    ]
    assert len(files) > 3 and len(records) == len(PAGES)
    assert len(referenced_ids) == 2 and response_ids.issuperset(referenced_ids)
    assert {record["WARC-Date"] for record in records} == {"2026-01-02T00:00:00Z"}


def test_hot_url_and_site_lookups_return_only_matching_pages(spark, archive):
    urls = [
        ("HTTPS://hot.example.com:443",),
        ("http://absent.example.com/",),
        ("http://zz/",),
    ]
    url_records_df = read_urls(make_df(spark, "url string", urls), archive)
    assert rows_of(url_records_df, "page_id") == [(100 + n,) for n in range(200)]
    site_records_df = read_sites(
        make_df(spark, "host string", [("example.org",), ("example.co",)]), archive
    )
    assert rows_of(site_records_df, "page_id") == [
        (None,),
        (3,),
        (3,),
        (5,),
        (6,),
        (7,),
    ]


def test_site_lookup_returns_each_page_once_on_any_port(spark, out):
    hosts = [
        "example.org",
        "example.org:8080",
        "s.example.org:81",
        "example2.org",
        "example-a.org",
    ]
    pages = [(n, f"http://{host}/b", "<p>") for n, host in enumerate(hosts)]
    write_archive(make_df(spark, SCHEMAS["pages"], pages), out)
    site_records_df = read_sites(
        make_df(spark, "host string", [("example.org",), ("s.example.org",)]), out
    )
    assert rows_of(site_records_df, "page_id") == [(0,), (1,), (2,)]


def test_lookup_skips_index_blocks_that_cannot_match(spark, out):
    pages = [(n, f"http://example.org/{n:04}", "<p>") for n in range(2000)]
    write_archive(make_df(spark, SCHEMAS["pages"], pages), out, block_lines=10)
    # Deliberately corrupt the first block of every index file so that reading it would fail.
    for file in Path(out, "index").glob("*.index.gz"):
        file.write_bytes(b"broken" + file.read_bytes()[6:])
    last_page_df = read_urls(make_df(spark, SCHEMAS["pages"], pages[-1:]), out)
    assert rows_of(last_page_df, "page_id") == [(1999,)]


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "http://www.Example.org:80/a/?z=1&b=2#top": "org,example)/a?b=2&z=1",
        "https://me@blog.example.org.:8443": "org,example,blog:8443)/",
        "example.org?q": "org,example)/?q",
        None: ")/",
    }
    keys_df = make_df(spark, "url string", zip(expected_keys)).select(
        "url", url_key(col("url"))
    )
    assert dict(keys_df.collect()) == expected_keys


def test_file_writes_are_idempotent_and_atomic(spark, out):
    folder = SharedFolder.of(spark, out)
    for _ in range(2):
        with folder.create(".gz") as file:
            file.append(b"content")
    with pytest.raises(OSError), folder.create(".gz") as partial_file:
        partial_file.append(b"half")
        raise OSError("the executor is gone")
    assert [path.name for path in Path(out).glob("*.gz")] == [file.name]


def test_lookup_in_empty_archive_returns_no_rows(spark, out):
    write_archive(make_df(spark, SCHEMAS["pages"], []), out)
    assert (
        read_urls(
            make_df(spark, "url string", [("http://example.org",)]), out
        ).collect()
        == []
    )


def test_sample_pages_match_reference_sql(spark, sample_dir):
    records_df = queries.archived_pages(spark, sample_dir)
    assert_same_rows(records_df, run_reference_sql(sample_dir, "archived_pages"))
