"""Tests for WARC archives. All pages and URLs are synthetic."""

import gzip
import io
from collections import Counter
from hashlib import sha1

import duckdb
import pytest

from roadloom.llm import capture_index
from roadloom.llm.capture_index import to_target_uri, to_surt_key
from roadloom.llm.warc import (
    PAGE_PAYLOADS_SQL,
    WarcArchive,
    build_payload_report,
    read_warc_files,
    warc_round_trip,
)
from roadloom.llm.warc_records import decompress, parse_records
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (n, f"https://site{n % 7}.example.org/{n}", generate_text(n, 20))
        for n in range(100, 300)
    ),
    *((n, "http://example.net/hot", generate_text(n, 5)) for n in range(300, 450)),
    (1, "http://example.com/a", LARGE),
    (3, "http://www.example.com/b?x=1", LARGE),
    (2, "http://example.com:8080/c", LARGE),
    (None, "http://example.community/d", LARGE),
    (4, "http://example.net/small", SMALL),
    (5, "http://example.net/small#again", SMALL),
    (6, None, None),
    (7, "http://example.net/ü  b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00"),
    (8, f"http://example.net/{'long' * 500}", generate_text("long", 200_000)),
    *[(9, "http://example.net/twice", "y" * 2_000)] * 2,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("web") / "an archive"


@pytest.fixture(scope="module")
def archive(spark, folder):
    warc_archive = WarcArchive(spark, str(folder))
    warc_archive.write(
        create_documents_df(spark, PAGES, SCHEMA), file_bytes=20_000, lines_per_block=8
    )
    return warc_archive


def test_url_lookup_returns_every_page_intact(spark, archive):
    pages = archive.pages(
        archive.index.find(create_documents_df(spark, PAGES, SCHEMA))
    ).collect()
    assert Counter((row.page_id, row.html) for row in pages) == Counter(
        (page_id, html or "") for page_id, _, html in PAGES
    )


def test_large_duplicates_become_revisit_records_referencing_max_page_id(archive):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 3) if page_id in (1, 2, None) else ("response", None)
        )
        expected[
            page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference
        ] += 1
    assert (
        Counter(
            map(
                tuple,
                build_payload_report(archive.records(archive.index.all())).collect(),
            )
        )
        == expected
    )


def test_index_lookup_returns_only_matching_keys(spark, archive):
    urls = [
        "HTTPS://example.com/b/?x=1",
        "http://example.org/absent",
        "site0.example.org/14",
        "example.net/hot",
        "zzz",
    ]
    captures = archive.index.find(
        spark.createDataFrame(zip(urls), "url string")
    ).collect()
    assert Counter(row.url for row in captures) == {
        "http://www.example.com/b?x=1": 1,
        "http://example.net/hot": 150,
    }
    hosts_df = spark.createDataFrame(
        zip(["example.com", "example.org", "site1.example.org", None]), "host string"
    )
    assert archive.index.find_sites(hosts_df).count() == 3 + 200


def test_index_lookup_reads_only_one_block(tmp_path, monkeypatch):
    lines = [f"org,example)/{n:04d} 19700101000000 {{}}" for n in range(1_000)]
    (shard,) = capture_index._write_shard(
        tmp_path.as_uri(), 10, ({"line": line} for line in lines)
    )
    blocks_read = []
    monkeypatch.setattr(
        capture_index,
        "decompress",
        lambda member: blocks_read.append(member) or decompress(member),
    )
    file_uris = [(tmp_path / shard[name]).as_uri() for name in ("blocks", "directory")]
    assert list(capture_index._search_shard(*file_uris, ["org,example)/0555 "])) == [
        lines[555]
    ]
    assert len(blocks_read) == 1


def test_warc_files_are_readable_without_index(archive, folder):
    (folder / "warc" / "left-by-a-lost-executor.warc.gz").write_bytes(b"cut off")
    assert Counter(
        row.page_id for row in read_warc_files(archive.files()).collect()
    ) == Counter(page_id for page_id, *_ in PAGES)
    file_contents = [
        gzip.decompress(path.read_bytes())
        for path in folder.glob("warc/[0-9a-f]*.warc.gz")
    ]
    assert len(file_contents) > 4 and all(
        data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in file_contents
    )
    with pytest.raises(ValueError, match="doesn't end"):
        list(parse_records(io.BytesIO(file_contents[0][:-10])))


def test_write_raises_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        archive.write(create_documents_df(spark, [], SCHEMA))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    empty_archive = WarcArchive(spark, str(tmp_path))
    empty_archive.write(create_documents_df(spark, [], SCHEMA))
    assert empty_archive.records(empty_archive.index.all()).collect() == []


def test_surt_key_reverses_host_and_canonicalises_url(spark):
    expected_keys = {
        "https://user@www.Example.org:443/A/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org./a b/": "org,example)/a%20b",
        "http://[::1]/": "[::1])/",
        None: "about:blank)/",
    }
    keys_df = spark.createDataFrame(zip(expected_keys), "url string").select(
        "url", to_surt_key(to_target_uri("url"))
    )
    assert dict(keys_df.collect()) == expected_keys


def test_round_trip_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/pages.parquet").create_view("pages")
        assert_same_rows(
            warc_round_trip(spark, small_dir),
            connection.sql(PAGE_PAYLOADS_SQL).to_arrow_table(),
        )
