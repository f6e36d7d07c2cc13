"""Tests for WARC archives and their index: round trips, file format and selective reads."""

import gzip

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.helpers import collect_rows, table, utc
from tests.llm.corpus import LONG_TEXT, PAGES_SCHEMA, with_extra_columns
from vacantia.llm import warc
from vacantia.llm.urls import url_key


def read_captures_by_url(spark, archive_dir, *urls):
    urls_df = table(spark, "url string", [(url,) for url in urls])
    return warc.read_captures(
        warc.find_captures(urls_df, str(archive_dir)), str(archive_dir)
    )


def test_url_keys(spark):
    cases = {
        "https://www.Example.org:443/About/?b=2&a=1#top": "org,example)/about?a=1&b=2",
        "http://user@blog.example.org:8080": "org,example,blog:8080)/",
        "http://[::1]/x": "[::1])/x",
        "example.org/a": "org,example)/a",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in cases])
    assert dict(collect_rows(urls_df, "url", url_key(F.col("url")))) == cases


def test_revisits_refer_to_min_id_and_edge_case_rows_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    delimiter_html = "\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (n, f"http://a.org/{n}", html)
        for n, html in [(9, large_html), (3, large_html), (4, small_html)]
    ]
    rows += [
        (5, "http://a.org/4", small_html),
        (6, None, None),
        (7, "a b\r\nc é", delimiter_html),
    ]
    rows += [(8, "", LONG_TEXT), (None, "http://b.org", large_html), rows[0]]
    pages_df = with_extra_columns(
        table(spark, PAGES_SCHEMA, rows).repartition(3), "payload", "key", "original"
    )
    warc.write_archive(pages_df, str(tmp_path))

    records_df = warc.read_captures(
        warc.find_captures(pages_df, str(tmp_path)), str(tmp_path)
    )
    expected = [
        (
            n,
            url,
            *(("revisit", 3) if n == 9 else ("response", None)),
            (html or "").encode(),
        )
        for n, url, html in rows
    ]
    assert sorted(collect_rows(records_df), key=repr) == sorted(expected, key=repr)
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))


def test_writes_standard_warc_files(spark, tmp_path):
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, "http://a.org/é", "x" * 100) for n in (1, 2)]
    ).coalesce(1)
    warc.write_archive(pages_df, str(tmp_path), captured_at=utc("2026-01-02 03:04:05"))
    (file,) = tmp_path.glob("records/*.warc.gz")
    parts = gzip.decompress(file.read_bytes()).split(b"WARC/1.1\r\n")[1:]
    info, response, revisit = (
        warc.parse_record(b"WARC/1.1\r\n" + part) for part in parts
    )
    assert info[0]["WARC-Type"] == "warcinfo"
    assert response[0]["WARC-Target-URI"] == "http://a.org/%C3%A9"
    assert response[0]["WARC-Date"] == "2026-01-02T03:04:05Z"
    assert revisit[0]["WARC-Refers-To"] == response[0]["WARC-Record-ID"]
    assert response[1] == revisit[1] + b"x" * 100


def test_hot_url_and_payload_span_blocks_and_shards(spark, tmp_path, either_path):
    rows = [
        (n, f"http://a.org/{n if n % 3 else 'hot'}", f"{n % 40:0100}")
        for n in range(300)
    ]
    warc.write_archive(
        table(spark, PAGES_SCHEMA, rows), str(tmp_path), entries_per_block=7
    )
    urls = [
        "https://www.A.org/hot/",
        *(f"http://a.org/{path}" for path in ("hot", 41, 410)),
        "z",
    ]
    actual = sorted(
        collect_rows(
            read_captures_by_url(spark, tmp_path, *urls),
            "page_id",
            "refers_to",
            "payload",
        )
    )
    assert actual == [
        (n, n % 40 if n >= 40 else None, html.encode())
        for n, _, html in rows
        if n % 3 == 0 or n == 41
    ]


def test_domain_lookup_includes_subdomains_and_excludes_similar_domains(
    spark, tmp_path
):
    matching_hosts = [
        "site.org",
        "www.site.org",
        "blog.site.org",
        "a.b.site.org",
        "site.org:8080",
    ]
    hosts = [
        *matching_hosts,
        "site-two.org",
        "sites.org",
        "mysite.org",
        "site.org.uk",
        "site.com",
        "",
    ]
    rows = [
        (n, f"http://{hosts[n // 20]}/{n}", f"page {n}") for n in range(20 * len(hosts))
    ]
    warc.write_archive(
        table(spark, PAGES_SCHEMA, rows), str(tmp_path), entries_per_block=7
    )
    lookup_rows = [
        ("site.org",),
        ("https://blog.site.org/x",),
        ("absent.org",),
        (None,),
    ]
    captures_df = warc.find_domain_captures(
        table(spark, "url string", lookup_rows), str(tmp_path)
    )
    pages_df = warc.read_captures(captures_df, str(tmp_path))
    assert sorted(collect_rows(pages_df, "page_id", "payload")) == [
        (n, b"page %d" % n) for n in range(100)
    ]


def test_lookup_reads_only_matching_block_and_record(spark, tmp_path):
    rows = [(n, f"http://a.org/{n:03}", f"page {n}") for n in range(400)]
    warc.write_archive(
        table(spark, PAGES_SCHEMA, rows).coalesce(1), str(tmp_path), entries_per_block=2
    )
    # Deliberately corrupt the second half of every archive and index file.
    for file in [*tmp_path.glob("records/*"), *tmp_path.glob("index/*.cdxj.gz")]:
        content = file.read_bytes()
        file.write_bytes(content[: len(content) // 2].ljust(len(content), b"\0"))
    assert collect_rows(
        read_captures_by_url(spark, tmp_path, "http://a.org/000"), "payload"
    ) == [(b"page 0",)]
    with pytest.raises(PythonException, match="decompressing"):
        read_captures_by_url(spark, tmp_path, "http://a.org/399").collect()
