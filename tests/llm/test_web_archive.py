"""Round trip of made-up pages through WARC archives and their index."""

from __future__ import annotations

import gzip
import hashlib
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendlens.llm import web_archive
from spendlens.llm.web_archive import archive_pages, find_captures, look_up, url_key

SCHEMA = "page_id long, url string, html string, offset string"


@pytest.fixture(scope="module")
def pages():
    copy, short = "<p>é copied</p>" * 20, "<p>short</p>"
    rows = [(i, f"https://h{i % 7}.example.com/{'same' if i % 3 == 0 else i}?q#x{i}", copy if i % 5 == 0 else f"<p>{i}</p>" * i, "x") for i in range(300, 0, -1)]
    rows += [(400 + i, "http://hot.example.com/", short, "x") for i in range(50)]
    rows += [(500, None, None, None), (501, "", "", None), (502, "no scheme\r\nWARC-Type: x", "x\r\n\r\ny" * 30, None), (503, "http://a.b/", "z" * 300_000, None), (None, "http://a.b/", copy, None)]
    return rows


@pytest.fixture(scope="module", params=[7, 2000])
def archive(spark, pages, request):
    folder = tempfile.mkdtemp()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(web_archive, "BLOCK_LINES", request.param)
        patch.setattr(web_archive, "ARCHIVE_BYTES", 20_000)
        archive_pages(spark.createDataFrame(pages, SCHEMA).repartition(5), folder, "2026-01-01T00:00:00Z")
    return folder


def test_every_page_comes_back(spark, pages, archive):
    payload = lambda html: (html or "").encode()
    first: dict = {}
    for i, _, html, _ in pages:
        if i is not None and len(payload(html)) >= 100:
            first[payload(html)] = min(i, first.get(payload(html), i))
    expected = Counter()
    for i, _, html, _ in pages:
        refers = first.get(payload(html), i)
        refers = None if refers == i else refers
        expected[i, "response" if refers is None else "revisit", refers, len(payload(html)), hashlib.sha256(payload(html)).hexdigest(), (html or "") if refers is None else None] += 1
    found = look_up(spark.createDataFrame(pages, SCHEMA), archive).drop("url").collect()
    assert Counter(map(tuple, found)) == expected


def test_only_wanted_addresses_are_found(spark, pages, archive):
    wanted = ["http://hot.example.com/#top", "HTTPS://H3.example.com/same?q", "http://nowhere.example.com/", "http://hot.example.com/"]
    keys = {"http://hot.example.com/": 50, "https://h3.example.com/same?q": sum(i % 3 == 0 and i % 7 == 3 for i in range(1, 301))}
    found = find_captures(spark.createDataFrame([(u,) for u in wanted], "url string"), archive).collect()
    assert len(found) == sum(keys.values())


def test_archives_are_plain_warc_files(pages, archive):
    texts = [gzip.decompress(path.read_bytes()) for path in Path(archive, "archives").glob("*.warc.gz")]
    assert sum(text.count(b"\r\nWARC-Record-ID: <urn:page:") for text in texts) == len(pages)
    assert all(text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n") for text in texts)


def test_url_keys(spark):
    urls = {"https://www.Example.com:80/a?b#c": "com:80,example,www)/a?b", "http://u@x.org": "org,x)", "/only/path": ")/only/path", None: "", "": ""}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_key(F.col("url")).alias("key")).collect()
    assert {r.url: r.key for r in rows} == urls


def test_no_pages(spark):
    folder, pages = tempfile.mkdtemp(), spark.createDataFrame([], SCHEMA)
    archive_pages(pages, folder, "2026-01-01T00:00:00Z")
    assert look_up(pages, folder).count() == 0
