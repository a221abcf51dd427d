"""Corpus jobs over web pages."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile
from collections import Counter

import pytest

from kilnwise.llm import url_filter, web_archive

PAGES = "page_id long, url string, html string, lang string"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a.example/x", "<p>one", None), (2, "http://b.example/y?q", "<p>one", "en"), (3, None, None, None), (4, "no address", "", "en"),
            (5, "https://CASINO.example:80#f", "é" * 70_000, "fr"), (None, "http://c.example/\r\nz", "<p>one", None), (2, "http://b.example/y?q", "<p>one", "en")]
    return spark.createDataFrame(rows, PAGES).repartition(2).cache()


def test_archive_round_trip(pages):
    packages = web_archive.write_packages(pages)
    got = web_archive.read_records(packages).collect()

    def digest(html):
        return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()

    one, none = digest("<p>one"), digest("")
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == Counter([
        (1, 6, one, "revisit", 2), (2, 6, one, "response", None), (2, 6, one, "response", None), (None, 6, one, "revisit", 2),
        (3, 0, none, "revisit", 4), (4, 0, none, "response", None), (5, 140_000, digest("é" * 70_000), "response", None)])
    (five,) = web_archive.read_records(packages, [5], with_payload=True).collect()
    assert five.payload.decode() == "é" * 70_000
    assert web_archive.read_records(web_archive.write_packages(pages.limit(0))).count() == 0


def test_package_reads_zip64_directories():
    wide = io.BytesIO()
    with zipfile.ZipFile(wide, "w") as z:
        for i in range(65_600):
            z.writestr(f"m{i}", str(i))
    package = web_archive.Package(wide, len(wide.getvalue()))
    assert len(package.members) == 65_600 and package.read("m65599") == b"65599" and package.read("m12345", 2, 2) == b"34"


def test_rules_and_words_judge_addresses(spark):
    # Invented sites; the seed word "casino" marks the bad ones.
    urls = [f"http://{h}.example.com/{p}/" for h in ("luckycasino", "luckyspins", "gardennews", "dailynews") for p in ("en", "de") for _ in range(5)]
    urls += ["http://x.net/en/a", "http://www.example.net/en/a?b", "http://EXAMPLE.com/de/", "http://notnet/", None, "plain"]
    text = "lucky spins garden news daily casino " * 20
    pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [url_filter.parse_rule(r) for r in ("block net/", "allow example.net/en/", "block example.com/de/")]
    got = {r.page_id: r for r in url_filter.judge_pages(pages, rules).collect()}
    assert len(got) == len(urls)
    assert (got[0].verdict, got[20].verdict, got[20].rule) == ("block", "allow", None)
    assert [(got[i].rule, got[i].verdict) for i in range(40, 44)] == [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), (None, "allow")]
    assert (got[42].host, got[42].path, got[44].host, got[45].path) == ("example.com", "/de/", "", "")
    assert url_filter.judge_pages(pages.limit(0), rules).count() == 0


def test_names_split_into_their_most_probable_words():
    found = [(0, 3, 50), (0, 5, 40), (3, 2, 30), (5, 4, 40)]
    assert url_filter.split_name("thosecats", found, 1000) == ["those", "cats"]
