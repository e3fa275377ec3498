"""WARC archives and URL rules on small made-up pages."""

import hashlib
import io
import re

import numpy as np
import pyarrow as pa
import zstandard

from ludorank.llm import url_filter, warc

PAGES = "page_id bigint, url string, html string, path string, digest string"


def test_archives_give_every_page_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    long = "é" * 80
    pages = [(i, f"http://a.example/{i}", long if i % 3 == 0 else f"page {i}" * i) for i in range(1, 60)]
    pages += [(100, None, None), (101, "http://x/\r\nWARC-Type: fake", "short"), (102, "u", "short"), (103, "u", "a\r\n\r\nb" * 40)]
    df = spark.createDataFrame([(i, u, h, "p", "d") for i, u, h in pages], PAGES)
    index = warc.write_archives(df, f"file://{scratch}/archive")
    got = {r.page_id: r for r in warc.archive_summary(warc.read_archives(index)).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        first = min(j for j, _, h in pages if h == html)
        again = len(payload) >= 100 and first != i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", first) if again else ("response", None))
    # Any Zstandard reader unpacks a bundle from end to end, skipping the seek table.
    path = index.select("path").first()[0].removeprefix("file://")
    with open(path, "rb") as f:
        whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert whole.startswith(b"WARC/1.1\r\n")


def test_revisits_name_their_profile_and_record():
    first, again = (warc.make_record(page, "http://a.example/", b"same", "abc", to) for page, to in ((1, None), (2, 1)))
    field = lambda record, name: dict(line.split(b": ", 1) for line in record.partition(b"\r\n\r\n")[0].split(b"\r\n")[1:]).get(name)
    assert field(again, b"WARC-Refers-To") == field(first, b"WARC-Record-ID")
    assert field(again, b"WARC-Profile").endswith(b"/revisit/identical-payload-digest") and field(first, b"WARC-Profile") is None
    assert field(warc.make_record(1, None, b"other", "def", None), b"WARC-Record-ID") != field(first, b"WARC-Record-ID")


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], PAGES)
    assert warc.read_archives(warc.write_archives(none, f"file://{scratch}/archive")).count() == 0
    assert url_filter.judge_urls(none).count() == 0


def test_wildcards_match_like_regular_expressions():
    patterns = ["org/**", "*.org/**", "*spam*", "*spam*/**", "a*b", "ab**", "", "*", "**", "x" * 70 + "*z"]
    texts = ["", "org/", "x.org/a", "com/x.org/a", "a.spam.b/q/r", "spam", "aXb", "a/b", "ab/c/d", "xorg/", "x" * 70 + "yyz"]
    plain = [re.compile("(?s)" + re.escape(p).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")) for p in patterns]
    got = url_filter.WildcardAutomaton.compile(patterns).match(pa.array(texts))
    assert (got == np.array([[bool(p.fullmatch(t)) for p in plain] for t in texts])).all()


def test_longest_rule_decides(spark):
    cases = {
        "http://Example.ORG/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "https://a.example.org/en/1?x=/es/": ("a.example.org", "/en/1", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "http://shop.com/de/x#y": ("shop.com", "/de/x", "com/de/", "block"),
        "http://shop.net/a.org/": ("shop.net", "/a.org/", None, "allow"),
        "http://spam-farm.net/": ("spam-farm.net", "/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(i, u, None, "p", "d") for i, u in enumerate(cases)], PAGES)
    got = url_filter.judge_urls(df).orderBy("page_id").collect()
    assert [tuple(r.judged) for r in got] == list(cases.values())
