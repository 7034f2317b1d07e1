"""Corpus operators on pages, texts and tables that real crawls hold. All of it is made up."""

from __future__ import annotations

import random
import re
import time

import pytest

import corpus_pipeline
from litterlens.llm import jobs, language_id, secret_scan, warc

HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=%s\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n"


def derive(page: bytes, charset: bytes = b"utf-8", **kwargs) -> tuple[dict, dict]:
    return tuple(warc.derive("<urn:1>", "http://example.org/a/", None, HEAD % charset + page, **kwargs))


@pytest.mark.parametrize("charset", [b"undefined", b"idna", b"hex", b"no-such-set"])
def test_unusable_charsets_are_read_as_utf8(charset):
    assert derive("<p>été".encode(), charset)[1]["block"] == "été"


@pytest.mark.parametrize("tag", ["<script", "<!--", "<!doctype ", "<title>", "<a ", "<p ", "<html ", '<a href="'])
def test_pages_of_unclosed_tags_take_seconds(tag):
    start = time.monotonic()
    derive((tag * (5_000_000 // len(tag))).encode())
    assert time.monotonic() - start < 30


def test_headers_and_digests_of_the_source_are_kept():
    facts, text = derive(b"""<!doctype html><html class=x lang='fr'><title> A &amp; B </title><!-- <a href=no> -->
        <script>var a = "<a href='no'>"</script><p>One<b>two</b></p><a class=x href="../c?d=1&amp;e">l</a><a name=y>""",
                         payload_digest="sha1:GIVEN")
    lines = facts["block"].split("\r\n")
    assert "http-header-set-cookie: a=1" in lines and "http-header-set-cookie: b=2" in lines
    assert {"title: A & B", "language: fr", "outlink: http://example.org/c?d=1&e"} <= set(lines)
    assert sum(line.startswith("outlink") for line in lines) == 1
    assert text["block"] == "A & B\nOnetwo\nl"
    assert b"WARC-Source-Payload-Digest: sha1:GIVEN\r\n" in warc.to_bytes(text)


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en"), (3, "", "fr")],
                                 "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        trees = language_id.train(language_id.training_sample(rows), rows)
        assert {r.lang_pred for r in language_id.identify(rows, trees).collect()} <= {"und"}
        assert corpus_pipeline.known_languages(spark, rows, "").count() == 0


def test_secret_places_equal_a_plain_search(spark):
    rng = random.Random(8)
    pieces = ["password = ", "é", " ", "token:", "AKIA" + "Z7" * 9, "0123456789abcdef" * 2, "\n", "x" * 20, "A=b/c+d.e-f_g1"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(40))) for _ in range(200)]
    texts.append(" ".join("%016x" % rng.getrandbits(64) for _ in range(3000)))
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string")
    found = {r.id: r.base for r in secret_scan.candidates(docs).select("id", "base").collect()}
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    for k, text in enumerate(texts):
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted((s.start, s.kind, s.end) for s in found[k]) == sorted(want)


def test_secrets_are_counted_by_kind(spark, scratch):
    # All values are made up for this test.
    text = f"{'0f1e2d3c' * 2} {'9a8b7c6d' * 2} password=Zz-Yy-Xx-Ww-1 AKIA{'Q7' * 8}"
    spark.createDataFrame([(1, text, "s"), (2, None, "s")], "doc_id long, text string, source string").write.parquet(
        f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in jobs.secret_spans(spark, scratch).collect()}
    assert found == {1: (1, 1, 2), 2: (0, 0, 0)}
