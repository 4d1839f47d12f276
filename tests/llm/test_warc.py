"""Archives written and read back."""

from __future__ import annotations

import glob
import hashlib
import struct

import zstandard

from meterflow.llm.warc import parse, read_archives, read_file, record, write_archives

BODY = "<html><body>" + "All rights reserved. Contact us. " * 5
PAGES = [(3, "http://a/1", BODY), (1, "http://a/2", BODY), (7, None, BODY), (2, "http://ü/ x\r\nInjected: 1", "short"),
         (4, "http://b", "short"), (5, "http://c", None), (6, "http://d", ""), (8, "http://e", "é\r\n\r\n" * 100_000),
         (9, "http://f", BODY + "WARC/1.1\r\n"), (None, "http://g", "no id"), (6, "http://d", "")]


def digest(html):
    return hashlib.sha256((html or "").encode()).hexdigest()


def test_round_trip(spark, tmp_path):
    many = PAGES + [(i, f"http://m/{i}", f"{BODY} page {i % 40}") for i in range(100, 300)]
    pages = spark.createDataFrame([(*p, 0) for p in many], "page_id bigint, url string, html string, payload int")
    files = write_archives(pages, str(tmp_path / "archive"))
    got = sorted((tuple(r) for r in read_archives(spark, files).drop("url").collect()), key=repr)
    first = {}
    for page_id, _, html in sorted((p for p in many if p[0]), key=lambda p: p[0]):
        if len((html or "").encode()) >= 100:
            first.setdefault(html, page_id)
    expected = []
    for page_id, _, html in many:
        refers = first.get(html) if first.get(html) != page_id else None
        expected.append((page_id, len((html or "").encode()), digest(html), "revisit" if refers else "response", refers))
    assert got == sorted(expected, key=repr)


def test_records_keep_their_payload_and_stand_alone(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").coalesce(1)
    write_archives(pages, str(tmp_path / "archive"))
    payloads = {}
    for path in glob.glob(str(tmp_path / "archive" / "*.warc.zst")):
        for found in read_file(path):
            assert "injected" not in found
            payloads.setdefault(found.get("page-id"), found["payload"].decode())
    assert payloads["8"] == "é\r\n\r\n" * 100_000 and payloads["1"] == BODY and payloads["3"] == ""
    raw = zstandard.ZstdCompressor().compress(b"WARC/1.1\r\nContent-Length: 29\r\n\r\nHTTP/1.1\r\nContent-Length: 3\r\n\r\nabc")
    assert parse(zstandard.ZstdDecompressor().decompress(raw))["payload-length"] == 3


def test_a_damaged_payload_shows(spark, tmp_path):
    page = {"page_id": 1, "url": "http://a", "payload": BODY.encode(), "payload_digest": digest(BODY), "refers_to": None}
    # Corrupted on purpose for the test: the headers still describe the page as it was.
    raw = record(page, "2024-01-01T00:00:00Z").replace(b"Contact us", b"Contact me", 1)
    path = tmp_path / "damaged.warc.zst"
    path.write_bytes(struct.pack("<II", 0x184D2A5D, 0) + zstandard.ZstdCompressor().compress(raw))
    found = read_archives(spark, spark.createDataFrame([(str(path), 1)], "path string, records bigint")).first()
    assert (found.payload_bytes, found.payload_digest) == (len(BODY), digest(BODY.replace("Contact us", "Contact me", 1)))


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert read_archives(spark, write_archives(pages, str(tmp_path / "archive"))).count() == 0
