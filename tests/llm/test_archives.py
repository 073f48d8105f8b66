"""WARC archives: what is written is read back in chunks. The pages are made up for the tests."""

import hashlib

from tunegraph.llm import warc


def test_archives_round_trip_in_chunks(spark, scratch):
    big = "<p>é</p>" * 50_000
    pages = [(1, "http://a/ b", big, 1), (2, None, big, 2), (3, "http://c", None, 3), (4, "x\r\ny", "small", 4),
             (5, "x", "small", 5), (None, "x", "<html>", 6)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, digest long")
    chunks = warc.read_archives(warc.write_archives(frame, scratch), chunk_bytes=10_000)
    rows = sorted(chunks.where("record_id = '<urn:page:2>'").collect(), key=lambda r: r.chunk)
    assert b"".join(r.data for r in rows) == big.encode() and max(len(r.data) for r in rows) <= 10_000
    so_far = hashlib.sha1()
    for r in rows:
        so_far.update(r.data)
        assert r.sha1_so_far == so_far.hexdigest()
    found = {r.record_id: r for r in warc.summarize_records(chunks).collect()}
    assert len(found) == len(pages)
    first = found["<urn:page:1>"]
    assert (first.record_type, first.refers_to, first.payload_bytes) == ("revisit", "<urn:page:2>", len(big.encode()))
    assert first.payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert found["<urn:page:4>"].record_type == found["<urn:page:5>"].record_type == "response"
    assert found["<urn:page:3>"].payload_bytes == 0


def test_no_pages_give_no_records(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.summarize_records(warc.read_archives(warc.write_archives(none, scratch))).count() == 0
