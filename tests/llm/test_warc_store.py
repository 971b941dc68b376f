"""Archived pages come back byte for byte, and equal payloads are stored once."""

import base64
import hashlib

import pytest

from farebox.llm.warc_store import archived_pages, read_payloads, read_records, warc_records, write_archive

PAGES = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, "http://c/\r\nX: y", None), (4, None, ""), (5, "http://e/", "é\r\n\r\nWARC/1.1"), (6, "http://f/", "same"), (6, "http://f/", "same")]


def test_records_round_trip(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, sha256 string"), path)
    payloads = {r.sha256: bytes(r.payload) for r in read_payloads(spark, path).collect()}
    assert sorted(payloads.values()) == sorted({(p[2] or "").encode() for p in PAGES})
    records = read_records(spark, path).collect()
    assert sorted(r.page_id for r in records) == [p[0] for p in PAGES]
    keepers = {1: 6, 2: 6, 3: 4}
    for r in records:
        html = next((p[2] or "").encode() for p in PAGES if p[0] == r.page_id)
        assert payloads[r.sha256] == html
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", keepers[r.page_id]) if r.page_id in keepers else ("response", None))
    full = [r.value for r in warc_records(spark, path).collect()]
    assert len(full) == len(PAGES)
    for text in full:
        header, block = text.split("\r\n\r\n", 1)
        assert len(block.encode()) == int(header.split("Content-Length: ")[1])


def test_small_payloads_are_stored_each_as_responses(spark, tmp_path):
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(PAGES[:2], "page_id long, url string, html string"), path, min_payload_bytes=5)
    assert {r.record_type for r in read_records(spark, path).collect()} == {"response"}


def test_damage_is_noticed(spark, tmp_path):
    path = str(tmp_path / "archive")
    spark.createDataFrame([("0" * 64, bytearray(b"changed"))], "sha256 string, payload binary").write.parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        read_payloads(spark, path).collect()


def test_pages_without_an_id(spark, tmp_path):
    pages = [(None, None, "alone"), (None, None, "alone"), (None, None, "other"), (None, None, "shared"), (8, None, "shared")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = archived_pages(spark, str(tmp_path)).collect()
    kinds = sorted((r.payload_bytes, r.page_id or 0, r.record_type, r.refers_to) for r in found)
    assert kinds == [(5, 0, "response", None)] * 3 + [(6, 0, "revisit", 8), (6, 8, "response", None)]
