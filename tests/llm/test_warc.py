"""WARC archives: round trips, revisits, and filters that skip payloads.  All pages are made up."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, In, IsNull, Not, StringStartsWith

from tillflow.llm.warc import archive_rows, archived_pages, read_archives, record_bytes, use_warc, write_archives

SAME, OTHER = b"x" * 1000, b"y" * 999
PAGES = [
    (1, "https://a.example/1", SAME), (7, "https://a.example/7", SAME), (3, "https://b.example/ \r\nWARC-Type: request", SAME),
    (4, None, OTHER), (5, "https://b.example/5", OTHER), (6, "https://c.example/6", b"WARC/1.1\r\n\r\n\xff\x00\r\n\r\n"),
    (None, "", SAME), (8, "https://c.example/8", None), (9, "https://c.example/9", b"long" * 500_000),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="archives-") + "/a b"
    records = spark.createDataFrame([(*page, "mine") for page in PAGES], "record_id long, target_uri string, payload binary, record_type string")
    write_archives(records.repartition(3), path)
    return path


def test_round_trip(spark, folder):
    rows = {row.record_id: row for row in read_archives(spark, folder).collect()}
    assert len(rows) == len(PAGES)
    for number, uri, payload in PAGES:
        row = rows[number and f"urn:record:{number}"]
        revisit = payload == SAME and number != 7
        payload = payload or b""
        assert (row.record_type, row.refers_to) == (("revisit", "urn:record:7") if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
        assert (row.payload_length, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.target_uri == (uri and uri.replace(" ", "%20").replace("\r\n", "%0D%0A")) or not uri


def test_filters_and_columns(spark, folder):
    found = read_archives(spark, folder, "record_id", "record_type", "target_uri").where("record_type = 'response' and target_uri like 'https://c%'")
    assert {row.record_id for row in found.collect()} == {"urn:record:6", "urn:record:8", "urn:record:9"}
    assert "Filter (" not in found._jdf.queryExecution().executedPlan().toString()
    small = read_archives(spark, folder).where((F.col("record_type") != "revisit") & (F.octet_length("payload") < 100))
    assert {row.record_id for row in small.collect()} == {"urn:record:6", "urn:record:8"}


def test_reads_no_payload_it_does_not_need():
    class Counted(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += size
            return super().read(size)

    row = {"record_type": None, "record_id": "a", "target_uri": "u", "date": None, "refers_to": None, "payload_digest": None, "payload_length": None}
    file = b"".join(record_bytes(row | {"record_id": name, "payload": payload}, "2020-01-01T00:00:00Z") for name, payload in (("a", b"1" * 10**6), ("b", b"2")))
    for filters, wanted, names, taken in [
        ([EqualTo(("record_id",), "b")], {"payload"}, ["b"], 1), ([], {"record_id"}, ["a", "b"], 0), ([], {"payload_length"}, ["a", "b"], 0),
        ([Not(In(("record_id",), ("a",)))], {"payload"}, ["b"], 1), ([IsNull(("refers_to",)), StringStartsWith(("record_id",), "a")], {"payload"}, ["a"], 10**6),
        ([Not(EqualTo(("refers_to",), "a"))], {"payload"}, [], 0),
    ]:
        stream = Counted(file)
        assert [found["record_id"] for found in archive_rows(stream, filters, wanted)] == names
        assert stream.taken == taken


def test_reads_archives_of_other_tools(spark):
    path = tempfile.mkdtemp(prefix="crawl-")
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 8\r\n\r\nsoftware\r\n\r\n"
    page = b"WARC/1.0\nWARC-Type: response\nWARC-Target-URI: http://a.example/\n  long\nContent-Type: application/http;msgtype=response\nContent-Length: 24\n\nHTTP/1.0 200\nA: b\n\nhello\n\n"
    with open(os.path.join(path, "crawl.warc.gz"), "wb") as file:
        file.write(gzip.compress(info) + gzip.compress(page))
    rows = read_archives(spark, path, "record_type", "target_uri", "payload").collect()
    assert [tuple(row) for row in rows] == [("warcinfo", None, b"software"), ("response", "http://a.example/ long", b"hello")]


def test_ignores_files_of_failed_attempts_and_adds_to_a_folder(spark, folder):
    with open(os.path.join(folder, "left-over.warc"), "wb") as file:
        file.write(b"WARC/1.1\r\nbroken")
    rows = read_archives(spark, folder)
    before = rows.count()
    use_warc(spark)
    rows.where("record_type = 'response'").write.format("warc").mode("append").option("compression", "gzip").save(folder)
    assert read_archives(spark, folder).count() == before + 6


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="archives-")
    write_archives(spark.createDataFrame([], "record_id long, target_uri string, payload binary"), path)
    assert read_archives(spark, path).count() == 0


@pytest.mark.parametrize("table", ["small_dir", "odd_dir"])
def test_pages(spark, table, request):
    data = request.getfixturevalue(table)
    pages = {row.page_id: (row.html or "").encode() for row in spark.read.parquet(f"{data}/pages.parquet").collect()}
    kept = {payload: max(number for number, other in pages.items() if other == payload) for payload in set(pages.values())}
    expected = set()
    for number, payload in pages.items():
        first = kept[payload] if len(payload) >= 1000 else number
        expected.add((number, len(payload), hashlib.sha1(payload).hexdigest(), *(("response", None) if first == number else ("revisit", first))))
    assert {tuple(row) for row in archived_pages(spark, data).collect()} == expected
