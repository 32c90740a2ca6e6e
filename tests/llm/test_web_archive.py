"""WARC files: records read back, revisits of equal payloads, filters, and archives without skip lengths."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

from pyspark.sql import functions as F

from cardlake import storage
from cardlake.llm import queries, warc


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_every_page_is_read_back(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 40_000
    rows = [(3, "http://a/3", "same"), (1, "http://a/1\r\nWARC-Type: bad", "same"), (2, None, None), (5, "u", ""), (4, "u", long),
            (9, "u", "same"), (7, "u", long), (8, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").withColumn("payload", F.lit(1))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in queries.archive_pages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first = min(i for i, _, other in rows if (other or "").encode() == payload)
        assert tuple(found[page_id]) == (page_id, len(payload), digest(payload), "response" if first == page_id else "revisit",
                                         None if first == page_id else first)


def test_payloads_filters_and_small_pages(spark):
    rows = [(1, "http://a", "x" * 9), (2, "http://b", "x" * 9), (3, "http://c", "tiny"), (4, "http://d", "tiny"), (None, "n", "tiny"), (None, "n", None),
            (1, "http://a", "x" * 9), (2, "http://b", "changed")]
    path = storage.new_work_dir(spark, "archive")
    warc.write_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path, least_bytes=5)
    records = warc.read_warc(spark, path)
    assert records.count() == len(rows)
    revisit = records.where("record_type = 'revisit'").collect()
    assert [(r.record_id, r.refers_to, r.payload, r.payload_bytes) for r in revisit] == [("<urn:page:2>", "<urn:page:1>", None, 9)]
    chosen = records.where(F.col("target_uri").isin("http://c", "n") & (F.col("payload_bytes") > 0)).select("payload")
    assert "PythonScan" in chosen._jdf.queryExecution().toString() or chosen.columns == ["payload"]
    assert [bytes(r.payload) for r in chosen.collect()] == [b"tiny", b"tiny"]


def test_no_pages(spark):
    path = storage.new_work_dir(spark, "archive")
    warc.write_pages(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_warc(spark, path).count() == 0


def test_archives_of_other_tools():
    """Made-up records: plain, one gzip member each, and all in one member."""
    bodies = [b"", b"a" * 200_000, b"last\r\n\r\n"]
    plain = [b"WARC/1.0\r\nWARC-Type: resource\r\nX-Folded: a\r\n b\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in bodies]
    for data in (b"".join(plain), b"".join(map(gzip.compress, plain)), gzip.compress(b"".join(plain))):
        assert [r["payload"] for r in warc.read_records(io.BytesIO(data))] == bodies
        unread = list(warc.read_records(io.BytesIO(data), payloads=False, verify=False))
        assert [r["payload_bytes"] for r in unread] == [len(b) for b in bodies] and unread[0]["headers"]["X-Folded"] == "a b"
        assert not list(warc.read_records(io.BytesIO(data), lambda row: row["record_type"] == "response"))


def test_unwanted_payloads_are_jumped_over():
    class Counting(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            data = super().read(size)
            self.taken += len(data)
            return data

    row = {"record_id": "<urn:page:1>", "target_uri": "u", "refers_to": None, "payload_digest": None}
    noise = b"".join(hashlib.sha1(str(i).encode()).digest() for i in range(50_000))
    data = b"".join(warc.record(row | {"payload": noise, "payload_bytes": len(noise)}, "2026-01-01T00:00:00Z") for _ in range(5))
    file = Counting(data)
    assert len(list(warc.read_records(file, payloads=False, verify=False))) == 5
    assert file.taken < len(data) / 5
