"""Pages written as archives and read back."""

import gzip
import hashlib
import os

import pytest

from deskpulse.llm import warc

DATE = "2024-05-01T00:00:00Z"
SCHEMA = "page_id long, url string, html string, refers_to string"
# Made-up pages: equal payloads, nulls, an empty page, an address that would break a header, a clashing column.
PAGES = [
    (7, "http://a.test/7", "<p>one</p>", "x"),
    (3, "http://a.test/3\r\nWARC-Type: metadata", "<p>one</p>", "x"),
    (9, None, "<p>one</p>", None),
    (4, "http://a.test/4", "", "x"),
    (5, "http://a.test/5", None, "x"),
    (6, "http://a.test/6", "Grüße\r\n\r\nWARC/1.1\r\n", "x"),
    (None, "http://a.test/none", "<p>one</p>", "x"),
]


def _manifest(spark, folder):
    return sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect()))


def test_round_trip_keeps_payloads_and_refers_to_the_least_page(spark, frame, scratch):
    warc.write_archives(frame(PAGES, SCHEMA), f"{scratch}/a", DATE)
    rows = {row.page_id: row for row in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert {page: row.refers_to for page, row in rows.items()} == {3: None, 4: None, 5: 4, 6: None, 7: 3, 9: 3, None: None}
    assert {row.record_type for row in rows.values() if row.refers_to} == {"revisit"}
    assert rows[3].url == "http://a.test/3%0D%0AWARC-Type:%20metadata"
    for page, _, html, _ in PAGES:
        payload = (html or "").encode()
        assert rows[page].payload_bytes == len(payload)
        assert rows[page].payload_digest == warc.sha1_digest(payload)
        assert rows[page].payload == (None if rows[page].refers_to else payload)


def test_small_payloads_are_all_stored(spark, frame, scratch):
    warc.write_archives(frame(PAGES, SCHEMA), f"{scratch}/a", DATE, least_payload=1)
    rows = {row.page_id: row.record_type for row in warc.read_archives(spark, f"{scratch}/a", payloads=False).collect()}
    assert rows[5] == "response" and rows[7] == "revisit"


def test_files_depend_on_the_pages_only(spark, frame, scratch, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 2000)
    rows = [(i, f"http://a.test/{i}", f"<p>{i % 90}</p>" * 40, "") for i in range(100)]
    warc.write_archives(frame(rows, SCHEMA), f"{scratch}/a", DATE, file_bytes=1500)
    warc.write_archives(frame(rows[::-1], SCHEMA).repartition(5), f"{scratch}/b", DATE, file_bytes=1500)
    files = _manifest(spark, f"{scratch}/a")
    assert files == _manifest(spark, f"{scratch}/b") and len(files) > 10
    for name, _, size, digest in files:
        with open(f"{scratch}/a/{name}", "rb") as file:
            data = file.read()
        assert len(data) == size and hashlib.sha256(data).hexdigest() == digest
    assert warc.read_archives(spark, f"{scratch}/a").count() == 100


def test_damaged_archive_is_an_error(spark, frame, scratch):
    warc.write_archives(frame(PAGES[:1], SCHEMA), f"{scratch}/a", DATE)
    path = os.path.join(scratch, "a", _manifest(spark, f"{scratch}/a")[0][0])
    with gzip.open(path) as file:
        data = file.read()
    with gzip.open(path, "wb") as file:
        file.write(data.replace(b"<p>one", b"<p>two"))
    with pytest.raises(Exception, match="damaged"):
        warc.read_archives(spark, f"{scratch}/a").collect()


def test_no_pages_give_no_rows(spark, frame, scratch):
    warc.write_archives(frame([], SCHEMA), f"{scratch}/a", DATE)
    assert warc.read_archives(spark, f"{scratch}/a").collect() == []
