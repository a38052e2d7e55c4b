import hashlib

import pytest

from goldsmith.llm import warc

LONG = "<p>" + "made up for the test " * 10
ROWS = [(5, "http://a/1", LONG, "x"), (3, "http://a/2", LONG, "x"), (9, None, LONG, "x"), (4, "http://b\r\nX: y", "short", "x"),
        (6, "http://b/2", "short", "x"), (7, "u", None, "x"), (8, "u", "", "x"), (None, "u", LONG, "x"), (10, "u", "é" * 50, "x"), (11, "u", "é" * 50, "x")]


@pytest.fixture()
def archive(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, digest string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    return str(tmp_path / "archive")


def test_records_come_back_whole(spark, archive):
    got = {r.page_id: r for r in warc.read_records(spark, archive).collect()}
    assert len(got) == len(ROWS)
    refers = {5: 3, 9: 3, None: 3, 11: 10}
    for page, url, html, _ in ROWS:
        r, payload = got[page], (html or "").encode()
        assert bytes(r.payload) == payload and r.payload_digest == hashlib.sha256(payload).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", refers[page]) if page in refers else ("response", None))
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert body == (payload if page not in refers else b"") + b"\r\n\r\n" and length == len(body) - 4
        assert r.url == (url and url.replace("\r", "%0D").replace("\n", "%0A"))


def test_payloads_are_stored_once(spark, archive):
    assert warc.read_payloads(spark, archive).count() == len({r[2] or "" for r in ROWS})


def test_a_changed_payload_is_found(spark, archive, tmp_path):
    stored = warc.read_payloads(spark, archive).withColumn("payload", warc.F.lit(b"changed"))
    stored.write.parquet(str(tmp_path / "broken/payloads"))
    with pytest.raises(Exception, match="does not match its digest"):
        warc.read_payloads(spark, str(tmp_path / "broken")).collect()


def test_pages_are_listed_from_their_rebuilt_records(spark, tmp_path, monkeypatch):
    spark.createDataFrame(ROWS, "page_id long, url string, html string, digest string").write.parquet(str(tmp_path / "pages.parquet"))
    rebuilt, read = [], warc.read_records
    monkeypatch.setattr(warc, "read_records", lambda *args: rebuilt.append(read(*args)) or rebuilt[-1])
    listed = warc.archived_pages(spark, str(tmp_path))
    assert {r.page_id: r.payload_bytes for r in listed.collect()} == {r[0]: len((r[2] or "").encode()) for r in ROWS}
    assert len(rebuilt) == 1
    assert "octet_length(concat(" in listed._jdf.queryExecution().optimizedPlan().toString()


def test_no_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.read_records(spark, str(tmp_path / "none")).collect() == []
