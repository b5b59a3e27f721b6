"""Conversion of small ARC files made up for these tests, and an exact round trip of their payloads."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from seriescast.llm.arc_converter import arc_records, arc_to_warc, look_up, read_arc, read_warc, sha1

ABOUT_1 = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
ABOUT_2 = (
    b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
)
HEAD = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
TRICKY = b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n\x00\xff\xfe not UTF-8\nhttp://a/ 1.2.3.4 20200101000000 text/html 5\n"


def version_1() -> bytes:
    def record(uri: str, date: str, kind: str, block: bytes) -> bytes:
        return f"{uri} 192.0.2.7 {date} {kind} {len(block)}\n".encode() + block + b"\n"

    return b"".join(
        [
            record("filedesc://one.arc", "19970102030405", "text/plain", ABOUT_1),
            record("http://a.example/with space", "19980102030405", "text/html", HEAD + TRICKY),
            record("dns:a.example", "19980102", "text/dns", b"a.example 192.0.2.7"),
            record("http://a.example/empty", "19980102030406", "text/html", HEAD),
        ]
    )


def version_2() -> bytes:
    def record(uri: str, kind: str, block: bytes) -> bytes:
        return f"{uri} 0.0.0.0 19990102030405 {kind} 200 - - 0 two.arc {len(block)}\n".encode() + block

    parts = [record("filedesc://two.arc", "text/plain", ABOUT_2)]
    parts += [record(f"http://b.example/{i}", "text/html", HEAD + TRICKY) for i in range(3)]
    parts += [record("http://b.example/long", "text/html", HEAD + b"x" * 300_000), record("http://b.example/none", "text/html", HEAD)]
    return b"".join(gzip.compress(part + b"\n") for part in parts)


def test_conversion_keeps_every_payload_once(spark, tmp_path):
    folder = tmp_path / "old"
    folder.mkdir()
    for name, content in [("one.arc", version_1()), ("two.arc.gz", version_2()), ("nothing.arc", b"")]:
        (folder / name).write_bytes(content)
    old = spark.read.format("binaryFile").load(str(folder))
    arc_to_warc(old, str(tmp_path / "new"), size=100_000)
    new = spark.read.format("binaryFile").load(str(tmp_path / "new"))
    assert new.count() >= 2
    got = {r.target_uri: r for r in read_warc(new).collect() if r.target_uri}
    assert len(got) == 8 and all(r.intact for r in got.values())
    first = got["http://a.example/with space"]
    assert (first.warc_type, first.warc_date, bytes(first.payload)) == ("response", "1998-01-02T03:04:05Z", TRICKY)
    assert first.payload_digest == sha1(TRICKY) and bytes(first.head) == HEAD
    assert got["dns:a.example"].warc_type == "resource" and got["dns:a.example"].warc_date == "1998-01-02T00:00:00Z"
    for i in range(3):
        again = got[f"http://b.example/{i}"]
        assert (again.warc_type, again.refers_to, again.payload_digest) == ("revisit", first.record_id, first.payload_digest)
    assert got["http://b.example/none"].refers_to == got["http://a.example/empty"].record_id
    assert hashlib.sha1(got["http://b.example/long"].payload).digest() == hashlib.sha1(b"x" * 300_000).digest()
    assert [r.warc_type for r in read_warc(new).where("target_uri is null").collect()] == ["warcinfo"] * 2
    assert {r.record_id for r in read_arc(old, payloads=False).collect()} == {r.record_id for r in read_warc(new).collect()}


def test_order_and_least_length_decide_what_is_a_revisit(spark, tmp_path):
    old = spark.createDataFrame([("one", version_1()), ("two", version_2()), ("null", None)], "path string, content binary")
    arc_to_warc(old, str(tmp_path / "new"), first_by=F.col("target_uri") != "http://b.example/2", least=1)
    got = {r.target_uri: r for r in read_warc(spark.read.format("binaryFile").load(str(tmp_path / "new"))).collect()}
    assert got["http://b.example/2"].warc_type == "response" and got["http://b.example/1"].warc_type == "revisit"
    assert got["http://b.example/none"].warc_type == got["http://a.example/empty"].warc_type == "response"
    arc_to_warc(old.limit(0), str(tmp_path / "empty"))
    assert read_warc(spark.read.format("binaryFile").load(str(tmp_path / "empty"))).count() == 0


def test_damaged_files_name_the_place():
    with pytest.raises(ValueError, match="cut: no record of a known version at byte"):
        list(arc_records("cut", version_1()[:-10]))
    with pytest.raises(ValueError, match="byte 0"):
        list(arc_records("newer", version_1().replace(b"\n1 0", b"\n3 0")))


def test_look_up_of_frequent_and_rare_keys(spark):
    rows = spark.createDataFrame([(i, "often" if i % 2 else f"k{i}") for i in range(3000)], "i long, k string")
    table = rows.select("k").distinct().withColumn("size", F.length("k"))
    assert look_up(rows, table, "k").where("size = length(k)").count() == 3000
