"""Converts web archives of the old ARC formats to WARC files, and reads WARC files.

An ARC file starts with a block that names its version.  Every record has one header line, whose fields
depend on that version, and the number of bytes that follow.  The converter reads records by these
declared lengths and gives each the identifier, time, type and digests that WARC asks for.  A payload
that an earlier record already has is written once; its repeats become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.llm.staging import staged

# Fields after the address, which may itself hold spaces, in header lines of versions 1 and 2.
FIELDS = {
    b"1": ["ip", "date", "content_type", "length"],
    b"2": ["ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"],
}
RECORDS = (
    "archive string, place long, record_id string, warc_type string, warc_date string, target_uri string, ip string, "
    "content_type string, head binary, payload binary, payload_bytes long, payload_digest string"
)
ENTRIES = (
    "record_id string, warc_type string, warc_date string, target_uri string, refers_to string, "
    "head binary, payload binary, payload_bytes long, payload_digest string, intact boolean"
)
TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"
BATCH = 8 << 20


def sha1(data: bytes) -> str:
    """The digest in upper-case base 32, as WARC files write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def unpacked(content: bytes) -> bytes:
    """The content of a file, which may be compressed as a whole or record by record."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)).read() if content[:2] == b"\x1f\x8b" else content


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header lines of an HTTP response with the blank line, and the payload; no head if it isn't one."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def iso_time(stamp: str) -> str:
    """The time of a 14-digit stamp; of a shorter one, the start of the period that it names."""
    full = (stamp + "00000101000000"[len(stamp) :])[:14]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def arc_records(archive: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file by their declared lengths, with what a WARC record needs."""
    at, fields = 0, FIELDS[b"1"]
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        about = line.startswith(b"filedesc:")
        if about:
            fields = FIELDS.get(content[end + 1 : end + 2], [])
        uri, *values = line.rsplit(b" ", len(fields))
        named = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
        size = int(named["length"]) if named.get("length", "").isdecimal() else -1
        start = end + 1
        if end < 0 or size < 0 or start + size > len(content):
            raise ValueError(f"{archive}: no record of a known version at byte {at}: {line[:200]!r}")
        head, payload = split_http(content[start : start + size])
        yield {
            "archive": archive,
            "place": at,
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{at}')}>",
            "warc_type": "warcinfo" if about else "response" if head else "resource",
            "warc_date": iso_time(named["date"]),
            "target_uri": None if about else uri.decode("utf-8", "replace"),
            "ip": None if named["ip"] in ("0.0.0.0", "-") else named["ip"],
            "content_type": "application/http; msgtype=response" if head else named["content_type"],
            "head": head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1(payload),
        }
        at = start + size


def warc_record(row: dict) -> bytes:
    """One WARC record without the blank lines that end it; a repeat has only the head of its response."""
    repeats = row["refers_to"] is not None
    block = row["head"] + (b"" if repeats else row["payload"])
    fields = {
        "WARC-Type": "revisit" if repeats else row["warc_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["warc_date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-IP-Address": row["ip"],
        "WARC-Profile": SAME_PAYLOAD if repeats else None,
        "WARC-Refers-To": row["refers_to"],
        "WARC-Payload-Digest": "sha1:" + row["payload_digest"],
        "WARC-Block-Digest": "sha1:" + sha1(block),
        "Content-Type": row["content_type"],
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block


def warc_entries(archive: str, content: bytes) -> Iterator[dict]:
    """The records of one WARC file by their declared lengths, digests computed anew and compared."""
    at = 0
    while at < len(content):
        start = content.find(END.encode(), at) + len(END)
        lines = content[at:start].decode("utf-8", "replace").strip().split("\r\n")
        named = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        if start < len(END) or not lines[0].startswith("WARC/") or not named.get("content-length", "").isdecimal():
            raise ValueError(f"{archive}: no record at byte {at}: {lines[0][:200]!r}")
        end = start + int(named["content-length"])
        block = content[start:end]
        head, payload = split_http(block)
        stated = named.get("warc-payload-digest", "").removeprefix("sha1:")
        repeats = named["warc-type"] == "revisit"
        digest = stated if repeats else sha1(payload)
        yield {
            "record_id": named["warc-record-id"],
            "warc_type": named["warc-type"],
            "warc_date": named["warc-date"],
            "target_uri": named.get("warc-target-uri"),
            "refers_to": named.get("warc-refers-to"),
            "head": head,
            "payload": None if repeats else payload,
            "payload_bytes": None if repeats else len(payload),
            "payload_digest": digest,
            "intact": stated in ("", digest) and named.get("warc-block-digest", "sha1:" + sha1(block)) == "sha1:" + sha1(block),
        }
        at = end + len(END)


def read_files(files: DataFrame, parse: Callable[[str, bytes], Iterator[dict]], ddl: str, payloads: bool) -> DataFrame:
    """Parse whole files, given as ``path`` and ``content``, into rows that leave the task in small batches."""
    schema = pa.schema([(name, TYPES[kind]) for name, kind in (field.split() for field in ddl.split(","))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path, content in zip(*batch.columns):
                for row in parse(path.as_py(), unpacked(content.as_py() or b"")):
                    held.append(row if payloads else row | {"payload": None})
                    size += len(row["payload"] or b"") if payloads else 1000
                    if size >= BATCH:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return files.select("path", "content").mapInArrow(rows, ddl)


def read_arc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of ARC files, given as Spark's ``binaryFile`` source reads them, with identifiers and digests.

    Files may be compressed.  Null and empty files have no records; a damaged one raises an error that names
    the place.  Without ``payloads`` that column is null, and only lengths and digests leave the task.
    """
    return read_files(files, arc_records, RECORDS, payloads)


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of WARC files, given like those of ``read_arc``; ``intact`` tells whether the digests are right.

    A revisit has no payload of its own: length and payload are null, and the digest is the one stated.
    """
    return read_files(files, warc_entries, ENTRIES, payloads)


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to the one row of ``table`` with their key.

    Keys that at least a thousandth of all rows have, a thousand at most, are broadcast, so that no task gets
    all rows of a frequent key; the others are left to the planner.
    """
    often = rows.groupBy(key).count().where(F.col("count") >= rows.count() / 1000).select(key)
    often = F.broadcast(staged(often, "frequent-keys"))
    few = F.broadcast(staged(table.join(often, key, "left_semi"), "frequent-rows"))
    return rows.join(few, key).unionByName(rows.join(often, key, "left_anti").join(table, key))


def arc_to_warc(files: DataFrame, folder: str, first_by: Column | None = None, least: int = 0, size: int = 16 << 20) -> None:
    """Convert ARC files to compressed WARC files in the new ``folder``.

    Of records with equal payloads of at least ``least`` bytes, the one with the smallest ``first_by`` (an
    expression over the columns of ``read_arc``; by default the earliest) keeps its payload, and the others
    become revisits of it.  Ties go to the smaller identifier.  A null ``first_by`` counts as the smallest.
    Identifiers follow from the archive's path and the record's place in it, so a repeated conversion gives the
    same ones.  Every WARC file has up to ``size`` bytes before compression, or one longer record.  Files
    without records, and empty tables, give an empty folder.
    """
    rank = F.col("warc_date") if first_by is None else first_by
    known = read_arc(files, payloads=False).where((F.col("warc_type") != "warcinfo") & (F.col("payload_bytes") >= least))
    known = staged(known.select("record_id", "payload_digest", F.struct(rank.alias("rank"), "record_id").alias("place")), "arc-records")
    firsts = known.groupBy("payload_digest").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    firsts = staged(firsts.select("payload_digest", F.col("first.record_id").alias("refers_to")), "repeated-payloads")
    repeats = look_up(known, firsts, "payload_digest").where("record_id != refers_to").select("record_id", "refers_to")
    marked = read_arc(files).join(staged(repeats, "revisits"), "record_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, length = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                record = warc_record(batch.slice(i, 1).to_pylist()[0])
                if held and length + len(record) > size:
                    yield pa.RecordBatch.from_arrays([pa.array([END.encode().join(held)], pa.binary())], ["archive"])
                    held, length = [], 0
                held.append(record)
                length += len(record) + len(END)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([END.encode().join(held)], pa.binary())], ["archive"])

    # The text writer copies bytes as they are and ends every row, here a whole archive, with the separator.
    archives = marked.mapInArrow(write, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("lineSep", END).option("maxRecordsPerFile", 1).option("compression", "gzip").text(folder)
