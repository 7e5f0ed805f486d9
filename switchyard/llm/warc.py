"""WARC archives of web pages: writing, and sequential reading with digest checks.

Every record is a gzip member of its own, so a reader can start at any record
and never holds more than one.  Pages with the same payload are stored once,
as a response; the others are revisit records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.storage import materialise
from switchyard.session import new_run_dir

CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2024-01-01T00:00:00Z"


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def record_id(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def page_of(record: str) -> int:
    return int(record.strip("<>").rpartition(":")[2])


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, response: int) -> bytes:
    """One gzip member: a response with the payload, or a revisit of page ``response`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    own = response == page_id
    block = http + payload if own else http
    headers = {
        "WARC-Type": "response" if own else "revisit", "WARC-Record-ID": record_id(page_id), "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if not own:
        headers |= {"WARC-Refers-To": record_id(response), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    member = zlib.compressobj(3, zlib.DEFLATED, 31)
    return member.compress(head.encode()) + member.compress(block) + member.compress(b"\r\n\r\n") + member.flush()


class MemberReader:
    """Reads from a stream of gzip members, inflating only as much as is asked for."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed, self.plain = stream, b"", bytearray()
        self.inflate = None

    def _more(self) -> bool:
        """Inflate another chunk of this member; False at its end."""
        if self.inflate.eof:
            return False
        self.packed = self.packed or self.stream.read(CHUNK)
        if not self.packed:
            raise ValueError("the archive ends inside a record")
        self.plain += self.inflate.decompress(self.packed, CHUNK)
        self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def next_member(self) -> bool:
        """Go to the next member, past the rest of this one; False at the end of the archive."""
        while self.inflate and self._more():
            self.plain.clear()
        self.plain.clear()
        self.packed = self.packed or self.stream.read(CHUNK)
        self.inflate = zlib.decompressobj(31)
        return bool(self.packed)

    def head(self) -> list[str]:
        """The lines up to the next empty line."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError("a record ends inside its headers")
        lines = self.plain[:end].decode("utf-8").split("\r\n")
        del self.plain[:end + 4]
        return lines

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
        taken = bytes(self.plain[:size])
        del self.plain[:size]
        return taken


def fields(lines: list[str]) -> dict[str, str]:
    return {name.strip(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order.  Raises ``ValueError`` for a cut record, a wrong
    length or a response whose payload does not match its digest."""
    reader = MemberReader(stream)
    while reader.next_member():
        headers = fields(reader.head())
        before = int(headers["Content-Length"])
        http_lines = reader.head()
        payload = reader.take(before - sum(len(line.encode()) + 2 for line in http_lines) - 2)
        if reader.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")
        if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != f"sha1:{base32_sha1(payload)}":
            raise ValueError(f"wrong payload digest in {headers['WARC-Record-ID']}")
        yield Record(headers, fields(http_lines), payload)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as ``*.warc.gz`` files below ``folder``, one per task; returns their paths.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id is the response and the others revisit it.  The payload is
    the UTF-8 text, empty for null.  Ids are distinct integers.  The returned
    listing is written when all tasks have ended, so a file that a lost task
    left behind is never listed.
    """
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    shared = rows.groupBy("digest").agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Only repeated payloads need their partner; the listing of (id, response) is small beside the pages.
    revisits = (rows.filter(F.octet_length("payload") >= min_bytes).select("id", "digest")
                .join(shared, "digest").filter("id != response").select("id", "response"))
    rows = rows.join(revisits, "id", "left").select("id", "url", "payload", "digest", F.coalesce("response", "id").alias("response"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page, target, payload, digest, response in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(warc_record(page, target, payload, base64.b32encode(digest).decode(), response))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return materialise(rows.mapInArrow(write, "path string"), "warc_listing")


def read_archives(listing: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for every record of
    the archives in ``listing (path)``.  A revisit reports the length and digest of the payload
    it stands for."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, file = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(file, compression=None) as stream:
                    for record in read_records(stream):
                        refers_to = record.headers.get("WARC-Refers-To")
                        rows.append((page_of(record.headers["WARC-Record-ID"]), int(record.http["Content-Length"]),
                                     record.headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                     record.headers["WARC-Type"], page_of(refers_to) if refers_to else None))
                        if len(rows) == 10_000:
                            yield as_batch(rows)
                            rows = []
                if rows:
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                          ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    # One file a task: the listing holds a row for each.
    files = listing.repartition(max(1, listing.count()))
    return files.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages (page_id, url, html)`` to new archives in the shared folder and read them back."""
    return read_archives(write_archives(pages, f"{new_run_dir(pages.sparkSession, 'warc')}/archives"))
