"""Web archives: writing pages as WARC records and reading them back, damaged files included.

An archive file is a row of gzip members, one record each. Payloads that occur
more than once are stored once; the other records revisit the first. The
reader checks every record and, where one fails, goes on at the next place a
record starts, so a damaged stretch costs only the records it touches. In a
member of many records, those that can still be decompressed are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintmart.llm import texts
from stintmart.sources import tables

_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_STEP = 1 << 20

RECORD = "uri string, record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
GAP = "gap_start long, gap_end long, reason string"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(value: str) -> str:
    """One header line's value: line breaks and per cents are escaped."""
    return value.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")


def _value(header: str) -> str:
    return header.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")


def encode(record_id: str, uri: str | None, digest: str, size: int, payload: bytes | None, refers_to: str | None) -> bytes:
    """A record as a gzip member that ends in a zero byte. Without ``payload`` it revisits ``refers_to``.

    Both kinds hold the page's HTTP headers, whose length is that of the full payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: <{record_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{payload_digest(block)}"]
    if uri is not None:
        lines.append(f"WARC-Target-URI: {_header(uri)}")
    if payload is None:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return gzip_member("\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n")


def gzip_member(data: bytes) -> bytes:
    """``data`` compressed; an empty member follows if the last byte would not be zero (data of 16 MB and more)."""
    def member(d: bytes) -> bytes:
        z = zlib.compressobj(6, zlib.DEFLATED, -15)
        body = z.compress(d) + z.flush()
        return _MAGIC + b"\0" * 6 + b"\xff" + body + struct.pack("<II", zlib.crc32(d), len(d) & 0xFFFFFFFF)

    out = member(data)
    return out if out[-1] == 0 else out + member(b"")


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The record that starts at ``at`` and where it ends; ValueError if it fails a check."""
    m = _VERSION.match(data, at)
    if not m:
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", m.end())
    if end < 0:
        raise ValueError("header without end")
    headers = {}
    for line in data[m.end():end].decode("utf-8", "surrogatepass").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError("malformed header")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise ValueError("no content length")
    start, stop = end + 4, end + 4 + int(length)
    block = data[start:stop]
    if len(block) < int(length) or data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != payload_digest(block):
        raise ValueError("block digest differs")
    return Record(headers, block), stop + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, str]:
    """The gzip member at ``at``, decompressed as far as it goes, where it ends, and what is wrong with it, if anything."""
    z, out, pos = zlib.decompressobj(31), [], at
    try:
        while not z.eof and pos < len(data):
            out.append(z.decompress(data[pos:pos + _STEP]))
            pos += _STEP
    except zlib.error as e:
        return _before_damage(data, at), len(data), f"damaged member: {e}"
    return b"".join(out), min(pos, len(data)) - len(z.unused_data), "" if z.eof else "member without end"


def _before_damage(data: bytes, at: int) -> bytes:
    """What the damaged gzip member at ``at`` holds up to the byte where decompression fails."""
    z, out, pos, step = zlib.decompressobj(31), [], at, _STEP
    while step:
        before = z.copy()
        try:
            out.append(z.decompress(data[pos:pos + step]))
            pos += step
        except zlib.error:
            z, step = before, step // 2
    return b"".join(out)


def _records(text: bytes) -> Iterator[Record | tuple[int, int, str]]:
    """The good records of a decompressed member, and (start, end, reason) of the stretches between them."""
    at, bad, reason = 0, None, ""
    while at < len(text):
        try:
            record, end = _parse(text, at)
        except ValueError as e:
            if bad is None:
                bad, reason = at, str(e)
            version = _VERSION.search(text, at + 1)
            at = version.start() if version else len(text)
            continue
        if bad is not None:
            yield bad, at, reason
            bad = None
        yield record
        at = end
    if bad is not None:
        yield bad, len(text), reason


def salvage(data: bytes) -> Iterator[Record | tuple[int, int, str]]:
    """Every record of an archive file that passes its checks, and (start, end, reason) of each stretch given up.

    Plain and gzipped stretches are told apart by their first bytes. After a
    failure the search goes on, byte by byte, for the next member or version
    line that starts a good record. Places are bytes of the file: a gap inside
    a gzip member of several records names the member, and its reason the
    place in the decompressed member.
    """
    at, bad, reason = 0, None, ""
    while at < len(data):
        wrong = ""
        if data.startswith(_MAGIC, at):
            text, end, wrong = _member(data, at)
            found = list(_records(text))
            if not any(isinstance(x, Record) for x in found):
                wrong = wrong or (found[0][2] if found else "")
                found = []
            elif wrong:  # one gap stands for all that is lost of a damaged member
                found = [x for x in found if isinstance(x, Record)]
            found = [x if isinstance(x, Record) else (at, end, f"{x[2]}, decompressed bytes {x[0]} to {x[1]}") for x in found]
        else:
            try:
                record, end = _parse(data, at)
                found = [record]
            except ValueError as e:
                found, wrong = [], str(e)
        if bad is not None and (found or not wrong):
            yield bad, at, reason
            bad = None
        yield from found
        if not wrong:
            at = end
            continue
        if bad is None:
            bad, reason = at, wrong
        version = _VERSION.search(data, at + 1)
        starts = [x for x in (data.find(_MAGIC, at + 1), version.start() if version else -1) if x >= 0]
        at = min(starts, default=len(data))
    if bad is not None:
        yield bad, len(data), reason


def write_archives(pages: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write ``pages(page_id, url, html)`` to archive files under ``path``, which must not exist.

    A payload is the html in UTF-8, a NULL html an empty one. Of rows with
    equal payloads the one with the smallest page_id (then url; NULLs last) is
    written in full and the others revisit it. The full page comes out of a
    combined minimum per payload, so its copies are never gathered, and rows
    that repeat are counted rather than compared.
    """
    html = F.coalesce("html", F.lit(""))
    first = lambda *c: F.struct(F.col("page_id").isNull().alias("a"), "page_id", F.col("url").isNull().alias("b"), "url", *c)
    keyed = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha1(html.cast("binary"))).alias("sha1"),
                         F.octet_length(html).cast("long").alias("size"))
    full = keyed.groupBy("sha1").agg(F.min(first("html", "size")).alias("f")).select("sha1", "f.page_id", "f.url", "f.html", "f.size")
    # The same choice again, but without the html, which thus moves once.
    slim = keyed.groupBy("sha1").agg(F.min(first("size")).alias("f")).select(
        "sha1", "f.size", F.col("f.page_id").alias("first_id"), F.col("f.url").alias("first_url"))
    copies = keyed.groupBy("sha1", "page_id", "url").agg(F.count("*").alias("n")).join(slim, "sha1").withColumn(
        "itself", F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("url").eqNullSafe(F.col("first_url")))
    again = copies.withColumn("n", F.col("n") - F.col("itself").cast("int")).where("n > 0").select(
        "sha1", "page_id", "url", F.lit(None).cast("string").alias("html"), "size", "first_id",
        F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("copy"))
    rows = full.withColumns({"first_id": F.col("page_id"), "copy": F.lit(0)}).select(*again.columns).unionByName(again)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = lambda page_id: "urn:page:" + ("" if page_id is None else str(page_id))
        for block in (b for batch in batches for b in texts.blocks(batch, "html")):
            members = []
            for r in block.to_pylist():
                payload = None if r["html"] is None else r["html"].encode("utf-8", "surrogatepass")
                suffix = f":{r['sha1'].hex()}:{r['copy']}" if payload is None else ""
                members.append(encode(name(r["page_id"]) + suffix, r["url"], base64.b32encode(r["sha1"]).decode(), r["size"],
                                      payload, name(r["first_id"])))
            # The writer ends every row with a line separator; a zero byte, it is the member's own last one.
            yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in members], pa.binary())], names=["member"])

    rows.mapInArrow(run, "member binary").select(F.col("member").cast("string").alias("value")).write.option(
        "lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of every archive file under ``path``.

    A row is a record (``uri`` to ``payload``) or, with ``reason`` filled, a
    stretch of bytes that held no good record. A revisit's payload is NULL, its
    size and digest those of the page it stands for. Each file is read whole
    by one task; ``write_archives`` bounds their size.
    """
    names = [c.split()[0] for c in f"{RECORD}, {GAP}".split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for item in salvage(content.as_py()):
                    rows.append({"path": file.as_py()} | (_row(item) if isinstance(item, Record) else dict(zip(names[-3:], item))))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([("path", pa.string())] + [(n, kinds[k]) for n, k in map(str.split, f"{RECORD}, {GAP}".split(", "))])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, f"path string, {RECORD}, {GAP}")


def _row(record: Record) -> dict:
    h, (http, _, body) = record.headers, record.block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    revisit = h.get("warc-type") == "revisit"
    uri = h.get("warc-target-uri")
    return {"uri": None if uri is None else _value(uri), "record_id": h.get("warc-record-id", "").strip("<>"),
            "record_type": h.get("warc-type"), "refers_to": h.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": int(length[1]) if revisit and length else len(body),
            "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:"), "payload": None if revisit else body}


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold."""
    path = tables.new_run_dir(spark, "archives")
    write_archives(tables.read_table(spark, data_dir, "pages"), path)
    page = lambda c: F.try_element_at(F.split(c, ":"), F.lit(3)).try_cast("long")
    return read_archives(spark, path).where("reason IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
