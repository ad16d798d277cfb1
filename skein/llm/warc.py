"""WARC archives of web pages, and selective reads by an index.

Writing leaves an index of each record's archive, offset, length, URL and
payload digest.  Readers choose records in the index first; each task then
reads its records in the order in which they lie, with one request for
neighbours.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.common import stored, stored_rows, utf8
from skein.session import fresh_dir, read_table

ARCHIVE_BYTES = 1 << 30
GAP, REQUEST = 64 << 10, 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long, url string, digest string"
RECORD = "page_id {kind}, url string, record_type string, payload_bytes long, payload_digest string, refers_to {kind}"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location such as file:/x, hdfs://..., s3a://... or /x."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", path)))


def record(page: tuple[int, int | None], url: str | None, payload: bytes, digest: str, first: tuple | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of the record ``first`` that has the same payload."""
    name = lambda p: f"<urn:page:{p[0]}{'' if p[1] is None else ':' + quote(str(p[1]), safe='')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if first else 'response'}",
        f"WARC-Record-ID: {name(page)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {name(first)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) under ``folder``; return the stored index.

    Of equal payloads of at least ``min_bytes`` the one with the largest
    page_id is the response (of rows that repeat it, the last one read), the
    others are revisits of it.  Null html is an empty payload.  A task that is
    run again writes a new archive; the index names the valid ones only.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = stored_rows(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))).select("_row", "doc.*")
    pages = pages.withColumn("sha", F.sha1(F.col("html").cast("binary")))
    equal = pages.where(F.octet_length("html") >= min_bytes).groupBy("sha")
    equal = equal.agg(F.max(F.struct("page_id", "_row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    equal = stored(equal.select("sha", F.col("first.page_id").alias("first_id"), F.col("first._row").alias("first_row")), "equal-payloads")
    system, top = opened(folder)
    system.create_dir(top, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = opened(folder)
        out, at, name = None, 0, ""
        try:
            for b in batches:
                rows = []
                ids, urls, keys = (b.column(c).to_pylist() for c in ("page_id", "url", "_row"))
                shas, first_ids, first_rows = (b.column(c).to_pylist() for c in ("sha", "first_id", "first_row"))
                for i, payload in enumerate(utf8(b.column("html"))):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{top}/{name}", compression=None)
                    digest = base64.b32encode(bytes.fromhex(shas[i])).decode()
                    first = None if first_rows[i] in (None, keys[i]) else (first_rows[i], first_ids[i])
                    data = record((keys[i], ids[i]), urls[i], bytes(payload), digest, first, date)
                    out.write(data)
                    rows.append((f"{folder}/{name}", at, len(data), urls[i], digest))
                    at += len(data)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["archive", "offset", "length", "url", "digest"])
        finally:
            if out is not None:
                out.close()

    return stored(pages.join(equal, "sha", "left").mapInArrow(run, INDEX), "archive-index")


def parsed(data: bytes) -> dict:
    """Type, ids, URL, payload size and digest of a record; the digest of a response is computed anew."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest or size != len(payload):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: unquote(fields[name][1:-1].split(":")[3]) if fields.get(name, "").count(":") == 3 else None
    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload_bytes": size, "payload_digest": digest, "refers_to": page("WARC-Refers-To"), "payload": payload,
    }


def ranges(rows: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted (offset, length) into requests (start, stop, members): small gaps are read over, requests stay bounded."""
    start, stop, members = 0, 0, []
    for offset, length in rows:
        if members and (offset > stop + GAP or offset + length > start + REQUEST):
            yield start, stop, members
            members = []
        if not members:
            start = offset
        members.append((offset, length))
        stop = max(stop, offset + length) if len(members) > 1 else offset + length
    if members:
        yield start, stop, members


def read_records(index: DataFrame, kind: str = "string", payload: bool = False) -> DataFrame:
    """Read the records that ``index`` lists: page_id, url, record_type, payload_bytes, payload_digest, refers_to[, payload].

    ``kind`` is the type of page_id.  Revisits have no payload of their own.
    """
    columns = [c.split()[0] for c in RECORD.split(", ")] + ["payload"] * payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for b in batches:
            rows = list(zip(*(b.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            for archive in dict.fromkeys(r[0] for r in rows):
                if archive != name:
                    system, path = opened(archive)
                    name, file = archive, system.open_input_file(path)
                for start, stop, members in ranges(sorted((o, n) for a, o, n in rows if a == archive)):
                    data = file.read_at(stop - start, start)
                    found = [parsed(data[o - start : o - start + n]) for o, n in members]
                    yield pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in found], schema=arrow)

    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    arrow = pa.schema([(c, kinds.get(c, pa.string())) for c in columns])
    near = index.select("archive", "offset", "length").withColumn("part", F.floor(F.col("offset") / (8 * REQUEST)))
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = near.repartition(parts, "archive", "part").sortWithinPartitions("archive", "offset")
    out = near.mapInArrow(run, RECORD.format(kind="string") + ", payload binary" * payload)
    return out.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each record."""
    pages = read_table(spark, tables_dir, "pages")
    index = write_archives(pages, fresh_dir(spark, "archives"))
    found = read_records(index, pages.schema["page_id"].dataType.simpleString())
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
