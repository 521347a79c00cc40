"""Web archives packaged in ZIP files: writing, deduplicating and reading records in place.

An archive is a ZIP file with two stored (uncompressed) members: a WARC file
whose records are compressed one by one, and an index that gives each record's
place.  The reader parses the ZIP's central directory (with its ZIP64 parts),
finds where a member's bytes begin, and reads single records from there by
byte range, so nothing is unpacked and a record costs one small read.

Pages with the same payload are stored once; the others become revisit records
that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import read_table, run_dir

SMALLEST_REVISIT = 1000
WARC_MEMBER, INDEX_MEMBER = "archive/pages.warc.gz", "indexes/pages.jsonl"
READ_BYTES = 8 << 20

RECORD_SCHEMA = ("page_id long, url string, payload_bytes long, payload_digest string,"
                 " record_type string, refers_to long")


def mark_revisits(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to ``pages(page_id, url, html)``.

    Of pages with equal payloads of at least ``SMALLEST_REVISIT`` bytes, the one
    with the largest id keeps its payload; ``refers_to`` names it in the others.
    The repeated digests are stored first, so that Spark knows their size when
    it plans the join: few are broadcast, many are joined by digest.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    (pages.filter(F.octet_length("html") >= SMALLEST_REVISIT)
     .groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies"))
     .filter("copies > 1").select("digest", "kept_id").write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated")
    return (pages.join(repeated, "digest", "left")
            .select("page_id", "url", "html", "digest",
                    F.when(F.col("kept_id") != F.col("page_id"), F.col("kept_id")).alias("refers_to")))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
             "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=-._~"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as ZIP-packaged archives below ``folder``.

    Every task writes one archive.  Returns the list of archives, ``(path,
    records)``, of the tasks that succeeded; files of repeated or failed
    attempts are never in it.  A null html is an empty payload.  Further columns
    are ignored; without pages there is no archive.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        batch = next(batches, None)
        if batch is None:
            return
        store, root = fs.FileSystem.from_uri(f"{folder}/archives")
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.zip"
        index, position = [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(WARC_MEMBER, "w", force_zip64=True) as member:
                while batch is not None:
                    for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                        record = _record(page_id, url, html, digest, refers_to, date)
                        member.write(record)
                        index.append(json.dumps({"id": page_id, "offset": position, "length": len(record)}))
                        position += len(record)
                    batch = next(batches, None)
            archive.writestr(INDEX_MEMBER, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/archives/{name}"], "records": [len(index)]})

    marked = mark_revisits(spark, pages, folder).withColumn("html", F.col("html").cast("binary"))
    marked.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes begin in a ZIP file, and how many there are.

    Reads the end record, the ZIP64 records where they are present, the central
    directory and the members' local headers.  A compressed or encrypted member
    is an error, since it cannot be read by range.
    """
    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 22 - 0xFFFF)
    tail = read(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_start + end - 20
    if locator >= 0 and (found := read(locator, 20))[:4] == b"PK\x06\x07":
        record = read(struct.unpack_from("<Q", found, 8)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, seen = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while seen + 4 <= len(extra):  # ZIP64 sizes follow in this order, each only where its short field is full
            kind, n = struct.unpack_from("<HH", extra, seen)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, seen + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            seen += 4 + n
        if method or flags & 1:
            raise ValueError(f"member {name} is compressed or encrypted; only stored members can be read in place")
        local = read(header, 30)
        members[name] = (header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        at += 46 + n_name + n_extra + n_comment
    return members


def _parse(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's headers, its HTTP headers and its payload."""
    fields = lambda part: {k.lower(): v for k, _, v in (x.partition(": ") for x in part.decode().split("\r\n")[1:])}
    head, _, body = record.partition(b"\r\n\r\n")
    headers = fields(head)
    http, _, payload = body[:int(headers["content-length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def read_archives(archives: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Read the records of ``archives(path)`` by byte range.

    Returns each record's page id, url, type and referred page, with the size and
    SHA-1 of the full payload.  Both are taken from the stored payload where the
    record has one, and from its headers in a revisit.  ``keep_payload`` adds the
    payload, null for revisits.
    """
    def number(name: str | None) -> int | None:
        return int(name[10:-1]) if name and len(name) > 11 else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, inner = fs.FileSystem.from_uri(path)
            with store.open_input_file(inner) as file:
                members = zip_members(file, file.size())
                base, _ = members[WARC_MEMBER]
                start, length = members[INDEX_MEMBER]
                file.seek(start)
                places = [json.loads(line) for line in file.read(length).split(b"\n") if line]
                first = 0
                while first < len(places):
                    low, last = places[first]["offset"], first + 1
                    while last < len(places) and places[last]["offset"] + places[last]["length"] - low <= READ_BYTES:
                        last += 1
                    file.seek(base + low)
                    block = file.read(places[last - 1]["offset"] + places[last - 1]["length"] - low)
                    rows = []
                    for place in places[first:last]:
                        at = place["offset"] - low
                        headers, http, payload = _parse(zlib.decompress(block[at:at + place["length"]], 31))
                        revisit = headers["warc-type"] == "revisit"
                        digest = (base64.b32decode(headers["warc-payload-digest"][5:]).hex() if revisit
                                  else hashlib.sha1(payload).hexdigest())
                        url = headers.get("warc-target-uri")
                        row = (number(headers["warc-record-id"]), None if url is None else unquote(url),
                               int(http["content-length"]) if revisit else len(payload), digest,
                               headers["warc-type"], number(headers.get("warc-refers-to")))
                        rows.append((*row, None if revisit else payload) if keep_payload else row)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    first = last

    schema = RECORD_SCHEMA + (", payload binary" if keep_payload else "")
    names = [field.split()[0] for field in schema.split(",")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[field.split()[1]]
             for field in schema.split(",")]
    return archives.select("path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read every record back."""
    archives = write_archives(spark, read_table(spark, data_dir, "pages"), run_dir(spark, "web_archives"))
    return read_archives(archives.repartition(max(1, archives.count()))).drop("url")
