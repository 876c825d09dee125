"""Web pages as WARC archives, written and read in chunks.

A payload never travels as a whole through the code that writes or reads
archives: it is a series of rows with the record's id and a chunk number, and
sizes and digests are carried along from chunk to chunk. Each record is a gzip
member of its own, as tools that seek in archives expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.files import new_file, open_file
from orderlens.llm.storage import new_folder, read_table, stored

CHUNK = 65536
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id {0}, url string, record_type string, refers_to {0}, payload_bytes long, payload_digest string, "
          "chunk int, last boolean, data binary, bytes_so_far long, digest_so_far string")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _heads(row: dict, date: str) -> bytes:
    """The record's header and that of its HTTP response, up to the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['size']}\r\n\r\n").encode()
    revisit = row["refers_to"] is not None
    url = "".join((row["url"] or "").split())
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(row['sha1']))}",
             "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(http) + (0 if revisit else row['size'])}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0, chunk: int = CHUNK) -> DataFrame:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``); returns ``file`` and ``records``.

    The payload is the html in UTF-8, null as an empty one. Of records with
    equal payloads of at least ``min_payload`` bytes the one with the largest
    ``page_id`` is the response and the others are revisits of it, without
    payload. Rows that repeat that ``page_id`` are all responses. Other columns
    are left out.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.select("*", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1"))
    firsts = stored(pages.where(F.col("size") >= min_payload).groupBy("sha1").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"), "responses")
    rows = pages.join(firsts, "sha1", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")))
    starts = F.sequence(F.lit(1), F.when(F.col("refers_to").isNull(), F.greatest("size", F.lit(1))).otherwise(1), F.lit(chunk))
    rows = rows.select("page_id", "url", "sha1", "size", "refers_to", "payload", F.posexplode(starts).alias("chunk", "at"),
                       F.size(starts).alias("chunks"))
    data = F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("at").cast("int"), F.lit(chunk)))
    rows = rows.select("page_id", "url", "sha1", "size", "refers_to", "chunk", "chunks", data.alias("data"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = 0
        with new_file(folder, ".warc.gz") as (name, out):
            for batch in batches:
                for low in range(0, len(batch), 64):
                    for row in batch.slice(low, 64).to_pylist():
                        if row["chunk"] == 0:
                            press, records = zlib.compressobj(3, zlib.DEFLATED, 31), records + 1
                            out.write(press.compress(_heads(row, date)))
                        out.write(press.compress(row["data"] or b""))
                        if row["chunk"] + 1 == row["chunks"]:
                            out.write(press.compress(b"\r\n\r\n") + press.flush())
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records], pa.int64())], ["file", "records"])

    return stored(rows.mapInArrow(run, "file string, records long"), "archives")


def _header(stream: BinaryIO) -> dict[str, str]:
    out = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode().partition(":")
        out[name.lower()] = value.strip()
    return out


def _records(stream: BinaryIO, chunk: int) -> Iterator[dict]:
    while (line := stream.readline()):
        if not line.strip():
            continue
        warc, counted = _header(stream), stream.tell()
        http = _header(stream)
        left = int(warc["content-length"]) - (stream.tell() - counted)
        number = [warc.get(x, "").removeprefix("<urn:page:").removesuffix(">") or None for x in ("warc-record-id", "warc-refers-to")]
        row = {"page_id": number[0], "url": warc["warc-target-uri"], "record_type": warc["warc-type"], "refers_to": number[1],
               "payload_bytes": int(http["content-length"]), "payload_digest": warc["warc-payload-digest"].removeprefix("sha1:")}
        digest, size, at = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, chunk))
            if len(data) < min(left, chunk):
                raise EOFError(f"record {row['page_id']} is cut short")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            yield row | {"chunk": at, "last": left == 0, "data": data, "bytes_so_far": size,
                         "digest_so_far": _base32(digest.copy().digest())}
            at += 1
            if not left:
                break


def read_archives(archives: DataFrame, folder: str, id_type: str = "long", payload: bool = True, chunk: int = CHUNK) -> DataFrame:
    """The records of the archives named in column ``file``, one row for each chunk.

    ``payload_bytes`` and ``payload_digest`` are what the record says of its
    full payload; ``bytes_so_far`` and ``digest_so_far`` are counted from the
    data up to this chunk. Without ``payload`` the data is checked but not
    returned. A record that is cut short raises an error.
    """
    text = CHUNKS.format("string")
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(),
                             "binary": pa.binary()}[t]) for n, t in (x.split() for x in text.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows = []
                with gzip.open(open_file(folder, name)) as stream:
                    for row in _records(stream, chunk):
                        rows.append(row if payload else row | {"data": None})
                        if len(rows) == 64:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = archives.select("file").repartition(max(1, archives.count()))
    return files.mapInArrow(run, text).withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as archives and read back: size, digest and kind of each record."""
    target = new_folder(spark, "warc")
    archives = write_archives(read_table(spark, folder, "pages"), target)
    read = read_archives(archives, target, payload=False).where("last")
    whole = F.col("record_type") == "response"
    return read.select("page_id", F.when(whole, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
                       F.when(whole, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
                       "record_type", "refers_to")
