"""Web pages written as WARC archives, and archives read as a table of record chunks.

Pages travel as chunks both ways.  Writing streams a page's chunks into the
archive behind its header; reading gives a row for each chunk, with the digest
of the payload up to there, so neither side holds a whole large record.
Archives go to any folder that pyarrow's file systems open (local and shared
disks, HDFS, object stores).
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from pulseboard.session import stored, work_dir

CHUNK = 1 << 20
FILE_BYTES = 1 << 30
REVISIT_FROM = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_plan(pages: DataFrame) -> DataFrame:
    """``pages`` with payload_digest, payload_bytes and refers_to.

    Of pages with equal payloads of at least 1000 bytes the one with the
    largest page_id keeps the payload, and the others refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", "html", F.sha1(payload).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    repeated = stored(sized.where(F.col("payload_bytes") >= REVISIT_FROM).groupBy("payload_digest")
                      .agg(F.max("page_id").alias("kept_by"), F.count("*").alias("n")).where("n > 1").drop("n"),
                      "repeated-payloads")
    return sized.join(repeated, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("kept_by") != F.col("page_id"), F.col("kept_by"))).drop("kept_by")


def _header(row: dict, date: str) -> bytes:
    """The WARC and HTTP headers in front of a page's payload."""
    revisit = row["refers_to"] is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
              "WARC-Date": date, "WARC-Target-URI": quote(row["url"] or "", safe="%/:=&?~#+!$,;'@()*[]"),
              "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
              "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else "",
              "WARC-Profile": PROFILE if revisit else "", "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(http) + (0 if revisit else row["payload_bytes"]))}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n" + http).encode()


def _written(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out = name = packed = None
        files, records = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if out is not None and out.tell() >= FILE_BYTES:
                        out.close()
                        files, out, records = [*files, (name, records)], None, 0
                    if out is None:  # a name of its own: a task that runs again never meets its first try's file
                        name = f"{uuid.uuid4().hex}.warc.gz"
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    packed, records = zlib.compressobj(1, wbits=31), records + 1
                    out.write(packed.compress(_header(row, date)))
                if row["data"]:
                    out.write(packed.compress(row["data"].encode()))
                if row["last"]:
                    out.write(packed.compress(b"\r\n\r\n") + packed.flush())
        if out is not None:
            out.close()
            files.append((name, records))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in files], pa.string()),
                                          pa.array([r for _, r in files], pa.int64())], ["path", "records"])
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``pages`` below ``folder``; returns path and records of the archives.

    Takes page_id, url and html (null: an empty payload), and ignores further
    columns.  Only archives in the returned table count: those of a task that
    was lost half-way stay unlisted.
    """
    chunks = F.greatest(F.lit(1), F.ceil(F.length("html") / CHUNK)).cast("int")
    planned = payload_plan(pages).withColumn("chunks", F.when(F.col("refers_to").isNull() & F.col("html").isNotNull(), chunks)
                                             .otherwise(1))
    rows = planned.select("page_id", "url", "payload_digest", "payload_bytes", "refers_to", "html", "chunks",
                          F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
    data = F.when(F.col("refers_to").isNull(), F.substring("html", F.col("chunk") * CHUNK + 1, F.lit(CHUNK)))
    rows = rows.select("page_id", "url", "payload_digest", "payload_bytes", "refers_to", "chunk",
                       (F.col("chunk") == F.col("chunks") - 1).alias("last"), data.alias("data"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(_written(folder, date), "path string, records long"), "archive-list")


CHUNK_TABLE = ("record_id string, chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean, "
               "record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the blank one; names in lower case."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def _record_chunks(stream) -> Iterator[tuple]:
    while version := stream.readline():
        if not version.strip():
            continue
        fields = _fields(stream)
        left = int(fields["content-length"])
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            start = stream.tell()
            stream.readline()
            http = _fields(stream)
            left -= stream.tell() - start
        digest, seen, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, CHUNK))
            if left and not data:
                raise EOFError(f"record {fields.get('warc-record-id')} is cut short")
            digest.update(data)
            left, seen = left - len(data), seen + len(data)
            yield (fields["warc-record-id"], chunk, data, seen, digest.hexdigest(), not left, fields["warc-type"],
                   fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                   fields.get("warc-payload-digest"), int(http.get("content-length", seen)))
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame) -> DataFrame:
    """The chunks of all records in the archives that the column path names.

    A row holds one chunk of a record's payload, with the payload's length
    and SHA-1 so far; the last chunk's are those of the whole.  A revisit has
    one empty chunk; payload_digest and payload_bytes tell what it refers to.
    """
    schema = archives.sparkSession.createDataFrame([], CHUNK_TABLE).schema
    names = schema.fieldNames()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_stream(place, compression=None) as file, gzip.GzipFile(fileobj=file) as stream:
                    rows, size = [], 0
                    for row in _record_chunks(stream):
                        rows.append(row)
                        size += len(row[2]) + 500
                        if size >= 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], arrow)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], arrow)

    spread = max(1, archives.count())
    return archives.select("path").repartition(spread).mapInArrow(read, schema)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record.

    Returns page_id, payload_bytes, payload_digest (bare hex SHA-1),
    record_type and refers_to.  A response's digest and length are those of
    the bytes read back.
    """
    chunks = read_archives(write_archives(pages, work_dir(pages.sparkSession, "archives")))
    number = lambda name: F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    response = F.col("record_type") == "response"
    return chunks.where("last").select(
        number("record_id").alias("page_id"),
        F.when(response, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
