"""Write pages to WARC archives and read archives as a table of chunks.

A payload that an earlier capture already has is written as a revisit record
that points to it.  When archives are read, a payload becomes one row for each
chunk of bounded size, with the digest of all bytes so far; no task ever holds
more of a record than that.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logalerts.session import new_run_dir, stage_table

CHUNK_BYTES = 1 << 20
RECORD_URI = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES_SCHEMA = "path string, records long"
CHUNKS_SCHEMA = ("record_id long, record_type string, target_uri string, refers_to long, payload_bytes long, "
                 "payload_digest string, chunk int, last boolean, data binary, bytes_so_far long, digest_so_far string")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_uri(record_id: int | None) -> str:
    return f"<{RECORD_URI}{'' if record_id is None else record_id}>"


def _record_id(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(RECORD_URI)
    return int(number) if number else None


def with_record_types(pages: DataFrame) -> DataFrame:
    """(record_id, uri, payload, sha1, response_id): the last is null for a response, else the page that has the payload.

    Of the pages with one payload, that with the largest id is the response;
    rows that repeat this id are responses too.  A null payload is empty.
    """
    rows = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
                        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = (rows.groupBy(F.col("sha1").alias("_sha1")).agg(F.max("record_id").alias("_response"), F.count("*").alias("_n"))
                .filter("_n > 1"))
    return (rows.join(repeated, F.col("sha1") == F.col("_sha1"), "left")
            .withColumn("response_id", F.when(~F.col("record_id").eqNullSafe(F.col("_response")), F.col("_response")))
            .select("record_id", "uri", "payload", "sha1", "response_id"))


def _headers(record_id, uri, sha1: str, response_id, payload_bytes: int, date: str) -> bytes:
    """WARC and HTTP headers of a record; the HTTP ones name the payload's length even where it is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if response_id is None else 'revisit'}",
             f"WARC-Record-ID: {_record_uri(record_id)}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{_base32(bytes.fromhex(sha1))}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + (payload_bytes if response_id is None else 0)}"]
    if uri is not None:
        lines.append("WARC-Target-URI: " + uri.replace("\r", "%0D").replace("\n", "%0A"))
    if response_id is not None:
        lines += [f"WARC-Refers-To: {_record_uri(response_id)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write typed records as .warc.gz files, a gzip member each, and list the files: (path, records).

    ``folder`` is a path or URI on storage that all nodes share.  Each attempt
    of a task writes files of its own; only those of the attempt that succeeded
    are listed.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for batch in batches:
            if not batch.num_rows:
                continue
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                payloads = batch.column("payload")
                columns = [batch.column(c).to_pylist() for c in ("record_id", "uri", "sha1", "response_id")]
                for i, (record_id, uri, sha1, response_id) in enumerate(zip(*columns)):
                    payload = memoryview(payloads[i].as_buffer())
                    member = zlib.compressobj(3, zlib.DEFLATED, 31)
                    out.write(member.compress(_headers(record_id, uri, sha1, response_id, len(payload), date)))
                    if response_id is None:
                        for at in range(0, len(payload), CHUNK_BYTES):
                            out.write(member.compress(payload[at:at + CHUNK_BYTES]))
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [batch.num_rows]})

    # Written once: evaluating the list again would write the archives again.
    return stage_table(records.mapInArrow(run, FILES_SCHEMA), "archive-files")


def _read_headers(stream) -> dict[str, str]:
    headers = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        headers[name.lower()] = value.strip()
    return headers


def archive_chunks(stream, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of the chunk table for the records of one uncompressed archive stream."""
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue
        warc = _read_headers(stream)
        left = int(warc["content-length"])
        before = stream.tell()
        stream.readline()
        http = _read_headers(stream)
        left -= stream.tell() - before
        digest, read, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk_bytes, left - read))
            if not data and read < left:
                raise EOFError(f"archive ends within record {warc['warc-record-id']}")
            digest.update(data)
            read += len(data)
            revisit = warc["warc-type"] == "revisit"
            yield (_record_id(warc["warc-record-id"]), warc["warc-type"], warc.get("warc-target-uri"),
                   _record_id(warc.get("warc-refers-to")), int(http["content-length"]) if revisit else left,
                   warc["warc-payload-digest"].removeprefix("sha1:"), chunk, read == left, data, read,
                   _base32(digest.copy().digest()))
            chunk += 1
            if read == left:
                break


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Records of the listed archives as chunks; an empty payload is one empty chunk."""
    names = [f.split()[0] for f in CHUNKS_SCHEMA.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = dict(zip(names, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(),
                                 pa.int32(), pa.bool_(), pa.binary(), pa.int64(), pa.string())))

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in archive_chunks(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[8]) + 200
                        if size > 4 * chunk_bytes:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(run, CHUNKS_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return one row per record.

    The digest of a response is that of the bytes read.
    """
    records = with_record_types(spark.read.parquet(f"{data_dir}/pages.parquet"))
    chunks = read_archives(write_archives(records, new_run_dir(spark, "archives")))
    response = F.col("record_type") == "response"
    return chunks.filter("last").select(
        F.col("record_id").alias("page_id"), F.when(response, F.col("bytes_so_far")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")
