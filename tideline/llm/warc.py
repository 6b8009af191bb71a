"""Web archives: WARC files written by Spark tasks, and a reader that splits them."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import column, map_texts, materialize
from tideline.session import work_dir

MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20
DATE = "2000-01-01T00:00:00Z"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path there. Spark's names for S3, ``s3a`` and ``s3n``, are taken as ``s3``."""
    scheme, mark, place = uri.partition("://")
    return fs.FileSystem.from_uri(f"s3://{place}" if mark and scheme.lower() in ("s3a", "s3n") else uri)


def _one_line(value: str) -> str:
    return " ".join(value.split())


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str = DATE) -> bytes:
    """One WARC record as a gzip member of its own: a response, or a revisit if it refers to one.

    A revisit has the headers of the response, with its digest and length, and no payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:record:{_one_line(record_id)}>",
               f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        headers.append(f"WARC-Target-URI: {_one_line(uri)}")
    if refers_to:
        headers += [f"WARC-Refers-To: <urn:record:{_one_line(refers_to)}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORDS`` from an unpacked record. Other kinds than HTTP records have their whole block as payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = block[:int(fields.get("content-length", len(block)))]
    http, length = {}, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _fields(head)
        length = len(block)
    revisit = fields.get("warc-type") == "revisit"
    named = lambda key: (fields[key].removeprefix("<").removesuffix(">").removeprefix("urn:record:") if key in fields else None)
    return (named("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), named("warc-refers-to"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(block),
            int(http.get("content-length", 0)) if revisit else length, None if revisit else block)


def _fields(head: bytes) -> dict[str, str]:
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url",
                   payload_column: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as WARC files in ``folder``, one for each task; returns their ``path`` and ``size``.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, that with the smallest id is stored and the
    others refer to it; rows that repeat the smallest id are stored too, and a missing id comes last. A
    NULL payload is empty. Every attempt of a task writes a file of its own, and only those of finished
    tasks are returned, so lost executors leave no half or double records in the result.
    """
    source = pages.select(column(id_column).alias("id"), column(uri_column).cast("string").alias("uri"),
                          F.coalesce(column(payload_column), F.lit("")).cast("binary").alias("payload"))
    source = source.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= min_revisit_bytes
    firsts = source.where(large).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.where(F.col("first").isNotNull() & (F.col("n") > 1)).select("digest", "first")
    firsts = materialize(firsts, "repeated-payloads")  # dealt out anew, so that Spark can split a very common payload
    refers = F.when(large & ~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    rows = source.join(firsts, "digest", "left").select(F.col("id").cast("string").alias("id"), "uri", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for values in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                member = record(values[0] if values[0] is not None else "none", *values[1:])
                out = out or system.open_output_stream(f"{base}/{name}", compression=None)
                out.write(member)
                size += len(member)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], ["path", "size"])

    return materialize(map_texts(rows, write, "path string, size long"), "archive-list")


def read_members(stream, start: int, end: int) -> Iterator[bytes]:
    """Unpacked WARC records whose gzip members start in bytes ``start`` to ``end`` of a file, wherever they end.

    A place with the gzip magic counts as a start only if it unpacks to a WARC header; a magic that happens to
    lie within packed data doesn't.
    """
    stream.seek(start)
    data, at = b"", start  # data begins at byte ``at`` of the file
    while at < end:
        found = data.find(MAGIC)
        if found < 0:
            keep = min(len(data), len(MAGIC) - 1)
            more = stream.read(READ)
            if not more:
                return
            at += len(data) - keep
            data = data[len(data) - keep:] + more
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        unpacker, parts, packed, valid, size = zlib.decompressobj(31), [], data, None, 0
        try:
            while not unpacker.eof:
                parts.append(unpacker.decompress(packed))
                size += len(parts[-1])
                if valid is None and size >= 5:
                    valid = b"".join(parts)[:5] == b"WARC/"
                    if not valid:
                        break
                if not unpacker.eof:
                    packed = stream.read(READ)
                    if not packed:
                        break
                    data += packed
        except zlib.error:
            valid = False
        if valid and unpacker.eof:
            yield b"".join(parts)
            at, data = at + len(data) - len(unpacker.unused_data), unpacker.unused_data
        else:
            at, data = at + 1, data[1:]


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """The records of WARC files (``path, size``), each file read in ranges of ``split_bytes`` by tasks of their own.

    ``payload_digest`` is computed from a stored payload and taken from the header of a revisit, whose
    ``payload`` is NULL and whose ``payload_bytes`` are those of the response. No files, no rows.
    """
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes))).alias("start")
    splits = files.select("path", start)
    tasks = files.agg(F.sum(F.ceil(F.col("size") / split_bytes))).first()[0] or 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        for batch in batches:
            for path, begin in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = file_system(path)
                rows, held = [], 0
                with system.open_input_file(name) as stream:
                    for data in read_members(stream, begin, begin + split_bytes):
                        rows.append(parse_record(data))
                        held += len(data)
                        if held > 8 * READ:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return splits.repartition(int(tasks)).mapInArrow(read, RECORDS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared checkpoint folder, as a URI."""
    folder = work_dir(spark, "archives")
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
