"""Web archives (WARC) with one gzip member per record: a distributed writer and a splittable reader.

The reader cuts archives into byte ranges. A task looks for gzip magic in its range, takes a place for a record
only if the member there decodes to a WARC header, and owns the records that start in its range, wherever they
end. So one large archive is read by many tasks, and no index is needed. A payload that itself holds a WARC file
in a stored, not compressed, form can be taken for records when a range starts inside it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm.tables import read_corpus, stored
from safeplate.sources.scratch import work_dir

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 14
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary, archive string, record_start long")


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit of page ``refers_to`` without it."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Date": date,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="".join(map(chr, range(33, 127))))
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_warc(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", html: str = "html",
               revisit_from: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url`` and the page) and list the archives.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the smallest ``page_id`` is
    written in full and the others refer to it; rows that repeat its id are written in full too. A null page is
    an empty payload. Each task writes one archive, first under a name of its own, so a task that runs again
    leaves whole files only. The result has ``path`` and ``bytes`` of each archive.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("__sha1", F.sha1("payload"))
    shared = stored(full.where(F.octet_length("payload") >= revisit_from)
                    .groupBy(F.col("__sha1").alias("__same"))
                    .agg(F.min("page_id").alias("__first"), F.count(F.lit(1)).alias("__n"))
                    .where("__n > 1").drop("__n"), "equal-payloads")
    records = full.join(shared, F.col("__sha1") == F.col("__same"), "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("__first"), F.col("__first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        path = f"{root}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        partial, size = f"{path}.{uuid.uuid4().hex}", 0
        with files.open_output_stream(partial, compression=None) as out:
            for batch in batches:
                ids, refers = (batch[c].astype("Int64") for c in ("page_id", "refers_to"))
                for page_id, url, body, first in zip(ids, batch["url"], batch["payload"], refers, strict=True):
                    size += out.write(encode_record(None if page_id is pd.NA else page_id, url, bytes(body),
                                                    None if first is pd.NA else first, date))
        files.move(partial, path)
        yield pd.DataFrame({"path": [f"{folder}/{path.rpartition('/')[2]}"], "bytes": [size]})

    return stored(records.mapInPandas(write, "path string, bytes long"), "archives")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``bytes`` of the archives in a folder; their contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
            .select("path", F.col("length").alias("bytes")))


def records_in_range(source, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Start and decoded bytes of every WARC record whose gzip member starts in [start, end) of an open file."""
    source.seek(start)
    data = source.read(end - start + len(MAGIC) - 1)
    at = data.find(MAGIC)
    while 0 <= at < end - start:
        decoder, record, read = zlib.decompressobj(31), bytearray(), at
        while not decoder.eof and b"WARC/".startswith(record[:5]):
            chunk = data[read : read + CHUNK]
            if not chunk:  # the record goes on beyond the range
                source.seek(start + read)
                chunk = source.read(CHUNK)
            try:
                record += decoder.decompress(chunk)
            except zlib.error:
                break
            read += len(chunk)
            if not chunk:
                break
        if decoder.eof and record.startswith(b"WARC/"):
            yield start + at, bytes(record)
            at = data.find(MAGIC, read - len(decoder.unused_data))
        else:
            at = data.find(MAGIC, at + 1)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page_number(headers: dict[str, str], name: str) -> int | None:
    number = headers.get(name, "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def decode_record(record: bytes) -> tuple:
    """Page, URL, type, page referred to, payload size, payload digest and payload of a decoded record.

    Size and digest of a response are taken from the payload itself, those of a revisit from its headers.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http_head, _, payload = rest[: int(warc.get("content-length", 0))].partition(b"\r\n\r\n")
    if warc.get("warc-type") == "revisit":
        size, digest, payload = int(_headers(http_head).get("content-length", 0)), warc.get("warc-payload-digest", ""), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (_page_number(warc, "warc-record-id"), warc.get("warc-target-uri"), warc.get("warc-type"),
            _page_number(warc, "warc-refers-to"), size, digest.removeprefix("sha1:"), payload)


def read_warc(archives: DataFrame, range_bytes: int = 16 << 20, payloads: bool = True) -> DataFrame:
    """One row per record of the archives listed by ``path`` and ``bytes``.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``,
    ``payload`` (null for revisits and without ``payloads``), ``archive`` and ``record_start``. Bytes that are no
    record are passed over.
    """
    spark = archives.sparkSession
    ranges = (archives.where("bytes > 0")
              .select("path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1,
                                                            F.lit(range_bytes).cast("long"))).alias("start"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for path, size, start in zip(batch["path"], batch["bytes"], batch["start"], strict=True):
                files, name = FileSystem.from_uri(path)
                with files.open_input_file(name) as source:
                    rows, held = [], 0
                    for at, record in records_in_range(source, start, min(size, start + range_bytes)):
                        fields = decode_record(record)
                        rows.append((*fields[:-1], fields[-1] if payloads else None, path, at))
                        held += len(record) if payloads else 200
                        if held > range_bytes:
                            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return ranges.mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages under the shared folder and index the archives by reading them back."""
    archives = write_warc(read_corpus(spark, root, "pages"), work_dir(spark, "warc"))
    return read_warc(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                      "refers_to", "url", "record_start")
