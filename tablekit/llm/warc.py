"""Write records to WARC archives and read them back as a table of chunks.

A payload is cut into rows of record, chunk number and bytes, with the digest carried from chunk to chunk, and a
large one becomes several segments of the archive.  Neither side ever holds more than a chunk of an archived record.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablekit.llm.common import small_side, table
from tablekit.session import materialize, new_run_dir

CHUNK_BYTES = 1 << 20
#: Bytes of chunks that a task hands on at once.
BATCH_BYTES = 8 << 20
END = "\r\n\r\n"
CHUNKS = "record_id long, chunk_no int, data binary, last boolean, payload_bytes long, payload_digest string, content string"
READ = ("record_id long, chunk_no int, data binary, last boolean, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long, intact boolean")


def base32_digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _cut(batches: Iterator[pd.DataFrame], chunk_bytes: int, with_data: bool) -> Iterator[pd.DataFrame]:
    """Chunk rows of each payload; size and digests are those of all bytes so far.  Without data: last rows only."""
    columns = [c.split()[0] for c in CHUNKS.split(", ")]
    rows, held = [], 0
    for batch in batches:
        for record_id, payload in batch.itertuples(index=False):
            payload = memoryview(payload or b"")
            sha1, content = hashlib.sha1(), hashlib.blake2b(digest_size=16)
            for chunk_no, start in enumerate(range(0, max(len(payload), 1), chunk_bytes)):
                data = payload[start:start + chunk_bytes]
                sha1.update(data)
                content.update(data)
                last = start + chunk_bytes >= len(payload)
                if with_data or last:
                    rows.append((record_id, chunk_no, bytes(data) if with_data else None, last, start + len(data),
                                 base32_digest(sha1), content.hexdigest()))
                    held += len(data) if with_data else 0
                if held >= BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)
        rows, held = [], 0


def _archive(batches: Iterator[pd.DataFrame], date: str) -> Iterator[pd.DataFrame]:
    """Chunk rows as archive records: the first as response or revisit, later chunks as its continuations."""
    for batch in batches:
        records = []
        for r in batch.itertuples(index=False):
            name = f"<urn:record:{r.record_id}>"
            url = "".join((r.url or "about:blank").split())
            fields = [("WARC-Date", date), ("WARC-Target-URI", url)]
            data = r.data if r.response_id == r.record_id else b""
            if r.chunk_no:
                fields += [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:record:{r.record_id}:{r.chunk_no}>"),
                           ("WARC-Segment-Origin-ID", name)]
            else:
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {r.full_bytes}\r\n\r\n"
                data = http.encode() + data
                fields += [("WARC-Record-ID", name), ("WARC-Payload-Digest", f"sha1:{r.full_digest}"),
                           ("X-Payload-Length", r.full_bytes), ("Content-Type", "application/http; msgtype=response")]
                fields += [("WARC-Type", "response")] if r.response_id == r.record_id else [
                    ("WARC-Type", "revisit"), ("WARC-Refers-To", f"<urn:record:{r.response_id}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
            if r.response_id == r.record_id and not (r.last and r.chunk_no == 0):
                fields.append(("WARC-Segment-Number", r.chunk_no + 1))
                fields += [("WARC-Segment-Total-Length", r.full_bytes)] if r.last else []
            fields.append(("Content-Length", len(data)))
            head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
            records.append(head.encode() + data)
        yield pd.DataFrame({"value": records})


def write_archives(records: DataFrame, path: str, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write (record_id, url, payload) rows as gzipped WARC files under ``path``, which must not exist.

    Of equal payloads of at least ``min_revisit_bytes``, that with the largest id is stored as a response and
    the others as revisits that refer to it; shorter ones are all stored.  A null payload counts as empty.
    Ids must not repeat.  Spark's own writer commits the files, so tasks can be lost and run again.
    """
    payloads = records.select(F.col("record_id").cast("long").alias("record_id"), F.col("payload").cast("binary"))
    whole = materialize(payloads.mapInPandas(lambda b: _cut(b, chunk_bytes, False), CHUNKS).select(
        "record_id", F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"), "content"))
    stored = whole.where(F.col("full_bytes") >= min_revisit_bytes).groupBy("full_digest", "content", "full_bytes").agg(
        F.max("record_id").alias("response_id"))
    roles = whole.join(stored, ["full_digest", "content", "full_bytes"], "left").select(
        "record_id", "full_bytes", "full_digest", F.coalesce("response_id", "record_id").alias("response_id"))
    urls = records.select(F.col("record_id").cast("long").alias("record_id"), "url")
    chunks = payloads.mapInPandas(lambda b: _cut(b, chunk_bytes, True), CHUNKS).select("record_id", "chunk_no", "data", "last")
    (
        chunks.join(small_side(roles.join(urls, "record_id")), "record_id")
        .where((F.col("chunk_no") == 0) | (F.col("response_id") == F.col("record_id")))
        .sortWithinPartitions("record_id", "chunk_no")
        .mapInPandas(lambda b: _archive(b, date), "value binary")
        .select(F.col("value").cast("string").alias("value"))
        .write.option("lineSep", END).option("compression", "gzip").text(path)
    )


def _parse(batches: Iterator[pd.DataFrame], chunk_bytes: int, with_data: bool) -> Iterator[pd.DataFrame]:
    """Chunk rows from the lines of archive files, in file order."""
    columns = [c.split()[0] for c in READ.split(", ")]
    rows: list[tuple] = []
    file, left, fields, http, buffer, record = None, None, None, False, bytearray(), {}

    def number(name: str) -> int:
        return int(fields[name].strip("<>").split(":")[2])

    def emit(last: bool) -> None:
        r = record
        r["sha1"].update(buffer)
        r["bytes"] += len(buffer)
        revisit = r["type"] == "revisit"
        if with_data or last:
            digest = r["digest"] if revisit else base32_digest(r["sha1"])
            rows.append((r["id"], r["chunk"], bytes(buffer) if with_data else None, last,
                         r["full"] if revisit else r["bytes"], digest, r["type"], r["refers"],
                         revisit or not last or (digest, r["bytes"]) == (r["digest"], r["full"])))
        r["chunk"] += 1
        buffer.clear()

    def end_block() -> None:
        nonlocal left, fields
        whole = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
        if whole or len(buffer) >= chunk_bytes:
            emit(whole)
        left = fields = None

    for batch in batches:
        for path, line in batch.itertuples(index=False):
            if path != file:
                file, left, fields = path, None, None
                buffer.clear()
            if left is None:
                line = line.rstrip(b"\r")
                if fields is None:
                    fields = {} if line.startswith(b"WARC/") else None
                elif line:
                    name, _, value = line.decode().partition(":")
                    fields[name] = value.strip()
                elif fields["WARC-Type"] in ("response", "revisit", "continuation"):
                    left, http = int(fields["Content-Length"]), fields["WARC-Type"] != "continuation"
                    if http:
                        record = {"id": number("WARC-Record-ID"), "type": fields["WARC-Type"], "chunk": 0, "bytes": 0,
                                  "refers": number("WARC-Refers-To") if "WARC-Refers-To" in fields else None,
                                  "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                  "full": int(fields["X-Payload-Length"]), "sha1": hashlib.sha1()}
                continue
            data = (line + b"\n")[:left]
            left -= len(data)
            if http:
                http = data.strip() != b""
            else:
                buffer += data
                while len(buffer) > chunk_bytes:
                    rest = buffer[chunk_bytes:]
                    del buffer[chunk_bytes:]
                    emit(False)
                    buffer += rest
            if left == 0:
                end_block()
        yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
        rows = []


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunk table of archives that ``write_archives`` wrote: one row per record and chunk number.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) cover all bytes up to that chunk, so the row marked
    ``last`` has those of the record; a revisit has those of the payload that it refers to.  ``intact`` is false
    if a payload does not fit its header.  Without ``with_data`` only last rows come, without their bytes.
    A gzipped file is read by one task as a stream of lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
    return lines.mapInPandas(lambda b: _parse(b, chunk_bytes, with_data), READ)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages, written to archives and read back: size, digest and kind of every record."""
    path = new_run_dir(spark, "page-archives")
    pages = table(spark, data_dir, "pages")
    write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")), path)
    return read_archives(spark, path, with_data=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
