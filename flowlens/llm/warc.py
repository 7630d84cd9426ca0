"""Web archives (WARC 1.1) as Spark tables of record chunks.

A page is written as one record or, if its payload is large, as a chain of
segments: the record itself and numbered continuation records.  Writer and
reader both handle one segment per row, so no task holds a whole large record,
and Spark's own text files carry the bytes, on any file system that Spark
reaches.  Payload digests are updated segment by segment.

A file holds records one after another, each ending in two line ends.  The
reader splits files at the version line that starts a record; the writer makes
that safe by ending a segment inside any such line in a payload.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from base64 import b32encode

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table
from flowlens.operators.joins import look_up
from flowlens.session import checkpoint_root, new_run_id

VERSION = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

# Ids travel as text: pandas would round large numbers in a column that has a NULL.
_CHUNKS = ("page_id string, record_key string, segment int, record_type string, refers_to string, "
           "payload_bytes long, payload_digest string, chunk binary")


def _base32(sha1: bytes) -> str:
    return b32encode(sha1).decode()


def segments(payload: bytes, limit: int):
    """Cut a payload into pieces of about ``limit`` bytes, each ending inside the first version line it meets.

    What stands before a piece in the file ends in a line end, so a version line
    may also begin with the piece.
    """
    at = 0
    while True:
        end = min(at + limit, len(payload))
        line = at - 1 if payload.startswith(VERSION, at) else payload.find(b"\n" + VERSION, at, end + len(VERSION))
        if line >= 0 or payload.startswith(VERSION, at):
            end = line + 3
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def _record(kind: str, record_id: str, block: bytes, fields: list[tuple[str, object]]) -> bytes:
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), *fields,
              ("WARC-Block-Digest", "sha1:" + _base32(hashlib.sha1(block).digest())), ("Content-Length", len(block))]
    return VERSION + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 20) -> None:
    """pages(page_id, url, html) -> gzipped archive files in the new folder ``path``, one for each task.

    Of the pages with one payload of at least ``min_revisit_bytes`` bytes, that
    with the largest page_id is written as a response and the others as revisits
    that refer to it.  A NULL html is an empty payload; a NULL url becomes the
    page's URN.  A repeated row gives a record of its own.  A page without an id is
    always a response.

    Copies are found by ids and digests; the pages themselves are only shuffled
    if there are over two million revisits.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    keyed = keyed.withColumn("copy_key", F.concat_ws(" ", "digest", "page_id"))
    checkpoint_root(pages.sparkSession)
    known = (keyed.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_revisit_bytes))
             .select(F.col("page_id").cast("long").alias("id"), "digest", "copy_key").checkpoint())
    holders = (known.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("holder")).where("first < holder")
               .select(F.col("digest").alias("of_digest"), "holder"))
    revisits = (known.join(holders, (F.col("digest") == F.col("of_digest")) & (F.col("id") < F.col("holder")))
                .groupBy("copy_key").agg(F.max("holder").cast("string").alias("holder")).checkpoint())
    planned = look_up(keyed, "copy_key", revisits, "copy_key", F.col("holder"), "holder")

    def records(batches):
        from pyspark import TaskContext

        count, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            for page in batch.itertuples(index=False):
                count += 1
                body, record_id = page.html.encode(), f"urn:page:{page.page_id or ''}"
                url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page.url or record_id)
                fields = [("WARC-Date", date), ("WARC-Target-URI", url), ("X-Record-Key", f"{part}-{count}"),
                          ("WARC-Payload-Digest", "sha1:" + _base32(bytes.fromhex(page.digest))),
                          ("X-Payload-Length", len(body)), ("Content-Type", "application/http; msgtype=response")]
                if page.holder:
                    yield _record("revisit", record_id, HTTP_HEAD, [
                        *fields, ("WARC-Refers-To", f"<urn:page:{page.holder}>"),
                        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")])
                    continue
                written = 0
                for n, piece in enumerate(segments(body, segment_bytes), 1):
                    written += len(piece)
                    if n == 1:
                        more = [("WARC-Segment-Number", 1)] if len(piece) < len(body) else []
                        yield _record("response", record_id, HTTP_HEAD + piece, [*fields, *more])
                    else:
                        yield _record("continuation", f"{record_id}:{n}", piece, [
                            *fields[:3], ("WARC-Segment-Number", n), ("WARC-Segment-Origin-ID", f"<{record_id}>"),
                            *([("WARC-Segment-Total-Length", len(HTTP_HEAD) + len(body))] if written == len(body) else [])])

    def rows(batches):
        pending, size = [], 0
        for record in records(batches):
            pending.append(record)
            size += len(record)
            if size >= 8 << 20:
                yield pd.DataFrame({"record": pending})
                pending, size = [], 0
        yield pd.DataFrame({"record": pending})

    (planned.select("page_id", "url", "html", "digest", "holder").mapInPandas(rows, "record binary")
     .select(F.col("record").cast("string").alias("value")).write.options(lineSep=RECORD_END, compression="gzip").text(path))


def _parse(record: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = record.removeprefix(VERSION).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    return fields, rest[:int(fields["Content-Length"])]


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Archive files -> one row per segment; ``segment`` is 0 for a record that is whole.

    A whole record is digested where it is read and leaves no ``chunk``; only the
    segments of large records carry their bytes on.
    """
    def chunks(batches):
        for batch in batches:
            rows = []
            for record in batch["record"]:
                fields, block = _parse(record)
                kind, segment = fields["WARC-Type"], int(fields.get("WARC-Segment-Number", 0))
                origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
                piece = block if kind == "continuation" else block.removeprefix(HTTP_HEAD)
                size, digest = len(piece), _base32(hashlib.sha1(piece).digest())
                if kind == "revisit":
                    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
                refers = fields.get("WARC-Refers-To")
                rows.append((origin[len("<urn:page:"):-1] or None, fields["X-Record-Key"], segment, kind,
                             refers[len("<urn:page:"):-1] if refers else None, size, digest, piece if segment else None))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _CHUNKS.split(", ")])

    return (spark.read.option("lineSep", "\n" + VERSION.decode()).text(path)
            .select(F.col("value").cast("binary").alias("record")).mapInPandas(chunks, _CHUNKS))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Archive files -> one row per page record, with size and digest of the whole payload.

    The segments of a large record meet in order in one task, which keeps only
    the running digest between them.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    schema = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    chunks = read_chunks(spark, path)

    def joined(batches):
        key = page = digest = None
        size = 0
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.record_key != key:
                    if key is not None:
                        done.append((page, size, _base32(digest.digest()), "response", None))
                    key, page, size, digest = row.record_key, row.page_id, 0, hashlib.sha1()
                size += len(row.chunk)
                digest.update(row.chunk)
            yield pd.DataFrame(done, columns=columns)
        if key is not None:
            yield pd.DataFrame([(page, size, _base32(digest.digest()), "response", None)], columns=columns)

    large = (chunks.where("segment > 0").select("page_id", "record_key", "segment", "chunk")
             .repartition("record_key").sortWithinPartitions("record_key", "segment").mapInPandas(joined, schema))
    return (chunks.where("segment = 0").select(*columns).union(large)
            .withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")}))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive in the shared folder and list the records read back from it."""
    path = f"{checkpoint_root(spark)}/warc-{new_run_id()}"
    write_archive(read_table(spark, data_dir, "pages"), path)
    return read_records(spark, path)
