"""Web archives: writing captures as WARC records, reading records, and joining them into captures.

A capture is spread over several records: the request, the response (or a revisit, if the same
payload is stored elsewhere) and metadata. They name each other through ``WARC-Concurrent-To``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.llm.common import text_slices
from mapweave.session import shared_folder
from mapweave.sources.tables import read_table

BREAK = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "captured-page"
"""The metadata field that holds a capture's own id."""

RECORDS = ("record_id string, record_type string, target_uri string, date string, concurrent_to string, "
           "refers_to string, payload_digest string, payload_bytes long, http_head string, payload binary, "
           "fields map<string, string>")


def revisits(captures: DataFrame) -> DataFrame:
    """``(capture_id, refers_to)`` of the captures whose payload a later capture has as well.

    The largest ``capture_id`` with a payload keeps it; only digests and ids are shuffled.
    """
    digests = captures.select("capture_id", F.sha1(F.coalesce("payload", F.lit("")).cast("binary")).alias("digest"))
    kept = (digests.groupBy("digest").agg(F.max("capture_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).drop("copies"))
    return digests.join(kept, "digest").where(F.col("capture_id") != F.col("refers_to")).select("capture_id", "refers_to")


def _record_id(kind: str, capture_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=xxhash.xxh3_128_digest(f'{kind} {capture_id}'))}>"


def _record(kind: str, capture_id: int, url: str | None, date: str, content_type: str, block: str,
            size: int, **more: str) -> str:
    """One record without the two line breaks that close it."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": _record_id("capture" if kind == "revisit" or kind == "response"
                                                              else kind, capture_id),
              "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = "".join(url.split())
    fields |= {name.replace("_", "-"): value for name, value in more.items()}
    fields |= {"Content-Type": content_type, "Content-Length": str(size)}
    return BREAK.join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items()), "", block])


def capture_records(capture_id: int, url: str | None, payload: str, refers_to: int | None, date: str) -> list[str]:
    """The request, response or revisit, and metadata records of one capture."""
    own, data = _record_id("capture", capture_id), payload.encode()
    digest = "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    scheme, _, rest = (url or "").partition("://")
    host, _, path = rest.partition("/")
    request = BREAK.join([f"GET /{''.join(path.split())} HTTP/1.1", f"Host: {''.join(host.split())}", "", ""])
    head = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(data)}", "", ""])
    note = f"{CAPTURED}: {capture_id}{BREAK}"
    if refers_to is None:
        answer = _record("response", capture_id, url, date, "application/http;msgtype=response", head + payload,
                         len(head) + len(data), WARC_Payload_Digest=digest)
    else:
        answer = _record("revisit", capture_id, url, date, "application/http;msgtype=response", head, len(head),
                         WARC_Profile=REVISIT_PROFILE, WARC_Refers_To=_record_id("capture", refers_to),
                         WARC_Payload_Digest=digest)
    return [_record("request", capture_id, url, date, "application/http;msgtype=request", request,
                    len(request.encode()), WARC_Concurrent_To=own),
            answer,
            _record("metadata", capture_id, url, date, "application/warc-fields", note, len(note), WARC_Concurrent_To=own)]


def write_archive(captures: DataFrame, folder: str, date: str, records_per_file: int = 30000) -> None:
    """Write ``(capture_id, url, payload)`` rows as gzipped WARC files into a new ``folder``.

    Each capture becomes a request, a response and a metadata record. Of captures with equal payloads
    only the one with the largest id stores it; the others are revisits of that one. A null payload is
    empty, a null url leaves out the target; rows without an id can't be named and are refused.
    """
    known = revisits(captures).withColumnRenamed("capture_id", "revisit_id")
    rows = (captures.join(known, F.col("capture_id") == F.col("revisit_id"), "left")
            .select(F.col("capture_id").cast("long"), F.col("url").cast("string"), F.col("payload").cast("string"),
                    F.col("refers_to").cast("long")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "payload"):
            records = []
            for capture_id, url, payload, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if capture_id is None:
                    raise ValueError("a capture has no capture_id")
                records += capture_records(capture_id, url, payload or "", refers_to, date)
            yield pa.record_batch([pa.array(records, pa.string())], ["value"])

    # The text writer puts the separator after every record, which is how WARC closes one.
    (rows.mapInArrow(run, "value string").write.option("lineSep", BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def _fields(lines: str) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, colon, value in
            (line.partition(":") for line in lines.split(BREAK)) if colon}


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an open archive file, one by one, in the order of the columns of RECORDS."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = []
        while (line := stream.readline()).strip():
            head.append(line.decode("utf-8", "replace").rstrip("\r\n"))
        named = _fields(BREAK.join(head))
        block = stream.read(int(named.get("content-length", 0)))
        kind, http, payload, fields = named.get("warc-type"), None, block, None
        digest, size = named.get("warc-payload-digest", "").removeprefix("sha1:") or None, len(block)
        if named.get("content-type", "").startswith("application/http"):
            top, _, payload = block.partition(b"\r\n\r\n")
            http, size = top.decode("utf-8", "replace"), len(payload)
        elif named.get("content-type", "").startswith("application/warc-fields"):
            fields = _fields(block.decode("utf-8", "replace"))
        if kind == "revisit":
            size, payload = int(_fields(http or "").get("content-length", 0)), None
        elif kind == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield (named.get("warc-record-id"), kind, named.get("warc-target-uri"), named.get("warc-date"),
               named.get("warc-concurrent-to"), named.get("warc-refers-to"), digest, size, http, payload, fields)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the WARC files in ``folder``, gzipped or not.

    Of responses, ``payload_digest`` is computed from the payload read; of revisits, digest and size are
    those of the payload they refer to. Files are unpacked as a stream, one in each task.
    """
    types = [pa.string()] * 7 + [pa.int64(), pa.string(), pa.binary(), pa.map_(pa.string(), pa.string())]
    names = [field.strip().split()[0] for field in RECORDS.replace("map<string, string>", "map").split(",")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [[list(x.items()) if isinstance(x, dict) else x for x in column] for column in zip(*rows)]
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (value for batch in batches for value in batch.column("content")):
            stream = io.BytesIO(content.as_buffer())
            zipped = stream.read(2) == b"\x1f\x8b"
            stream.seek(0)
            if zipped:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
            rows, held = [], 0
            for row in parse_records(stream):
                rows.append(row)
                held += len(row[9] or b"")
                if held > 1 << 22 or len(rows) == 5000:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: its response or revisit with its request and metadata.

    Requests and metadata are joined to a response if either names the other as concurrent. Several
    metadata records of a capture become one map, of several requests the first by id is taken. Missing
    parts are null. Records that belong to no response form no capture.
    """
    answers = records.where(F.col("record_type").isin("response", "revisit"))
    backward = (answers.where(F.col("concurrent_to").isNotNull())
                .select(F.col("record_id").alias("answer"), F.col("concurrent_to").alias("named")))
    others = (records.where(F.col("record_type").isin("request", "metadata"))
              .select("record_id", "record_type", "concurrent_to", "http_head", "fields")
              .join(backward, F.col("record_id") == F.col("named"), "left")
              .withColumn("capture", F.coalesce("answer", "concurrent_to")))
    pairs = F.flatten(F.collect_list(F.map_entries("fields")))
    parts = others.where(F.col("capture").isNotNull()).groupBy("capture").agg(
        F.min(F.when(F.col("record_type") == "request", F.struct("record_id", "http_head"))).alias("request"),
        F.array_distinct(pairs).alias("metadata"))
    answer = F.struct("http_head", "payload", "payload_bytes", "payload_digest").alias("response")
    return (answers.join(parts, F.col("record_id") == F.col("capture"), "left")
            .select("record_id", "record_type", "target_uri", "date", "refers_to", "request", answer, "metadata"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all crawled pages into an archive and tell how each is held in it, from what is read back.

    ``refers_to`` is the page whose payload a revisit repeats.
    """
    folder = f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}"
    pages = read_table(spark, base, "pages")
    write_archive(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload")), folder,
                  "2025-01-01T00:00:00Z")
    captured = F.filter("metadata", lambda field: field["key"] == CAPTURED)[0]["value"].cast("long")
    captures = assemble_captures(read_records(spark, folder)).select(
        captured.alias("page_id"), "response.payload_bytes", "response.payload_digest", "record_type", "record_id",
        # A response names itself, so that responses don't meet in one task under an empty key.
        F.coalesce("refers_to", "record_id").alias("named"))
    stored = captures.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("named"), F.col("page_id").alias("refers_to"))
    refers_to = F.when(F.col("record_type") == "revisit", F.col("refers_to"))
    return (captures.join(stored, "named", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", refers_to.alias("refers_to")))
