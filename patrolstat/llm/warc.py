"""Web archives (WARC 1.1) in which each payload is stored once.

Records with equal payloads are settled on their headers alone: digests are
grouped, one record per digest stays a response, and the others become
revisits that name it. The archives are written by Spark's text writer, whose
line separator closes each record, so they can lie in any store that Spark
reaches, and a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_ID = "urn:page:"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, the usual form of digests in web archives."""
    hexed = F.sha1(payload.cast("binary"))
    digits = [F.lpad(F.conv(F.substring(hexed, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, *, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0, records_per_file: int = 20_000,
                   captured: datetime | None = None) -> None:
    """Write one record per row of `pages` to new gzip archives under `path`.

    Of the records that share a payload of at least `least_bytes` bytes, the one
    with the largest id is the response; the others are revisits that refer to
    it. Smaller payloads are always stored. NULL payloads are empty, a NULL URL
    is replaced by the record's own name, and a record without id is a response
    that no revisit names unless it has no twin with an id. Rows that repeat
    both id and payload are all of one kind. Other columns are ignored.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = F.concat(F.lit(_ID), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    url = F.regexp_replace(F.coalesce(F.col(url_column), name), r"[\x00-\x20]+", "%20")
    records = pages.select(F.col(id_column).alias("id"), name.alias("name"), url.alias("url"),
                           F.coalesce(payload_column, F.lit("")).alias("payload")) \
        .withColumn("digest", base32_sha1(F.col("payload"))).withColumn("bytes", F.octet_length("payload"))
    originals = records.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(
        F.max(F.struct("id", "name", "url")).alias("original"), F.count("*").alias("n")).where("n > 1").select("digest", "original")
    settled = records.join(originals, "digest", "left").withColumn(
        "revisit", F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original.id")))

    http = F.concat(F.lit(_HTTP), F.col("bytes"), F.lit("\r\n\r\n"))
    kind = F.when(F.col("revisit"), F.concat(
        F.lit(f"revisit\r\nWARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <"), F.col("original.name"),
        F.lit(">\r\nWARC-Refers-To-Target-URI: "), F.col("original.url"), F.lit(f"\r\nWARC-Refers-To-Date: {date}"))).otherwise("response")
    length = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <"), F.col("name"),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), length, F.lit("\r\n\r\n"),
        http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    settled.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip") \
        .option("maxRecordsPerFile", records_per_file).text(path)


def records_of(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an open archive."""
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str, *, payload: bool = True) -> DataFrame:
    """The records under `path`: page_id and refers_to (ids as text, NULL where there is none), record_type, url,
    payload_bytes and payload_digest (both of the full payload, also for revisits), and on request the payload."""
    columns = ["page_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * payload
    schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in columns])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    for headers, block in records_of(archive):
                        http, _, body = block.partition(b"\r\n\r\n")
                        rows.append({
                            "page_id": headers["warc-record-id"].strip("<>").removeprefix(_ID) or None,
                            "record_type": headers["warc-type"], "url": headers["warc-target-uri"],
                            "refers_to": headers.get("warc-refers-to", "").strip("<>").removeprefix(_ID) or None,
                            "payload_bytes": int(http.rpartition(b":")[2]),
                            "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:")}
                            | ({"payload": body if headers["warc-type"] == "response" else None} if payload else {}))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    fields = ", ".join(f"{c} {'bigint' if c == 'payload_bytes' else 'binary' if c == 'payload' else 'string'}" for c in columns)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, fields)
