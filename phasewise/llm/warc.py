"""Deduplicated web archives: repeated payloads are stored once and revisited.

Headers are grouped by payload digest, the payload's first page becomes the
response, and every other page a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORDS_PER_FILE = 5000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = "\r\n\r\n"


@F.pandas_udf(T.StringType())
def payload_digest(payloads):
    """Upper-case base32 SHA-1 of the UTF-8 text."""
    return payloads.map(lambda p: base64.b32encode(hashlib.sha1(p.encode()).digest()).decode())


def _lines(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[c for name, value in fields for c in (F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))])


def write_archives(pages: DataFrame, path: str, date: datetime | None = None, least_bytes: int = 0,
                   key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a WARC record per page to files in the folder ``path``, which
    must not exist yet.

    Of pages with equal payloads of at least ``least_bytes``, that with the
    smallest ``key`` is the response; the others are revisits without payload.
    A null payload is an empty one, a null URL an empty one, and line ends and
    spaces in URLs are escaped. A row with a null key is a revisit if any row
    with a key has its payload, else a response. Rows that share the smallest
    key are all responses. An empty table gives no records.

    Only digests travel: the table of first pages holds the repeated payloads'
    digests alone, and pages are joined with it as they are read.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = (pages.select(F.col(key).alias("key"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"\s", "%20")
                         .alias("url"), payload.alias("payload"))
            .withColumn("size", F.octet_length("payload")).withColumn("digest", payload_digest("payload")))
    firsts = (rows.filter(F.col("size") >= least_bytes).groupBy("digest")
              .agg(F.min("key").alias("first"), F.min_by("url", "key").alias("first_url"), F.count("*").alias("n"))
              .filter("n > 1").select(F.col("digest").alias("d"), "first", "first_url"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    record_id = lambda k: F.concat(F.lit("<urn:page:"), F.coalesce(k.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.coalesce(~F.col("first").eqNullSafe(F.col("key")) & F.col("first").isNotNull(), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", record_id(F.col("key"))),
               ("WARC-Date", F.lit(stamp)), ("WARC-Target-URI", F.col("url")),
               ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))),
        F.when(revisit, _lines(("WARC-Profile", F.lit(REVISIT_PROFILE)), ("WARC-Refers-To", record_id(F.col("first"))),
                               ("WARC-Refers-To-Target-URI", F.col("first_url")))).otherwise(""),
        _lines(("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length(block))),
        F.lit("\r\n"), block)
    # Each row and the text writer's line separator make one complete record.
    (rows.join(firsts, F.col("digest") == F.col("d"), "left").select(record.alias("value"))
     .write.option("lineSep", _RECORD_END).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(path))


_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")
RECORDS = T.StructType([T.StructField(n, t) for n, t in (
    ("page_id", T.LongType()), ("url", T.StringType()), ("payload_bytes", T.LongType()),
    ("payload_digest", T.StringType()), ("record_type", T.StringType()), ("refers_to", T.LongType()))])


def records_of(archive: bytes):
    """Header fields, HTTP fields and payload of every record of an archive."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        fields = {k.lower(): v for k, v in _FIELD.findall(archive, at, body)}
        end = body + int(fields[b"content-length"])
        payload = archive.index(b"\r\n\r\n", body, end) + 4
        yield fields, {k.lower(): v for k, v in _FIELD.findall(archive, body, payload)}, archive[payload:end]
        at = end + len(_RECORD_END)


def _page(urn: bytes) -> int | None:
    number = urn.removeprefix(b"<urn:page:").removesuffix(b">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``: :data:`RECORDS`.

    Size and digest are those of the full payload, for revisits too. Records
    are found by their lengths, so payloads may hold anything.
    """
    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for warc, http, payload in records_of(gzip.decompress(content.as_py())):
                    kind = warc[b"warc-type"].decode()
                    size = len(payload) if kind == "response" else int(http[b"content-length"])
                    refers = _page(warc[b"warc-refers-to"]) if kind == "revisit" else None
                    rows.append((_page(warc[b"warc-record-id"]), warc[b"warc-target-uri"].decode(), size,
                                 warc[b"warc-payload-digest"].decode().removeprefix("sha1:"), kind, refers))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    types, names = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()], RECORDS.names
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORDS)
