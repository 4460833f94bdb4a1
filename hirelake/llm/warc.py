"""Deduplicated WARC archives of web pages, and reading them back.

Payloads with equal digests are stored once. Only headers (id, digest, size)
are shuffled by digest to find each payload's original; the decision then joins
the page by its id, so a payload that a third of all pages share never meets in
one task. Archives are written by Spark's own writer, whose commit protocol
leaves no partial files when a task is repeated.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import ensure_checkpoint_dir

CRLF = "\r\n"
BREAK = CRLF + CRLF
RECORD = "urn:record:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records handed to Spark at once when archives are read.
ROWS_AT_ONCE = 500
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes long, payload binary")


def sha1_base32(c: Column) -> Column:
    """SHA-1 of a column's bytes in upper-case base32, as WARC digests are written."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(F.sha1(c), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, alphabet)


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD}"), F.url_encode(record_id), F.lit(">"))


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``id, digest, original``: the id of the response that holds each page's
    payload (the largest id of equal payloads), or the page's own id where its
    payload is smaller than ``min_bytes``. ``headers`` has ``id, digest, bytes``."""
    originals = headers.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.max("id").alias("original"))
    return headers.join(originals, "digest", "left").select(
        "id", "digest", F.when(F.col("bytes") >= min_bytes, F.col("original")).otherwise(F.col("id")).alias("original"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, id_col: str = "page_id",
                   uri_col: str = "url", payload_col: str = "html") -> None:
    """Write one WARC 1.1 record per page under ``path`` (a new folder of gzip
    files): the whole payload as a response, or a revisit record that refers to the
    response with an equal payload.

    A null payload is empty, a null address is written as ``about:blank``, and
    white space or control characters in an address are percent-encoded. Rows
    repeated under one id become equal records. A page without an id is always
    a response. Other columns are ignored."""
    p = pages.select(F.col(id_col).alias("id"), F.col(uri_col).alias("uri"),
                     F.coalesce(payload_col, F.lit("")).alias("payload"))
    headers = p.select("id", sha1_base32(F.col("payload")).alias("digest"),
                       F.octet_length("payload").alias("bytes")).where(F.col("id").isNotNull()).distinct()
    resolved = resolve_revisits(headers, min_bytes)
    # Joined on id and digest: rows that repeat an id with another payload keep their own decision.
    own = p.withColumn("digest", sha1_base32(F.col("payload")))
    revisit = F.coalesce(F.col("original") != F.col("id"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    uri = F.regexp_replace(F.coalesce("uri", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{CRLF}WARC-Record-ID: "), _urn(F.coalesce(F.col("id").cast("string"), F.lit(""))),
        F.lit(f"{CRLF}WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                                    "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{CRLF}WARC-Target-URI: "), uri,
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{CRLF}WARC-Profile: {REVISIT_PROFILE}{CRLF}WARC-Refers-To: "),
                                 _urn(F.col("original").cast("string")))).otherwise(F.lit("")),
        F.lit(f"{CRLF}Content-Type: application/http;msgtype=response{CRLF}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(BREAK), block)
    # The writer ends each value with the separator, which is what ends a WARC record.
    own.join(resolved, ["id", "digest"], "left").select(record.alias("value")) \
        .write.option("lineSep", BREAK).option("compression", "gzip").text(path)


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record, taken by Content-Length, so a
    payload may hold anything, also text that looks like a record. One record
    is held at a time."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while line := archive.readline().decode("utf-8", "replace").rstrip(CRLF):
            name, value = line.split(": ", 1)
            fields[name] = value
        block = archive.read(int(fields["Content-Length"]))
        if archive.read(4) != BREAK.encode():
            raise ValueError(f"{fields['WARC-Record-ID']} does not end where its length says")
        yield fields, block


def _record_id(urn: str | None) -> str | None:
    return unquote_plus(urn[len(RECORD) + 1:-1]) or None if urn else None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record under ``path``. Digest and size of a response are
    computed from its payload; a revisit's size is null until ``follow_revisits``.
    Without ``payloads`` that column is null."""
    def row(fields: dict[str, str], block: bytes) -> dict[str, object]:
        response = fields["WARC-Type"] == "response"
        payload = block.split(BREAK.encode(), 1)[1] if response else None
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
        return {"record_id": _record_id(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
                "refers_to": _record_id(fields.get("WARC-Refers-To")), "target_uri": fields["WARC-Target-URI"],
                "payload_digest": digest, "payload_bytes": len(payload) if response else None,
                "payload": payload if payloads else None}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                records = parse_records(gzip.open(io.BytesIO(content.as_py())))
                while rows := [row(*record) for record in islice(records, ROWS_AT_ONCE)]:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)

    return spark.read.format("binaryFile").load(path).where(F.col("length") > 0).select("content") \
        .mapInArrow(run, RECORD_SCHEMA)


ARROW_SCHEMA = pa.schema([(n, pa.string()) for n in ("record_id", "record_type", "refers_to", "target_uri", "payload_digest")]
                         + [("payload_bytes", pa.int64()), ("payload", pa.binary())])


def follow_revisits(records: DataFrame) -> DataFrame:
    """Records with the payload size of each revisit taken from the response it
    refers to. Responses are joined by id and digest, so a broken reference
    shows as a null size."""
    ensure_checkpoint_dir(records.sparkSession)
    headers = records.drop("payload").checkpoint()
    originals = headers.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("original_bytes")).distinct()
    revisits = headers.where(F.col("record_type") == "revisit").join(originals, ["refers_to", "payload_digest"], "left") \
        .withColumn("payload_bytes", F.col("original_bytes")).select(headers.columns)
    return headers.where(F.col("record_type") == "response").unionByName(revisits)
