"""A content-addressed web archive in WARC terms.

The archive is two tables.  ``payloads`` stores each distinct payload once,
deflated, under its SHA-256; ``headers`` keeps the exact header block of every record with the key
of its payload.  Of the records with equal payloads, the one with the largest id
is the response and the others are revisits that refer to it.  Reading joins the
tables again and checks every payload against its key.
"""

from __future__ import annotations

import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_URN = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@F.arrow_udf(T.BinaryType())
def deflated(payloads: pa.Array) -> pa.Array:
    return pa.array([None if p is None else zlib.compress(p, 4) for p in payloads.to_pylist()], pa.binary())


@F.arrow_udf(T.BinaryType())
def inflated(payloads: pa.Array) -> pa.Array:
    return pa.array([None if p is None else zlib.decompress(p) for p in payloads.to_pylist()], pa.binary())


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32 (32 characters, no padding)."""
    # Five hexadecimal digits are 20 bits, hence four base32 digits.
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), i * 5 + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines of the fields that have a value."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields])


def write_archive(pages: DataFrame, id_col: str, url_col: str, html_col: str, path: str, written_at: datetime | None = None) -> None:
    """Write one record per row of ``pages`` into a new archive folder ``path``.

    A null text is an empty payload, a null id or URL leaves its field out, and line
    ends in a URL are percent-encoded.  Rows that repeat both id and payload are
    records of their own, each of them a response; the payload is still stored once.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    described = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(F.regexp_replace(F.col(url_col), "\r", "%0D"), "\n", "%0A").alias("url"),
        F.sha2(payload, 256).alias("payload_key"),
        base32_sha1(payload).alias("digest"),
        F.octet_length(payload).alias("size"),
    )
    described.write.parquet(f"{path}/described")
    described = spark.read.parquet(f"{path}/described")
    responses = described.groupBy("payload_key").agg(F.max("id").alias("response"))
    records = described.join(responses, "payload_key")
    is_response = F.col("id").eqNullSafe(F.col("response"))
    urn = lambda c: F.concat(F.lit(f"<{RECORD_URN}"), c.cast("string"), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _lines(
            ("WARC-Type", F.when(is_response, "response").otherwise("revisit")),
            ("WARC-Record-ID", urn(F.col("id"))),
            ("WARC-Date", F.lit(date)),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(~is_response, F.lit(PROFILE))),
            ("WARC-Refers-To", F.when(~is_response, urn(F.col("response")))),
            ("Content-Type", F.lit("text/html; charset=utf-8")),
            ("Content-Length", F.when(is_response, F.col("size")).otherwise(0).cast("string")),
        ),
        F.lit("\r\n"),
    )
    records.select(F.col("id").alias("record_id"), header.cast("binary").alias("header"), "payload_key").write.parquet(f"{path}/headers")
    # Only rows whose id is a response's bring their payload along.  Ids are matched by
    # hash, which a null has too; where two ids share one, their payloads are equal.
    chosen = responses.select(F.xxhash64("response").alias("_id"), "payload_key")
    stored = pages.select(F.xxhash64(id_col).alias("_id"), F.sha2(payload, 256).alias("payload_key"), deflated(payload).alias("payload"))
    # Repeated rows share id and key, and already lie together after the join.
    stored = stored.join(chosen, ["_id", "payload_key"]).dropDuplicates(["_id", "payload_key"])
    stored.select("payload_key", "payload").write.parquet(f"{path}/payloads")


def _field(header: Column, name: str) -> Column:
    value = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its exact ``header``, parsed fields and whole ``payload``.

    A payload that no longer matches its key fails the read.  ``record`` is the
    record as it stands in a WARC file: header block, content and two line ends.
    """
    stored = spark.read.parquet(f"{path}/payloads").withColumn("payload", inflated("payload"))
    intact = F.when(F.sha2("payload", 256) == F.col("payload_key"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "payload_key")).cast("binary")
    )
    payloads = stored.select("payload_key", intact.alias("payload")).select(
        "payload_key", "payload", F.octet_length("payload").cast("bigint").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    headers = spark.read.parquet(f"{path}/headers").withColumn("_text", F.col("header").cast("string"))
    content = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit("").cast("binary"))
    return (
        headers.join(payloads, "payload_key")
        .withColumn("record_type", _field(F.col("_text"), "WARC-Type"))
        .select(
            "record_id",
            "record_type",
            _field(F.col("_text"), "WARC-Target-URI").alias("url"),
            F.regexp_extract(_field(F.col("_text"), "WARC-Refers-To"), f"{RECORD_URN}([^>]*)>", 1).alias("refers_to"),
            "payload_bytes",
            "payload_digest",
            "header",
            "payload",
            F.concat("header", content, F.lit("\r\n\r\n").cast("binary")).alias("record"),
        )
    )
