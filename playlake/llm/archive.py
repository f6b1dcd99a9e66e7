"""A content-addressed web archive: each payload is stored once, under its digest.

An archive is a folder with two tables. `payloads` has one row per distinct payload,
keyed by its SHA-256. `headers` has one row per record with its exact WARC and HTTP
header text and the key of its payload. Joining them gives back the records. Of
records with equal payloads, the one with the smallest page id is the response and
the others revisit it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.session import stored

#: Payloads below this many bytes are always stored as responses.
MIN_REVISIT_BYTES = 0

_CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC digests are written.

    Five hexadecimal digits make four base-32 digits; `conv` writes those as 0-9A-V.
    """
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))


def _headers() -> Column:
    """WARC header, empty line and HTTP header of a record; only a response is followed by its payload."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=UTF-8{_CRLF}"),
        _line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(_CRLF),
    )
    is_response = F.col("record_type") == "response"
    block = F.octet_length(http) + F.when(is_response, F.col("payload_bytes")).otherwise(0)
    return F.concat(
        F.lit(f"WARC/1.1{_CRLF}"),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.col("record_id"), F.lit(">"))),
        _line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\r\n]", " ")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(is_response, F.lit("")).otherwise(
            F.concat(
                F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_CRLF}"),
                _line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), F.col("first.record_id"), F.lit(">"))),
                _line("Refers-To-Page", F.coalesce(F.col("first.page_id").cast("string"), F.lit(""))),
            )
        ),
        F.lit(f"Content-Type: application/http; msgtype=response{_CRLF}"),
        _line("Content-Length", block.cast("string")),
        F.lit(_CRLF),
        http,
    )


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive every row of `pages` (page_id, url, html) in the new folder `path`.

    A null html is an empty payload. Rows that repeat a page id are records of their own. A null page id
    comes after all others when the response of a payload is chosen.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    key = F.sha2("payload", 256).alias("key")
    rows.select(key, "payload").dropDuplicates(["key"]).write.parquet(f"{path}/payloads")

    # The record ids are random, so they are written down before anything refers to them.
    rows.select(
        F.expr("uuid()").alias("record_id"), "page_id", "url", key, F.octet_length("payload").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    ).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    order = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "record_id")
    # Stored before the join, so that Spark can split the records of a frequent payload.
    first = stored(index.groupBy("key").agg(F.min(order).alias("first")), "responses")
    is_first = (F.col("record_id") == F.col("first.record_id")) | (F.col("payload_bytes") < min_revisit_bytes)
    index.join(first, "key").withColumn("record_type", F.when(is_first, "response").otherwise("revisit")).select(
        "page_id", "key", _headers().alias("header")
    ).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, header, payload) of every record; fails if a payload does not match its digest."""
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = payloads.select(
        "key",
        F.when(F.sha2("payload", 256) == F.col("key"), F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("key"))).cast("binary"))
        .alias("payload"),
    )
    return spark.read.parquet(f"{path}/headers").join(sound, "key").select("page_id", "header", "payload")


def header_field(name: str) -> Column:
    """The value of a WARC header field, or null."""
    value = F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def record_bytes() -> Column:
    """The record as it stands in a WARC file, with the two line ends that close it."""
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat(F.col("header").cast("binary"), body, F.lit((_CRLF * 2).encode()))
