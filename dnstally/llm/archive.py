"""Keep web pages as WARC records, with every payload stored once.

An archive is a folder with two tables. `payloads` has each distinct payload under its SHA-256
digest. `headers` has one row per record: the exact bytes that precede the payload in a WARC file,
and the payload's digest. Joining the two gives back the original records. Digests are computed
anew when payloads are read, so a damaged payload is noticed.

A page whose payload another page already has becomes a revisit record, which names that page's
record instead of repeating the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnstally.llm.groups import join_groups
from dnstally.session import new_work_dir, snapshot

# Records that are joined with one copy of their payload; a payload with more is joined in pieces.
PIECE_RECORDS = 10_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(hex_digest: Column) -> Column:
    """A hexadecimal SHA-1 digest in upper-case base 32: five hexadecimal digits are four characters."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(page_id.cast("string")), F.lit("")), F.lit(">"))


def _page_id(header: str, field: str) -> Column:
    """The page id in a header field that holds a record id; null if it has none."""
    return F.url_decode(F.nullif(F.regexp_extract(header, rf"(?m)^{field}: <urn:page:([^>]*)>", 1), F.lit("")))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def record_header(is_response: Column, first_id: Column) -> Column:
    """What a WARC file has before the payload: the record's own fields, then those of HTTP.

    Uses the columns page_id, url, sha1 and n_bytes. White space in a URL would break the line, so it
    is escaped.
    """
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _field("Content-Length", F.col("n_bytes").cast("string")),
        F.lit("\r\n"),
    )
    length = F.length(http) + F.when(is_response, F.col("n_bytes")).otherwise(0)
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(is_response, "response").otherwise("revisit")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        _field("WARC-Refers-To", F.when(~is_response, _record_id(first_id))),
        _field("WARC-Profile", F.when(~is_response, REVISIT_PROFILE)),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        _field("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        http,
    )


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record per row of `pages` (page_id, url, html) to a new archive.

    The payload is the html in UTF-8; null counts as empty. Of records with equal payloads of at
    least `least_bytes` bytes the one with the smallest page_id is the response and the others
    revisit it; smaller payloads are all responses. Rows that repeat the response's page_id are
    responses too. A null page_id is never the smallest unless there is no other; then all its rows
    are responses. Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    payloads = pages.groupBy("digest").agg(
        F.first("payload").alias("payload"), F.min("page_id").alias("first_id"), F.count("*").alias("n_records")
    )
    payloads.write.parquet(f"{folder}/payloads")

    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first_id", "n_records")
    rows = snapshot(pages.select("page_id", "url", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("n_bytes")))
    is_response = F.col("page_id").eqNullSafe(F.col("first_id")) | (F.col("n_bytes") < least_bytes)
    headers = join_groups(rows, stored, "digest", "n_records").select(
        record_header(is_response, F.col("first_id")).alias("header"), "digest", _piece(F.xxhash64("page_id", "url")).alias("piece")
    )
    headers.write.parquet(f"{folder}/headers")


def _pieces() -> Column:
    return F.ceil(F.col("n_records") / PIECE_RECORDS)


def _piece(number: Column) -> Column:
    return F.pmod(number, _pieces())


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, one row each.

    Columns: page_id and refers_to (text, as in the headers), url, record_type, header, payload (whole,
    also for revisits), payload_bytes, payload_digest (SHA-1 in base 32, of the payload as it is
    stored), and intact: whether the payload still has the digest it was stored under.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest",
        F.explode(F.sequence(F.lit(0).cast("long"), _pieces() - 1)).alias("piece"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32(F.sha1("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("digest")).alias("intact"),
    )
    return spark.read.parquet(f"{folder}/headers").join(payloads, ["digest", "piece"]).select(
        _page_id("header", "WARC-Record-ID").alias("page_id"),
        F.nullif(F.regexp_extract("header", r"(?m)^WARC-Target-URI: (\S*)", 1), F.lit("")).alias("url"),
        F.regexp_extract("header", r"(?m)^WARC-Type: (\S+)", 1).alias("record_type"),
        _page_id("header", "WARC-Refers-To").alias("refers_to"),
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
        "intact",
    )


def export_warc(records: DataFrame, folder: str) -> None:
    """Write records of `read_archive` as compressed WARC files, for tools that read that format."""
    content = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), content).cast("string")
    records.select(record.alias("value")).write.options(lineSep="\r\n\r\n", compression="gzip").text(folder)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of a folder and report each page's record as the archive gives it back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archive = new_work_dir(spark, "archive")
    write_archive(pages, archive)
    kind = pages.schema["page_id"].dataType
    return read_archive(spark, archive).select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "intact",
    )
