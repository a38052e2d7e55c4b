"""Content-addressed web archive.

Pages become WARC records in two tables. ``headers`` keeps the exact header
block of every record. ``payloads`` keeps each different payload once, under its
SHA-256 digest, which is checked again on reading. A join of the two gives the
original records back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.llm.staging import text_bytes
from goldsmith.sources.tables import shared_dir

#: Payloads with fewer bytes are cheaper to repeat than to refer to.
LEAST_REVISIT = 100
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER = rf"""concat(
  'WARC/1.1\r\nWARC-Type: ', kind,
  '\r\nWARC-Record-ID: <urn:page:', coalesce(cast(page_id AS string), 'none'), '>',
  coalesce(concat('\r\nWARC-Target-URI: ', replace(replace(url, '\r', '%0D'), '\n', '%0A')), ''),
  '\r\nWARC-Date: ', date,
  '\r\nWARC-Payload-Digest: sha256:', digest,
  CASE WHEN kind = 'revisit' THEN concat('\r\nWARC-Profile: {_REVISIT}\r\nWARC-Refers-To: <urn:page:', first, '>') ELSE '' END,
  '\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', CASE WHEN kind = 'revisit' THEN 0 ELSE bytes END, '\r\n\r\n')"""


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``pages`` (page_id, url, html) below ``folder``, which must be new.

    Of pages with one payload of at least 100 bytes, the smallest page_id is the
    response and the others revisit it. Smaller payloads are responses always. A
    null html is an empty payload. Rows that repeat the response's page_id and
    payload are responses too. A page without page_id revisits a page that has
    one. Line breaks in a url are escaped. ``date`` is the capture time, which
    the pages do not carry. Other columns are ignored.
    """
    page = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        text_bytes("html").alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    page.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{folder}/payloads")
    small = page.select("page_id", "url", "digest", F.octet_length("payload").alias("bytes"))
    first = small.groupBy("digest").agg(F.min("page_id").alias("first"))
    kinds = small.join(first, "digest").withColumn("date", F.lit(date)).withColumn(
        "kind", F.expr(f"CASE WHEN bytes < {LEAST_REVISIT} OR page_id <=> first THEN 'response' ELSE 'revisit' END"))
    kinds.select("digest", F.expr(_HEADER).alias("header")).write.parquet(f"{folder}/headers")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of every record header, parsed from the archived blocks."""
    field = lambda name, pattern: F.expr(rf"nullif(regexp_extract(header, '\r\n{name}: {pattern}\r\n', 1), '')")
    return spark.read.schema("digest string, header string").parquet(f"{folder}/headers").select(
        "header", "digest", field("WARC-Type", "([a-z]+)").alias("record_type"),
        field("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI", r"([^\r]*)").alias("url"),
        field("WARC-Payload-Digest", "sha256:([0-9a-f]{64})").alias("payload_digest"),
        field("WARC-Refers-To", "<urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"))


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored payload; fails if one no longer has its digest."""
    stored = spark.read.schema("digest string, payload binary").parquet(f"{folder}/payloads")
    whole = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
    broken = F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest")))
    return stored.select("digest", F.coalesce(whole, broken.cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Whole WARC records as bytes (a revisit has no body), their headers, and each page's full payload."""
    joined = read_headers(spark, folder).join(read_payloads(spark, folder), "digest")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n"))
    return joined.select("page_id", "url", "record_type", "refers_to", "payload_digest", "header", "payload", record.alias("record"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, then list each page's record as rebuilt from the archive.

    The payload's size is that of the record's body; a revisit has none, so
    there it is the size of the payload that it refers to.
    """
    folder = f"{shared_dir(spark)}/goldsmith-llm/archive-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), folder)
    size = "octet_length(record) - octet_length(header) - 4 + if(record_type = 'revisit', octet_length(payload), 0)"
    return read_records(spark, folder).select(
        "page_id", F.expr(f"cast({size} AS bigint)").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "url")
