"""A content-addressed web archive.

An archive is two tables. ``payloads`` holds the bytes of each distinct payload
once, under its SHA-256. ``records`` holds every record's exact WARC header
block and the digest of its payload. Original records are put together again
by a join, and each payload is checked against its digest on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import materialize, work_folder

RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "2021-12-31T00:00:00Z"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
COUNTING_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(content: Column) -> Column:
    """The SHA-1 as WARC headers write it: 32 upper-case base32 digits.

    Five hex digits are twenty bits, which are four base32 digits.
    """
    hex_digits = F.sha1(content)
    groups = [F.lpad(F.conv(F.substring(hex_digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), COUNTING_DIGITS, BASE32_DIGITS)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Line breaks can't leave their field."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, "[\\r\\n]", "%0A"), F.lit("\r\n")), F.lit(""))


def _header(captured: str) -> Column:
    revisit = F.col("refers_to").isNotNull()
    body_bytes = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.col("page_id").cast("string"), F.lit(">"))),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(captured)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _field("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", body_bytes.cast("string")),
        F.lit("\r\n" + HTTP_HEAD),
    )


def write_archive(pages: DataFrame, path: str, min_payload_bytes: int = 0, captured: str = CAPTURED) -> None:
    """Write page_id, url and html as an archive under ``path``, a new folder.

    Of pages with equal payloads of at least ``min_payload_bytes``, the one
    with the largest page_id is stored as the response; the others revisit it.
    A null html is an empty payload. Repeated rows give repeated records. Pages
    without a page_id keep their payloads, in records without an id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    facts = materialize(
        pages.select(
            "page_id", "url", F.sha2(payload, 256).alias("sha256"), sha1_base32(payload).alias("sha1"), F.octet_length(payload).cast("long").alias("payload_bytes")
        ),
        "payload-facts",
    )
    keepers = facts.groupBy("sha256").agg(F.max("page_id").alias("keeper"))
    large = F.col("payload_bytes") >= min_payload_bytes
    records = facts.join(keepers, "sha256").withColumn("refers_to", F.when(large & ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper")))
    records.select(_header(captured).alias("header"), "sha256").write.parquet(f"{path}/records")
    # The keeper's row brings the bytes, so that equal payloads never meet in
    # one task. A repeated keeper row must not store them twice.
    rows = pages.select(F.col("page_id").alias("keeper"), payload.alias("payload"))
    unclear = facts.groupBy("page_id").count().where("count > 1 OR page_id IS NULL").select(F.col("page_id").alias("unclear_id"))
    unclear = materialize(unclear, "unclear-pages")
    is_unclear = F.col("keeper").eqNullSafe(F.col("unclear_id"))
    once = rows.join(unclear, is_unclear, "left_anti").join(keepers, "keeper").select("sha256", "payload")
    again = rows.join(unclear, is_unclear, "left_semi").select(F.col("keeper").alias("page_id"), "payload", F.sha2("payload", 256).alias("digest"))
    again = again.join(keepers, (F.col("digest") == F.col("sha256")) & F.col("page_id").eqNullSafe(F.col("keeper"))).dropDuplicates(["sha256"])
    once.union(again.select("sha256", "payload")).write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads; reading one whose bytes don't give its digest fails."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("sha256")
    return stored.select(F.when(intact, F.col("sha256")).otherwise(F.raise_error(F.lit("damaged payload in the archive"))).alias("sha256"), "payload")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Header fields of every record, parsed from its exact header block."""

    def value(name: str) -> Column:
        found = F.regexp_extract("header", f"\\r\\n{name}: ([^\\r\\n]*)", 1)
        return F.when(found != "", found)

    def page(name: str) -> Column:
        return F.regexp_extract(value(name), f"^<{RECORD_ID}(-?[0-9]+)>$", 1).cast("long")

    records = spark.read.parquet(f"{path}/records")
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        value("WARC-Type").alias("record_type"),
        F.when(value("WARC-Refers-To").isNotNull(), page("WARC-Refers-To")).alias("refers_to"),
        value("WARC-Target-URI").alias("url"),
        F.regexp_extract(value("WARC-Payload-Digest"), "^sha1:(.*)$", 1).alias("payload_digest"),
        "sha256",
        "header",
    )


def warc_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records as text: header block, and for a response its payload.

    Written with ``df.write.option("lineSep", "\\r\\n\\r\\n").text(...)`` they are
    a valid WARC file.
    """
    records = read_records(spark, path)
    responses = records.where("record_type = 'response'").join(read_payloads(spark, path), "sha256")
    revisits = records.where("record_type = 'revisit'")
    full = F.concat("header", F.decode("payload", "UTF-8"))
    return responses.select(full.alias("value")).union(revisits.select(F.col("header").alias("value")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then describe its record as read back from the archive."""
    path = work_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"), path)
    payloads = read_payloads(spark, path).select(
        "sha256", F.octet_length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("stored_digest")
    )
    return (
        read_records(spark, path)
        .join(payloads, "sha256")
        .select("page_id", "payload_bytes", F.col("stored_digest").alias("payload_digest"), "record_type", "refers_to")
    )
