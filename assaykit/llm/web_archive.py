"""A content-addressed web archive: payloads stored once, WARC record headers apart.

``write_archive`` leaves two tables in a folder. ``payloads`` has each distinct payload once, under its SHA-256.
``records`` has the exact header block of one WARC record per page and the digest of its payload. ``read_archive``
joins them again, after checking every payload against its digest.

The first page with a payload (by id) is a ``response``. Later pages with equal payloads are ``revisit`` records that
refer to it and have no body of their own, as the WARC format has it; ``min_revisit_bytes`` exempts small payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.llm.corpus import read_table
from assaykit.session import scratch_path

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1: each 5 hex digits are 4 base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(date: str) -> Column:
    """The header block up to and with the empty line."""

    def uri(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))

    revisit = F.col("record_type") == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        # A line break inside an address would end the header line.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri(F.col("refers_to")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("payload_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).cast("binary")


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write one record per row of ``pages``.

    A null payload is an empty one, a null address gives no target line. Rows that share id and payload are all
    written, as responses if the id is the smallest. A null id is the largest. Other columns are ignored.
    """
    payload = F.coalesce(pages[payload_col].cast("binary"), F.lit(b""))
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"), payload.alias("payload"))
    distinct = rows.groupBy(F.sha2("payload", 256).alias("sha256"), "payload").agg(F.min("page_id").alias("first_page"))
    distinct.write.parquet(f"{folder}/payloads")
    firsts = pages.sparkSession.read.parquet(f"{folder}/payloads").select("sha256", "first_page")
    facts = rows.select(
        "page_id", "url", F.sha2("payload", 256).alias("sha256"), base32_sha1(F.col("payload")).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    again = ~F.col("page_id").eqNullSafe(F.col("first_page")) & (F.col("payload_bytes") >= min_revisit_bytes)
    records = facts.join(firsts, "sha256").withColumn("record_type", F.when(again, "revisit").otherwise("response"))
    records = records.withColumn("refers_to", F.when(again, F.col("first_page"))).withColumn("header", _header(date))
    records.select("page_id", "sha256", "header").write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its payload restored.

    Columns: ``page_id``, ``record_type``, ``refers_to``, ``header``, ``payload`` (also of revisits), ``payload_bytes``,
    ``payload_digest`` and ``record``, the record's bytes as a WARC file holds them. Type, reference and digest are those of
    the header. Fails on a damaged payload and on a header that doesn't fit its payload.
    """
    stored = spark.read.parquet(f"{folder}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("sha256"))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("string")
    payloads = stored.select(
        F.coalesce(sound, damaged).alias("sha256"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    records = spark.read.parquet(f"{folder}/records").select("page_id", "sha256", "header")
    text = F.col("header").cast("string")

    def field(name: str, value: str) -> Column:
        return F.regexp_extract(text, rf"\r\n{name}: {value}\r\n", 1)

    kind, refers_to = field("WARC-Type", "(response|revisit)"), field("WARC-Refers-To", "<urn:page:([^\r]*)>")
    length = F.when(kind == "revisit", 0).otherwise(F.col("payload_bytes")).cast("string")
    fits = (
        (kind != "")
        & (field("WARC-Payload-Digest", "sha1:([A-Z2-7]{32})") == F.col("payload_digest"))
        & (field("Content-Length", "([0-9]+)") == length)
        & ((kind == "revisit") == text.contains("\r\nWARC-Refers-To: "))
    )
    wrong = F.raise_error(F.concat(F.lit("damaged header of a record with payload "), F.col("sha256"))).cast("string")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    found = records.join(payloads, "sha256").withColumn("record_type", F.when(fits, kind).otherwise(wrong))
    found = found.withColumn("refers_to", F.when(kind == "revisit", refers_to).cast(records.schema["page_id"].dataType))
    found = found.withColumn("record", F.concat(F.col("header"), body, F.lit(b"\r\n\r\n")))
    return found.select("page_id", "record_type", "refers_to", "header", "payload", "payload_bytes", "payload_digest", "record")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and report each record with the digest of its payload."""
    folder = scratch_path(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
