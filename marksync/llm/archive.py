"""A content-addressed WARC archive.

``payloads`` holds the bytes of each distinct payload once, under their SHA-256
digest; ``records`` holds the exact header block of every record and the digest
of its payload.  Joining the two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"


def base32(hex_digits: Column, n_bytes: int = 20) -> Column:
    """Upper-case base32 (A-Z, 2-7) of a hexadecimal digest whose length is a multiple of 5 bytes."""
    parts = [F.lpad(F.conv(F.substring(hex_digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(n_bytes // 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(page_id: Column) -> Column:
    """A stable URN made from the page's id."""
    h = F.md5(page_id.cast("string"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured_at: str, min_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) under ``path``.

    Among records with equal payloads of at least ``min_bytes`` bytes the one with the
    smallest page_id is the response and the others revisit it.  A NULL html is an empty
    payload, a NULL url an empty one.  Rows with one page_id and payload are one record.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    hashed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    hashed = hashed.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    # Copies of a payload meet in the tasks that read them; one of each goes on.
    (hashed.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_page"))
     .select("digest", "payload", "first_page", base32(F.sha1("payload")).alias("sha1"),
             F.octet_length("payload").cast("long").alias("n_bytes"))
     .write.parquet(f"{path}/payloads"))

    stored = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    records = hashed.select("page_id", "url", "digest").distinct().join(stored, "digest")
    revisit = (F.col("n_bytes") >= min_bytes) & (F.col("page_id") > F.col("first_page"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{CRLF}WARC-Record-ID: "), record_id(F.col("page_id")),
        F.lit(f"{CRLF}WARC-Date: {captured_at}{CRLF}WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " "),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(
            F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"{CRLF}WARC-Refers-To: "), record_id(F.col("first_page")))).otherwise(""),
        F.lit(f"{CRLF}Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("n_bytes")).cast("string"),
        F.lit(CRLF + CRLF))
    (records.select("page_id", F.encode(header, "UTF-8").alias("header"), "digest",
                    F.when(revisit, F.col("first_page")).alias("refers_to"))
     .write.parquet(f"{path}/records"))


def header_field(name: str) -> Column:
    return F.regexp_extract(F.decode("header", "UTF-8"), rf"\n{name}: ([^\r\n]*)", 1)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its full payload: page_id, header, record_type, refers_to, payload,
    payload_bytes, payload_digest (base32 SHA-1).

    The payload's bytes are hashed again when read and must match their address.
    """
    checked = F.when(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.lit("a stored payload does not match its digest")))
    payloads = (spark.read.parquet(f"{path}/payloads").select("digest", checked.alias("payload"))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                .withColumn("payload_digest", base32(F.sha1("payload"))))
    records = spark.read.parquet(f"{path}/records")
    return (records.join(payloads, "digest")
            .select("page_id", "header", header_field("WARC-Type").alias("record_type"), "refers_to",
                    "payload", "payload_bytes", "payload_digest"))


def warc_records(archive: DataFrame) -> DataFrame:
    """The bytes of each record as a WARC file holds them; revisits carry no payload."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return archive.select("page_id", F.concat("header", body, F.lit((CRLF + CRLF).encode())).alias("record"))
