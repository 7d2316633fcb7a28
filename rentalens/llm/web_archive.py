"""A content-addressed web archive.

The archive is two Parquet tables in one folder. ``payloads`` holds the bytes of every
distinct payload once, under its SHA-256. ``records`` holds the exact WARC header of every
record and the address of its payload. A join of the two gives back the original records.

Of records with equal payloads, the one with the largest id is a ``response`` that carries
the payload, and the others are ``revisit`` records that refer to it. Reading recomputes both
digests of each stored payload: its SHA-256 must equal its address, and its SHA-1 the digest that the
record's own header states. Otherwise the job fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalens.llm.tables import read_table
from rentalens.session import run_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URI = "urn:page:"
END_OF_RECORD = "\r\n\r\n"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``data``: five hex digits make four characters."""
    digest = F.sha1(data)
    digits = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(kind: Column, date: str) -> Column:
    """The WARC header of a record, up to and including its empty line.

    Line breaks in an address are escaped, so it cannot add header fields.
    """
    uri = lambda c: F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(F.col(c).cast("string"), F.lit("")),
                             F.lit(">"))
    revisit = kind == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    return F.concat(F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), line("WARC-Type", kind),
        line("WARC-Record-ID", uri("page_id")), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, line("WARC-Refers-To", uri("response_id"))),
        F.when(revisit, line("WARC-Profile", F.lit(REVISIT_PROFILE))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    ), F.lit(END_OF_RECORD))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Store one record for every row of ``pages`` (``page_id, url, html``) in ``folder``.

    ``date`` is the capture time that the records state. A null ``html`` is an empty payload,
    and a null ``url`` leaves its header line out. Rows that repeat an id and its payload are
    all responses. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "address", F.unhex(F.sha2("payload", 256)))
    (captured.groupBy("address").agg(F.any_value("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    described = captured.select(
        "page_id", "url", "address", base32_sha1(F.col("payload")).alias("sha1"),
        F.octet_length("payload").cast("long").alias("bytes"))
    responses = described.groupBy("address").agg(F.max("page_id").alias("response_id"))
    kind = F.when(F.col("page_id") < F.col("response_id"), "revisit").otherwise("response")
    (described.join(responses, "address")
     .select("page_id", "address", _header(kind, date).alias("header"))
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, each with its header's fields and its whole payload.

    ``warc`` holds the record as it stands in a WARC file: the header, the payload of a
    response, and the record's end.
    """
    stored = spark.read.parquet(f"{folder}/payloads").select(
        "address", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        (F.unhex(F.sha2("payload", 256)) == F.col("address")).alias("in_place"))
    field = lambda name, value: F.nullif(
        F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    records = spark.read.parquet(f"{folder}/records").select(
        "page_id", "address", "header", field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", rf"<{RECORD_URI}(-?\d+)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha1:(\w+)").alias("stated"))
    checked = F.when(
        F.col("in_place") & (F.col("stated") == F.col("payload_digest")), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match the digest of record "),
                               F.col("page_id").cast("string"))))
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(stored, "address").select(
        "page_id", "header", "payload", "payload_bytes", checked.alias("payload_digest"),
        "record_type", "refers_to",
        F.concat(F.col("header").cast("binary"), block, F.lit(END_OF_RECORD.encode())).alias("warc"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages under the shared checkpoint folder and read the records back.

    ``warc_sha256`` is the digest of each whole record, as put together from header and payload.
    """
    folder = run_dir(spark, "web-archive")
    write_archive(read_table(spark, sf_dir, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.sha2("warc", 256).alias("warc_sha256"))
