"""Web archives: writing WARC files, reading them back and resolving repeated payloads."""

from __future__ import annotations

import gzip
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .support import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 32 << 20
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
HEADERS = "record_id string, record_type string, date string, uri string, payload_digest string, payload_bytes long, refers_to string"


def captured_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Response records of crawled pages: ``record_id``, ``uri``, ``payload``; a NULL page is empty.

    A URL is written as it is but for blanks and control characters, which a
    header cannot hold; a missing one becomes the record's own id.
    """
    record_id = F.concat(F.lit("urn:page:"), F.col(id_col).cast("string"))
    uri = F.coalesce(F.nullif(F.regexp_replace(url_col, r"[\x00-\x20\x7F]", "%20"), F.lit("")), record_id)
    return pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("number"), record_id.alias("record_id"), uri.alias("uri"), F.coalesce(html_col, F.lit("")).cast("binary").alias("payload")
    )


def page_number(record_id: str) -> Column:
    """The page id in the id of a captured page's record."""
    return F.expr(f"CAST(substring({record_id}, length('urn:page:') + 1) AS BIGINT)")


def mark_revisits(records: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Headers of records with ``number``, ``record_id`` and ``payload``: ``number``, ``payload_digest``, ``payload_bytes``, ``record_type``, ``refers_to``.

    Of the records with equal payloads of at least ``least_bytes``, the one
    with the smallest number is the response; the others are revisits that refer to
    it.  Only headers are shuffled, by digest; payloads stay where they are.
    """
    known = stored(
        records.select("number", "record_id", F.sha2("payload", 256).alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes")), "headers"
    )
    # Stored before the join, so that Spark can split a digest that very many records share.
    repeated = stored(
        known.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("number").alias("first"), F.min_by("record_id", "number").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "repeated-payloads",
    )
    later = F.coalesce(F.col("number") > F.col("first"), F.lit(False))
    return known.join(repeated, "payload_digest", "left").select(
        "number",
        "payload_digest",
        "payload_bytes",
        F.when(later, "revisit").otherwise("response").alias("record_type"),
        F.when(later, F.col("original")).alias("refers_to"),
    )


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _bracketed(value: Column) -> Column:
    return F.concat(F.lit("<"), value, F.lit(">"))


def write_archives(records: DataFrame, headers: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> None:
    """Write records with the headers from ``mark_revisits`` as gzipped WARC 1.1 files of about ``file_bytes`` payload each under ``path``.

    Each record gets fresh headers.  A revisit has an empty block and names the
    response it repeats.  Every payload moves once, to the task that writes its file.
    """
    headers = stored(headers, "marked-headers")
    total = headers.agg(F.sum("payload_bytes") + 600 * F.count("*")).first()[0] or 0
    placed = records.repartition(max(1, -(-total // file_bytes)), "number").join(headers.hint("shuffle_hash"), "number")
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit(HTTP_HEAD), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, F.col("payload").cast("string")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", _bracketed(F.col("record_id"))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        F.when(revisit, F.concat(_header("WARC-Profile", F.lit(PROFILE)), _header("WARC-Refers-To", _bracketed(F.col("refers_to"))))).otherwise(""),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    # The text writer ends every row with the separator that ends a WARC record.
    placed.withColumn("block", block).select(F.concat(head, "block").alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")


def parse_archive(data: bytes):
    """(headers, block) of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at) + 4
        headers = {name.decode().lower(): value.decode("utf-8", "replace") for name, value in HEADER.findall(data, data.index(b"\r\n", at) + 2, stop)}
        length = int(headers["content-length"])
        yield headers, data[stop : stop + length]
        at = stop + length + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of gzipped WARC files under ``path``: their headers and ``payload`` (NULL for a revisit)."""

    def read(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                rows, size = [], 0
                for headers, block in parse_archive(gzip.decompress(batch.column(0)[i].as_py())):
                    payload = None if headers["warc-type"] == "revisit" else block[block.index(b"\r\n\r\n") + 4 :]
                    rows.append(
                        (
                            headers["warc-record-id"].strip("<>"),
                            headers["warc-type"],
                            headers["warc-date"],
                            headers.get("warc-target-uri"),
                            headers.get("warc-payload-digest", "").removeprefix("sha256:"),
                            None if payload is None else len(payload),
                            headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
                            payload,
                        )
                    )
                    size += len(block)
                    if size > 4 << 20:
                        yield _records(rows)
                        rows, size = [], 0
                if rows:
                    yield _records(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, f"{HEADERS}, payload binary")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
    names = [h.split()[0] for h in HEADERS.split(", ")] + ["payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def resolve_revisits(records: DataFrame, columns: tuple[str, ...] = ("payload_bytes", "payload")) -> DataFrame:
    """Records with the given columns of revisits filled from the responses they refer to."""
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("original_id"), *[F.col(c).alias(f"original_{c}") for c in columns]
    )
    joined = records.join(originals, F.col("refers_to") == F.col("original_id"), "left")
    return joined.select(*[F.coalesce(c, f"original_{c}").alias(c) if c in columns else c for c in records.columns])
