"""Write web pages to WARC archives and assemble captures from archives.

A capture is written as a request, a response and a metadata record. A page whose content
another page already has becomes a revisit record without the content. When archives are
read, records are brought together by their concurrent-to identifiers into one row per capture.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.session import load_table, run_dir

VERSION = "WARC/1.1\r\n"
# Contents below this many bytes are always written in full.
REVISIT_FROM = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {"warc-record-id": "record_id", "warc-type": "record_type", "warc-concurrent-to": "concurrent_to",
          "warc-refers-to": "refers_to", "warc-target-uri": "target_uri", "warc-payload-digest": "declared_digest"}


def _record_id(kind: str, page_id: Column) -> Column:
    """A stable record identifier made from the page's id."""
    digest = F.md5(F.concat(F.lit(f"{kind}:"), page_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """A record's text up to the end of its block; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))
             for name, value in headers.items()]
    return F.concat(F.lit(VERSION), *[F.coalesce(line, F.lit("")) for line in lines], F.lit("Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, folder: str, captured_at: str) -> None:
    """Write page_id, url and html as compressed WARC files below ``folder``.

    The payload is the html in UTF-8, empty if null. Of pages with equal payloads of at least
    ``REVISIT_FROM`` bytes the one with the smallest id is written in full. Rows without a page_id
    are left out; rows that repeat one are written once. Only ids and digests decide about
    revisits; the contents are shuffled once.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.where("page_id is not null")
    digests = (pages.where(F.octet_length(payload) >= REVISIT_FROM)
               .select("page_id", F.sha2(payload, 256).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    revisits = (digests.join(firsts.where("last_id > first_id"), "digest").where("page_id > first_id")
                .select("page_id", "first_id").distinct())
    page, digest = F.col("page_id"), F.concat(F.lit("sha256:"), F.sha2(F.col("payload"), 256))
    response_id, is_revisit = _record_id("response", page), F.col("first_id").isNotNull()
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"\s", "%20")
    common = {"WARC-Date": captured_at, "WARC-Target-URI": F.col("uri")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    request = _record({"WARC-Type": "request", "WARC-Record-ID": _record_id("request", page),
                       "WARC-Concurrent-To": response_id, **common,
                       "Content-Type": "application/http;msgtype=request"},
                      F.concat(F.lit("GET "), F.col("uri"), F.lit(" HTTP/1.1\r\n\r\n")))
    response = _record({"WARC-Type": F.when(is_revisit, "revisit").otherwise("response"), "WARC-Record-ID": response_id,
                        **common, "WARC-Payload-Digest": digest,
                        "WARC-Refers-To": F.when(is_revisit, _record_id("response", F.col("first_id"))),
                        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
                        "Content-Type": "application/http;msgtype=response"},
                       F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload"))))
    metadata = _record({"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", page),
                        "WARC-Concurrent-To": response_id, **common, "Content-Type": "application/warc-fields"},
                       F.concat(F.lit("page-id: "), page.cast("string"), F.lit("\r\n")))
    (pages.select("page_id", url.alias("uri"), payload.alias("payload"))
     .join(revisits, "page_id", "left").dropDuplicates(["page_id"])
     .select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def _parse(record: bytes) -> tuple[dict[str, str], bytes] | None:
    """Headers and block of a record, or null while its block is incomplete."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not found:
        return None
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    length = int(headers.get("content-length", 0))
    return (headers, rest[:length]) if len(rest) >= length else None


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse text that was cut at every version line; a cut inside a block is undone."""
    mark, pending = VERSION.encode(), b""
    for batch in batches:
        rows = []
        for piece in batch.column(0):
            record = pending + mark + piece.as_py() if pending else piece.as_py()
            parsed = _parse(record) if record else None
            pending = b"" if parsed else record
            if parsed:
                headers, block = parsed
                http, payload = "", block
                if headers.get("content-type", "").startswith("application/http"):
                    start, _, payload = block.partition(b"\r\n\r\n")
                    http = start.decode("latin-1")
                rows.append({name: headers.get(key) for key, name in FIELDS.items()} | {"http": http, "payload": payload})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([*((n, pa.string()) for n in FIELDS.values()),
                                                          ("http", pa.string()), ("payload", pa.binary())]))
    if pending:
        raise ValueError(f"an archive ends inside a record: {pending[:200]!r}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of compressed WARC files: identifiers, type, HTTP head and payload.

    Files are streamed record by record, so their size does not matter.
    """
    pieces = spark.read.option("lineSep", VERSION).text(folder).select(F.col("value").cast("binary").alias("value"))
    return pieces.mapInArrow(_rows, ", ".join(f"{n} string" for n in [*FIELDS.values(), "http"]) + ", payload binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture with its request, response (or revisit) and metadata records nested.

    Records belong together when they are concurrent to the same record. A missing record is
    null. Columns of ``records`` beyond the identifiers are carried inside the nested records.
    """
    record = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    of = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), record), ignorenulls=True)
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(of("request").alias("request"), of("response", "revisit").alias("response"),
                 of("metadata").alias("metadata")))


def web_archive_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every capture's payload."""
    folder = run_dir(spark, "warc")
    write_archives(load_table(spark, sf_dir, "pages"), folder, "2024-01-01T00:00:00Z")
    announced = F.regexp_extract("http", r"(?i)content-length: *(\d+)", 1).try_cast("long")
    full = F.col("record_type") == "response"
    records = read_archives(spark, folder).select(
        "record_id", "record_type", "concurrent_to", "refers_to",
        F.when(full, F.octet_length("payload").cast("long")).otherwise(announced).alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(
            F.regexp_replace("declared_digest", "^sha256:", "")).alias("payload_digest"),
        F.when(F.col("record_type") == "metadata", F.regexp_extract(
            F.col("payload").cast("string"), r"page-id: (-?\d+)", 1).try_cast("long")).alias("page_id"))
    captures = assemble_captures(records).select(
        F.col("metadata.page_id").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        "response.record_type", F.col("response.refers_to").alias("original"), "capture_id")
    originals = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    # Responses look themselves up, so that their missing references do not meet in one task.
    revisit = F.col("record_type") == "revisit"
    return (captures.withColumn("original", F.coalesce("original", "capture_id")).join(originals, "original", "left")
            .select("page_id", "payload_bytes", "payload_digest", "record_type",
                    F.when(revisit, F.col("refers_to")).alias("refers_to")))
