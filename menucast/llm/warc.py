"""WARC archives in which repeated payloads are revisit records.

Payload digests are shuffled, not payloads: the groups of equal digests decide
which record keeps its payload and which ones only refer to it. The archives
are written with fresh headers, each record compressed by itself as archive
readers expect, and reading them resolves the references.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menucast.llm.common import spread_join
from menucast.session import cut_lineage, new_work_folder

MIN_REVISIT_BYTES = 1000
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(page_id, digest, refers_to) of the ``pages`` (page_id, digest, bytes) that repeat another's payload.

    The largest page_id of equal payloads is the original. Payloads under
    ``min_bytes`` never refer to another.
    """
    large = pages.where(F.col("bytes") >= min_bytes)
    groups = cut_lineage(
        large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"), "payloads")
    return spread_join(large, groups, "digest", "n").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def _record(date: str) -> Column:
    """The text of a whole record."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    urn = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")), line("WARC-Date", F.lit(date)),
        F.when(F.col("url").isNull(), "").otherwise(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " "))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", urn("refers_to")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n\r\n"))


def archive_records(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """The text of an archive record for each of ``pages``; these stay where they are unless revisits are too many to send to all."""
    html = F.coalesce(F.col("html"), F.lit(""))
    full = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"))
    heads = cut_lineage(full.select("page_id", "digest", F.octet_length("html").alias("bytes")), "payloads")
    revisits = cut_lineage(resolve_revisits(heads, min_bytes), "revisits")  # stored, so its size is known when the join is planned
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return full.join(revisits, ["page_id", "digest"], "left").select(_record(date).alias("record"))


def _compress(record: str) -> bytes:
    """A gzip member that ends with a zero byte, less that byte.

    Members end with their size, highest byte last: zero below 16 MiB. An empty member follows larger ones.
    """
    member = gzip.compress(record.encode(), mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES, records_per_file: int = 10_000) -> None:
    """Write a record for each of ``pages`` (page_id, url, html) to archives in the new folder ``path``.

    Null html is an empty payload. Rows that repeat both page_id and payload are
    written alike.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                found = [_compress(r.as_py()) for r in batch.column("record")[i:i + 256]]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])

    members = archive_records(pages, min_bytes).mapInArrow(compress, "value binary")
    # lines of bytes, which the writer ends with the zero byte that each of them lacks
    (members.select(F.col("value").cast("string")).write.option("compression", "none").option("lineSep", "\0")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, one at a time: page_id, type, payload bytes and digest, refers_to; digests are of what is there."""
    file = gzip.open(BytesIO(content)) if content[:2] == b"\x1f\x8b" else BytesIO(content)
    while file.readline():
        head = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, value = line.decode().split(": ", 1)
            head[name] = value
        block = file.read(int(head["Content-Length"]))
        payload = memoryview(block)[block.index(b"\r\n\r\n") + 4:]
        number = lambda name: int(n) if (n := head.get(name, "").removeprefix(f"<{RECORD_ID}").rstrip(">")) else None
        yield {"page_id": number("WARC-Record-ID"), "record_type": head["WARC-Type"], "bytes": len(payload),
               "digest": hashlib.sha1(payload).hexdigest(), "stated": head["WARC-Payload-Digest"].removeprefix("sha1:"),
               "refers_to": number("WARC-Refers-To")}
        file.read(4)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``, revisits joined to the responses that hold their payload.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and
    intact: whether the payload found has the digest that the record states.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("bytes", pa.int64()), ("digest", pa.string()),
                        ("stated", pa.string()), ("refers_to", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield pa.RecordBatch.from_pylist(list(parse_archive(content.as_py())), schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = cut_lineage(files.mapInArrow(
        parse, "page_id long, record_type string, bytes long, digest string, stated string, refers_to long"), "records")
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type = 'revisit'")
    cited = cut_lineage(
        revisits.groupBy("refers_to", "stated").agg(F.count("*").alias("n"))
        .join(responses.select(F.col("page_id").alias("refers_to"), F.col("digest").alias("stated"), "bytes", "digest").distinct(),
              ["refers_to", "stated"]).select("refers_to", "n", "bytes", "digest"), "records")
    # an id may stand for several payloads
    resolved = spread_join(revisits.drop("bytes", "digest"), cited, "refers_to", "n").where("digest = stated")
    return responses.unionByName(resolved.drop("n")).select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to",
        (F.col("digest") == F.col("stated")).alias("intact"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared work folder and read them back."""
    path = new_work_folder(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
