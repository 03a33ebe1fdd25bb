"""Web pages as WARC archives that hold every payload once.

Only headers are compared: page ids and payload digests are shuffled by digest,
and the smallest page id of each digest becomes the original response. Other
pages with that payload are written as revisit records, which have fresh
headers, name their original and carry no payload. Spark's text writer writes
the archives, so any file system that Spark knows will do and a lost executor
leaves no half-written file.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.plans.staging import stage

REVISIT_BYTES = 100
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 8 << 20
RECORD_URI = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A digest counts as common if it holds more than a thousandth of all repeated
# payloads, so there are at most this many common ones.
COMMON_DIGESTS = 1000


def write_archives(spark: SparkSession, pages: DataFrame, folder: str,
                   date: dt.datetime | None = None) -> None:
    """Write one WARC record per row of ``pages`` to a new folder of gzip files.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Of equal payloads with at least 100 bytes, the one with the smallest page id
    is a response and the others revisit it; smaller payloads are all responses.
    ``date`` is the time of the crawl, by default now. An archive holds about 64
    MB before compression.

    A null ``html`` is an empty payload, and a record without ``url`` has no
    target. A null ``page_id`` comes last, so its page is an original only if no
    equal page has an id. Rows that repeat an original's id are responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         payload.alias("payload"), F.octet_length(payload).alias("bytes"),
                         F.sha2(payload, 256).alias("digest"))
    originals = stage(spark, pages.groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")).alias("original"),
        F.first("bytes").alias("bytes"), F.count("*").alias("n")), "web_archive", "originals")
    total = originals.agg(F.sum(F.col("bytes") * F.col("n"))).first()[0] or 0
    repeated = originals.where((F.col("n") > 1) & (F.col("bytes") >= REVISIT_BYTES))
    records = _with_original(pages, repeated, max(1, math.ceil(total / ARCHIVE_BYTES)))
    (records.select(_record(date or dt.datetime.now(dt.timezone.utc)))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder))


def _with_original(pages: DataFrame, repeated: DataFrame, archives: int) -> DataFrame:
    """Add ``original`` (of the digest) to the pages whose payload is repeated.

    Pages with a common digest find their original in a broadcast table, drop
    their payload if they revisit it, and are dealt out by page. So neither a
    very common payload nor the many small ones fill a single task.
    """
    copies = repeated.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") > copies / COMMON_DIGESTS
    common = repeated.where(is_common).select("digest", F.col("original").alias("common"))
    rare = repeated.where(~is_common).select(F.col("digest").alias("key"), F.col("original").alias("rare"))
    by_page = F.col("common").isNotNull() | (F.col("bytes") < REVISIT_BYTES)
    dealt = (pages.join(F.broadcast(common), "digest", "left")
             .withColumn("payload", F.when(F.col("common").isNull() | _is(F.col("common")),
                                           F.col("payload")))
             .withColumn("key", F.when(by_page, F.hex(F.xxhash64("page_id", "url")))
                         .otherwise(F.col("digest"))))
    return (dealt.repartition(archives, "key").join(rare, "key", "left")
            .withColumn("original", F.coalesce("common", "rare")))


def _is(original: Column) -> Column:
    return F.col("page_id").eqNullSafe(original["page_id"])


def _record(date: dt.datetime) -> Column:
    """A whole WARC record as text, but for the two line ends that close it."""
    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def uri(page_id: Column) -> Column:
        return F.concat(F.lit(f"<{RECORD_URI}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    def one_line(url: Column) -> Column:
        return F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    original = F.col("original")
    revisits = original.isNotNull() & ~_is(original)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.col("bytes").cast("string"),
                    F.lit("\r\n\r\n"))
    block = F.when(revisits, http).otherwise(F.concat(http, "payload"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        field("WARC-Record-ID", uri(F.col("page_id"))),
        field("WARC-Target-URI", one_line(F.col("url"))),
        field("WARC-Date", F.lit(date.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Refers-To", F.when(revisits, uri(original["page_id"]))),
        field("WARC-Refers-To-Target-URI", F.when(revisits, one_line(original["url"]))),
        field("WARC-Profile", F.when(revisits, SAME_PAYLOAD)),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records of a folder of WARC files, gzipped or not.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original's
    page id), ``payload_bytes``, ``payload_digest``, ``intact`` and ``payload``.
    Size and digest of a response are taken from the payload that was read, and
    ``intact`` says whether they agree with its headers; those of a revisit come
    from its headers. ``payload`` is null in revisits, and everywhere without
    ``payloads``.
    """
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, block in records(content.as_py()):
                    rows.append(_row(fields, block, payloads))
                    held += len(block)
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, "page_id long, url string, record_type string, refers_to long,"
                                   " payload_bytes long, payload_digest string, intact boolean,"
                                   " payload binary")


RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("intact", pa.bool_()),
                     ("payload", pa.binary())])


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and the block of every record of a file."""
    raw = io.BytesIO(content)
    file = gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw
    while line := file.readline():
        if line.strip():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {line[:40]!r}")
            fields = _fields(file)
            yield fields, file.read(int(fields["content-length"]))


def _fields(file: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := file.readline().removesuffix(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name.lower()] = value
    return fields


def _row(fields: dict[str, str], block: bytes, payloads: bool) -> dict[str, object]:
    http = io.BytesIO(block)
    http.readline()
    size = int(_fields(http)["content-length"])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    row = {"page_id": _page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
           "record_type": fields["warc-type"], "payload_bytes": size, "payload_digest": digest}
    if row["record_type"] == "revisit":
        return row | {"refers_to": _page(fields["warc-refers-to"])}
    payload = http.read()
    read = hashlib.sha256(payload).hexdigest()
    return row | {"payload_bytes": len(payload), "payload_digest": read,
                  "intact": (len(payload), read) == (size, digest),
                  "payload": payload if payloads else None}


def _page(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix(RECORD_URI)
    return int(number) if number else None


def restore_payloads(records: DataFrame) -> DataFrame:
    """Give the revisits among ``records`` the payload of their original.

    Revisits look their original up by page id. Adaptive execution splits the
    revisits of a common original over several tasks.
    """
    responses = records.where("record_type = 'response'").dropDuplicates(["page_id"])
    originals = responses.select(F.col("page_id").alias("refers_to"), F.col("payload").alias("original"))
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to", "left")
    restored = revisits.withColumn("payload", F.col("original")).select(records.columns)
    return records.where("record_type = 'response'").union(restored)
