"""Removal of lines that several documents share.

Lines are compared by a key: the line without white space at its ends and with
A-Z in lower case. Keys are hashed to 128 bits, the documents of every hash are
counted, and lines of hashes found in too many documents are dropped from all
documents but the first. What is left is put together again in its old order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.plans.staging import stage

MIN_CHARS = 10
MIN_DOCUMENTS = 2
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def drop_shared_lines(spark: SparkSession, docs: DataFrame,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop the lines that at least ``min_documents`` documents share.

    ``docs`` needs ``doc_id`` and ``text``. Texts are split at line feeds. Lines
    whose key has at least 10 characters and occurs in that many documents stay
    only in the document with the smallest ``doc_id``, all its copies included.
    Returns all rows and columns of ``docs`` with the new ``text``, plus
    ``n_lines`` (before dropping) and ``n_dropped``; columns of these names are
    replaced.

    A null text counts as one empty line and becomes an empty text. Rows that
    repeat a ``doc_id`` are one document. Rows without ``doc_id`` are not
    counted as documents, and lose the lines that others share.
    """
    lines = stage(spark, docs.select(F.col("doc_id").cast("long").alias("line_doc"), "text")
                  .mapInArrow(_line_keys, "line_doc long, place int, key binary"),
                  "line_dedup", "lines")
    shared = (lines.groupBy("key").agg(F.count_distinct("line_doc").alias("documents"),
                                       F.min("line_doc").alias("first_doc"))
              .where(F.col("documents") >= min_documents).select("key", "first_doc"))
    drops = (lines.join(shared, "key").where("NOT line_doc <=> first_doc")
             .groupBy("line_doc").agg(F.collect_set("place").alias("places")))
    return _without(docs, drops)


def _without(docs: DataFrame, drops: DataFrame) -> DataFrame:
    """Remove the lines at the given places; the row travels in one column, so
    that its names cannot clash with others."""
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.col("doc_id").cast("long").alias("row_doc"),
                       F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"))
    lines = F.split(F.coalesce("row.text", F.lit("")), "\n")
    places = F.coalesce("places", F.array().cast("array<int>"))
    kept = F.filter(lines, lambda line, place: ~F.array_contains(places, place))
    return (rows.join(drops, F.col("row_doc").eqNullSafe(F.col("line_doc")), "left")
            .select(*(F.array_join(kept, "\n").alias(c) if c == "text"
                      else F.col(f"row.`{c}`").alias(c) for c in names),
                    F.size(lines).cast("long").alias("n_lines"),
                    F.size(places).cast("long").alias("n_dropped")))


def line_key(line: bytes) -> bytes | None:
    """The hashed key of a line in UTF-8, or nothing if it is too short."""
    key = line.lower().strip(WHITE_SPACE)  # bytes.lower changes A-Z alone
    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode()) < MIN_CHARS:
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, places, keys = [], [], []
        for doc, text in zip(batch.column("line_doc").to_pylist(), batch.column("text")):
            for place, line in enumerate((text.as_py() or "").encode().split(b"\n")):
                key = line_key(line)
                if key:
                    docs.append(doc)
                    places.append(place)
                    keys.append(key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(places, pa.int32()), pa.array(keys, pa.binary())],
            names=["line_doc", "place", "key"])
