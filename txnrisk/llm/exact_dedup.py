"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical after deleting white space (space, tab,
line feed, vertical tab, form feed, carriage return). The index has one entry
per different text. A directory of at most 65,536 cells points from the first
bits of a text's hash to a bucket; a bucket with more entries than its capacity
is split by one more bit, which doubles the directory where needed. Every
bucket is a range of hashes, and the task that owns the range writes its
entries in order to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.plans.staging import stage

DIRECTORY_BITS = 16
BUCKET_ENTRIES = 2000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Name the row that stays for every document, and the size of its group.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Of equal
    texts the row with the most characters in its original text stays, then the
    smallest ``doc_id``. Returns one row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space).

    A null text counts as empty. Rows that repeat both ``doc_id`` and text are
    all counted, and all of them stay if their id stays. A row without
    ``doc_id`` only stays (with a null ``keep_id``) if no equal text has one.
    """
    text = F.coalesce("text", F.lit(""))
    bare = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.length(text).alias("n_chars"),
                       F.regexp_replace(text, WHITE_SPACE, "").alias("bare"))
    entries = stage(spark, bare.select("doc_id", F.unhex(F.sha2("bare", 256)).alias("digest")),
                    "exact_dedup", "entries")
    index = stage(spark, build_index(bare), "exact_dedup", "index")
    return (entries.join(index, "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def build_index(bare: DataFrame, hash_bits: int = 64,
                bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One entry per different text of ``bare`` (doc_id, n_chars, bare), laid
    out by bucket.

    Grouping by hash and text compares whole texts, and copies are combined
    before they are shuffled, so a text with very many copies costs no more
    than others. Different texts with one hash are chained: ``chain`` numbers
    them. With fewer ``hash_bits`` collisions are more frequent.
    """
    key = F.shiftrightunsigned(F.xxhash64("bare"), 64 - hash_bits) if hash_bits < 64 \
        else F.xxhash64("bare")
    longest = F.max(F.struct(F.col("doc_id").isNotNull(), "n_chars",
                             (-F.col("doc_id")).alias("doc"))).alias("longest")
    groups = (bare.withColumn("key", key).groupBy("key", "bare")
              .agg(longest, F.count("*").alias("group_size"))
              .select("key", F.unhex(F.sha2("bare", 256)).alias("digest"),
                      (-F.col("longest.doc")).alias("keep_id"), "group_size"))
    cell = F.shiftrightunsigned(F.xxhash64("key"), 64 - DIRECTORY_BITS)
    groups = groups.withColumn("cell", cell)
    owned = (groups.join(F.broadcast(directory(groups, bucket_entries)), "cell")
             .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "digest"))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest"))
    return owned.select("bucket", "key", chain.alias("chain"), "digest", "keep_id", "group_size")


def directory(entries: DataFrame, bucket_entries: int) -> DataFrame:
    """Point each cell to its bucket, named after the bucket's first cell.

    A cell's bucket is the shortest prefix of its bits that holds no more than
    ``bucket_entries`` entries. There are at most 65,536 cells, about 1 MB, so
    the result can be broadcast whatever the size of the corpus.
    """
    bits = (entries.groupBy("cell").agg(F.count("*").alias("n"))
            .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS)))))
    first = F.expr(f"shiftleft(shiftright(cell, {DIRECTORY_BITS} - depth), {DIRECTORY_BITS} - depth)")
    held = F.sum("n").over(Window.partitionBy("depth", "first"))
    fits = (F.col("held") <= bucket_entries) | (F.col("depth") == DIRECTORY_BITS)
    return (bits.withColumn("first", first).withColumn("held", held).where(fits)
            .groupBy("cell").agg(F.min_by("first", "depth").alias("bucket")))
