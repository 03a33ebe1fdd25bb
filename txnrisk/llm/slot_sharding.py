"""Shards of nearly equal size through fixed virtual slots.

Records are hashed into a fixed number of slots, far more than there are
shards. A small map says which shard holds each slot. The map is stored in
numbered versions; when sizes drift or the number of shards changes, an edit
moves only as many slots as balance needs, and all other records stay.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.plans.staging import stage
from txnrisk.session import run_folder

SLOTS = 4096
SHARDS = 24
RECORD_BYTES = 8
TOLERANCE = 0.01


def assign_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS,
                  map_dir: str | None = None) -> DataFrame:
    """Put every document into a shard so that the shards' bytes are nearly equal.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    record's size is its text in UTF-8 plus 8 bytes. ``map_dir`` holds the map's
    versions: the latest one is edited and saved as the next version; without a
    folder the first version goes to a new one.

    Returns one row per input row: ``doc_id``, ``size``, ``text_crc32``,
    ``shard``, ``slot`` (the record's place in its shard, from 0 without gaps),
    ``virtual_slot`` and ``map_version``. A null text has no bytes and the
    checksum of an empty one; a null or repeated ``doc_id`` is a record like
    any other.
    """
    text = F.coalesce("text", F.lit(""))
    records = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                          (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"))
    hashed = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int")
    records = stage(spark, records.withColumn("virtual_slot", hashed), "sharding", "records")
    # At most one row per slot reaches the driver.
    held = {r.virtual_slot: r for r in records.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()}
    folder = map_dir or run_folder(spark, "sharding_map")
    version, current = latest_map(spark, folder)
    placed = edit_map({k: r.bytes for k, r in held.items()}, current, shards)
    slot_map = save_map(spark, folder, version + 1, placed)

    first, before = {}, [0] * shards
    for slot in range(SLOTS):
        first[slot] = before[placed[slot]]
        before[placed[slot]] += held[slot].n if slot in held else 0
    offsets = _by_slot(spark, [first[slot] for slot in range(SLOTS)], "first")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (records.withColumn("place", place)
            .join(F.broadcast(slot_map), "virtual_slot").join(F.broadcast(offsets), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place") - 1).alias("slot"), "virtual_slot",
                    F.lit(version + 1).alias("map_version")))


def edit_map(sizes: dict[int, int], current: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of every slot, changed from ``current`` only where needed.

    Slots leave shards that no longer exist. If any shard is more than 1% off the
    mean, those above it give slots away, smallest first. Free slots then go to
    the emptiest shard, largest first.
    """
    placed = {k: s for k, s in current.items() if s < shards}
    loads = [0] * shards
    for slot, shard in placed.items():
        loads[shard] += sizes.get(slot, 0)
    mean = sum(sizes.values()) / shards
    if max(abs(load - mean) for load in loads) > TOLERANCE * mean:
        for slot in sorted(placed, key=lambda k: (sizes.get(k, 0), k)):
            if loads[placed[slot]] > mean and sizes.get(slot, 0):
                loads[placed.pop(slot)] -= sizes[slot]
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for slot in sorted(set(range(SLOTS)) - set(placed), key=lambda k: (-sizes.get(k, 0), k)):
        load, shard = emptiest[0]
        placed[slot] = shard
        heapq.heapreplace(emptiest, (load + sizes.get(slot, 0), shard))
    return placed


def latest_map(spark: SparkSession, folder: str) -> tuple[int, dict[int, int]]:
    """The number and content of the newest map in a folder; 0 and nothing in a new one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return 0, {}
    maps = spark.read.parquet(folder)
    version = maps.agg(F.max("version")).first()[0]
    return version, {r.virtual_slot: r.shard
                     for r in maps.where(F.col("version") == version).collect()}


def save_map(spark: SparkSession, folder: str, version: int, placed: dict[int, int]) -> DataFrame:
    """Add a version to the folder; earlier versions stay readable."""
    slot_map = _by_slot(spark, [placed[slot] for slot in range(SLOTS)], "shard")
    slot_map = slot_map.withColumn("shard", F.col("shard").cast("int"))
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return slot_map


def _by_slot(spark: SparkSession, values: list[int], name: str) -> DataFrame:
    """A table with one value for each slot, small enough to broadcast."""
    listed = F.split(F.lit(",".join(map(str, values))), ",")
    return (spark.range(1).select(F.posexplode(listed).alias("virtual_slot", name))
            .withColumn(name, F.col(name).cast("long")))
