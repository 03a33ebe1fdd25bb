"""Mixing of sources to target weights.

Each source's documents are cut into blocks of equal bytes. A block has a
release time and a deadline that follow from its source's weight: block ``j``
of a source with share ``w`` may start at ``j/w`` and must be done by
``(j+1)/w``. Taking the released block with the earliest deadline at every turn
meets all deadlines, so at any turn every source is less than one block away
from its share. As weights are whole numbers, the order repeats after as many
turns as their sum, and each block's turn follows from one such period.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.plans.staging import stage

BLOCK_BYTES = 64 << 10
CELL_BYTES = 8 << 20
WEIGHT_SUM = 1000


def mix_sources(spark: SparkSession, docs: DataFrame, weights: dict[str, int] | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Give every document its place in a mixture of all sources.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weights`` holds a
    positive whole number per source; all sources that it does not name, and the
    null source, are mixed as one of weight 1. Without it a source weighs the
    square root of its bytes, so that small sources come up more often. The null
    source is one of its own then, and those that hold less than a thousandth of
    all bytes are mixed as one that weighs as much as they do together.

    All rows stay. When a source is used up, the others go on by their weights.
    Returns the rows of ``docs``, ordered by partition and within it, with
    ``turn`` (the block's place in the mixture) and ``place`` (the order within
    the block); columns of these names are replaced. A text counts its UTF-8
    bytes plus one, so null and empty texts have a place as well.
    """
    names = [c for c in docs.columns if c not in ("turn", "place")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"))
    rows = rows.withColumn("size", F.octet_length(F.coalesce("row.text", F.lit(""))) + 1)
    weight_of = _root_weights(rows) if weights is None else (
        {f"={source}": weight for source, weight in weights.items()} | {"rest": 1})
    source = F.col("row.source")
    named = source.isin([name[1:] for name in weight_of if name.startswith("=")])
    stream = (F.when(named, F.concat(F.lit("="), source))
              .when(source.isNull() & F.lit("null" in weight_of), "null").otherwise("rest"))
    rows = rows.withColumn("stream", stream).withColumn("draw", F.xxhash64("row.doc_id", "row.text"))

    # Running totals per cell of random rows, as a source can be any share of the data.
    bytes_of = {r.stream: r.bytes for r in
                rows.groupBy("stream").agg(F.sum("size").alias("bytes")).collect()}
    cells = F.lit(1)
    for name, total in bytes_of.items():
        cells = F.when(F.col("stream") == name, -(-total // CELL_BYTES)).otherwise(cells)
    rows = rows.withColumn("cell", F.pmod("draw", cells))
    before = F.sum("bytes").over(Window.partitionBy("stream").orderBy("cell")) - F.col("bytes")
    starts = stage(spark, rows.groupBy("stream", "cell").agg(F.sum("size").alias("bytes"))
                   .select("stream", "cell", before.alias("start")), "mixing", "cells")
    own = Window.partitionBy("stream", "cell").orderBy("draw", "row.doc_id")
    rows = (rows.withColumn("start", F.sum("size").over(own) - F.col("size"))
            .join(starts.withColumnRenamed("start", "cell_start"), ["stream", "cell"])
            .withColumn("place", F.col("cell_start") + F.col("start"))
            .withColumn("block", F.floor(F.col("place") / block_bytes)))

    blocks = {name: -(-total // block_bytes) for name, total in bytes_of.items()}
    schedule = _schedule_table(spark, phases(blocks, {name: weight_of[name] for name in blocks}))
    in_phase = ((F.col("stream") == F.col("of")) & (F.col("block") >= F.col("first"))
                & (F.col("block") < F.col("last")))
    done = F.col("block") - F.col("first")
    turn = (F.col("begins") + F.floor(done / F.col("weight")) * F.col("period")
            + F.get("turns", F.pmod(done, F.col("weight")).cast("int")))
    return (rows.join(F.broadcast(schedule), in_phase).withColumn("turn", turn)
            .select("row", "turn", "place").repartitionByRange("turn", "place")
            .sortWithinPartitions("turn", "place")
            .select(*(F.col(f"row.`{c}`").alias(c) for c in names), "turn", "place"))


def _root_weights(rows: DataFrame) -> dict[str, int]:
    """Weights of the streams by the square roots of their sources' bytes, in
    thousandths and one at least; at most a thousand sources can hold a
    thousandth of all bytes each."""
    sizes = rows.groupBy(F.col("row.source").alias("source")).agg(F.sum("size").alias("bytes"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    stream = (F.when(F.col("source").isNull(), "null")
              .when(F.col("bytes") * WEIGHT_SUM >= total, F.concat(F.lit("="), F.col("source")))
              .otherwise("rest"))
    roots = {r.stream: r.root for r in sizes.groupBy(stream.alias("stream"))
             .agg(F.sum(F.sqrt("bytes")).alias("root")).collect()}
    return {s: max(1, round(WEIGHT_SUM * x / sum(roots.values()))) for s, x in sorted(roots.items())}


def period(shares: dict[str, int]) -> dict[str, list[int]]:
    """The turns of each source within one period, by earliest deadline."""
    length = sum(shares.values())
    turns: dict[str, list[int]] = {name: [] for name in shares}
    waiting = [(0, name, 0) for name in sorted(shares)]
    released: list[tuple[int, str, int]] = []
    for turn in range(length):
        while waiting and waiting[0][0] <= turn:
            _, name, j = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(j + 1) * length // shares[name]), name, j))
        _, name, j = heapq.heappop(released)
        turns[name].append(turn)
        if j + 1 < shares[name]:
            heapq.heappush(waiting, ((j + 1) * length // shares[name], name, j + 1))
    return turns


def phases(blocks: dict[str, int], shares: dict[str, int]) -> list[dict]:
    """Which blocks of each source are dealt until the next source is used up."""
    first, begins, out = dict.fromkeys(blocks, 0), 0, []
    while active := {name: shares[name] for name in blocks if first[name] < blocks[name]}:
        turns, length = period(active), sum(active.values())

        def turn_of(name: str, block: int) -> int:
            return block // active[name] * length + turns[name][block % active[name]]

        lasts = 1 + min(turn_of(name, blocks[name] - first[name] - 1) for name in active)
        for name, weight in active.items():
            dealt = lasts // length * weight + sum(t < lasts % length for t in turns[name])
            out.append({"of": name, "first": first[name], "last": first[name] + dealt,
                        "begins": begins, "weight": weight, "period": length,
                        "turns": turns[name]})
            first[name] += dealt
        begins += lasts
    return out


def _schedule_table(spark: SparkSession, dealt: list[dict]) -> DataFrame:
    """One row per source and phase; both are bounded by the number of weights."""
    return spark.createDataFrame(dealt, "of string, first long, last long, begins long,"
                                        " weight long, period long, turns array<long>")
