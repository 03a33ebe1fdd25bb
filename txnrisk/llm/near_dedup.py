"""Near-duplicate documents by fast similarity sketches.

Documents are compared as sets of five-word shingles. A sketch has a fixed
number of bins. In every round each shingle of a document is thrown into a
random bin, and bins that earlier rounds left empty keep the smallest hash
thrown into them; the last rounds throw all shingles into one given bin each.
So every bin is filled even for a single shingle, most documents are done
after a few rounds, and two sketches agree in a share of bins that is tightly
concentrated around the Jaccard similarity of the sets.

Documents whose sketches agree on a whole band of bins are candidates. With 48
bands of 5 bins a pair at similarity 0.75 is missed about twice in a million.
Candidates are gathered into groups, and all sets of a group are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components
from txnrisk.llm.word_arrays import Words, mix, text_runs
from txnrisk.plans.staging import stage

BANDS = 48
BAND_BINS = 5
MIN_PERCENT = 75
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 400_000
COLUMNS_AT_ONCE = 4096

_LOW = np.uint64((1 << 52) - 1)
_TEXT_BITS = np.uint64(52)


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Find the group of near copies of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents are linked when their shingle sets have a Jaccard similarity of
    0.75 or more. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (true
    for that smallest document).

    A null or wordless text has no shingles and no links. Rows that repeat a
    ``doc_id`` are taken as one document. A row without ``doc_id`` links with
    nothing: its component is null and it is kept.
    """
    sketched = stage(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                     .mapInArrow(_sketches, "doc_id long, n_shingles long, set_a long, set_b long,"
                                            " bands array<long>"), "near_dedup", "sketches")
    # Documents with equal sets are one class, which its smallest document stands for.
    classes = stage(spark, sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
                    .groupBy("set_a", "set_b")
                    .agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("size"),
                         F.first("bands").alias("bands")), "near_dedup", "classes")
    links = stage(spark, _links(spark, docs, classes), "near_dedup", "links")
    reached = connected_components(spark, links, "near_dedup_links")
    known = (classes.select("set_a", "set_b", "class_id")
             .join(reached.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select("set_a", "set_b", F.coalesce("component", "class_id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketched.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(known, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def _links(spark: SparkSession, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between classes that connect exactly what all links would."""
    banded = classes.select("class_id", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("class_id").alias("other"),
                                       F.max("class_id").alias("last"))
            .where("other <> last").select("band", "other"))
    candidates = banded.join(hubs, "band").select(F.col("class_id").alias("node"), "other")
    reached = connected_components(spark, candidates, "near_dedup_candidates")
    grouped = (reached.select("node", "component")
               .union(reached.select("component", "component").distinct())
               .join(classes.select(F.col("class_id").alias("node"), "size"), "node"))
    blocks = (grouped.groupBy("component")
              .agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS),
                              F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks")))
    members = grouped.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
    # Every two blocks of a large group meet in one task; a small group has one block.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                 lambda b: b != F.col("block")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt = (texts.join(members, "doc_id")
             .select("doc_id", "text", "component", "block", F.explode(others).alias("with"))
             .select("component", F.least("block", "with").alias("low"),
                     F.greatest("block", "with").alias("high"), "doc_id", "text"))
    return (dealt.repartition("component", "low", "high")
            .sortWithinPartitions("component", "low", "high")
            .mapInArrow(_compare, "node long, other long"))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for first, last, data, offsets in text_runs(batch.column("text")):
            values = Words(data, offsets, lower=True).shingle_sets()
            n = last - first
            text_of, shingles = (values >> _TEXT_BITS).astype(np.int64), values & _LOW
            sizes = np.bincount(text_of, minlength=n)
            bands = band_keys(sketch(text_of, shingles, n))
            yield pa.RecordBatch.from_arrays([
                ids.slice(first, n), pa.array(sizes),
                *(pa.array(_set_hash(text_of, shingles, n, seed)) for seed in (1, 2)),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _set_hash(text_of: np.ndarray, shingles: np.ndarray, n: int, seed: int) -> np.ndarray:
    """A hash of every whole set; the sum makes it independent of order."""
    out = np.zeros(n, np.uint64)
    if len(shingles):
        starts = np.flatnonzero(np.diff(text_of, prepend=-1))
        out[text_of[starts]] = np.add.reduceat(mix(shingles + mix(np.array([seed], np.uint64))),
                                               starts)
    return out.view(np.int64)


def sketch(text_of: np.ndarray, shingles: np.ndarray, n: int,
           bins: int = BANDS * BAND_BINS) -> np.ndarray:
    """One row of filled bins for each of ``n`` sets (all ones for empty sets).

    ``text_of`` is the ascending set number of each shingle.
    """
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(n * bins, empty, np.uint64)
    for number in range(2 * bins):
        if not len(shingles):
            break
        thrown = mix(shingles + mix(np.array([number + 100], np.uint64)))
        if number < bins:
            place = ((thrown >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        else:
            place = number - bins
        cells = text_of * bins + place
        free = out[cells] == empty
        np.minimum.at(out, cells[free], thrown[free])
        unfilled = (out.reshape(n, bins) == empty).any(axis=1)
        left = unfilled[text_of]
        text_of, shingles = text_of[left], shingles[left]
    return out.reshape(n, bins)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One key per band; equal keys mean that all bins of the band agree."""
    bins = sketches.reshape(len(sketches), BANDS, BAND_BINS)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bins.shape[:2]).copy()
    for k in range(BAND_BINS):
        total = mix(total + bins[:, :, k])
    return total.view(np.int64)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the documents of each two blocks; rows come sorted by blocks."""
    key, ids, sets = None, [], []
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("component", "low", "high")], axis=1)
        names = batch.column("doc_id").to_numpy()
        for first, last, data, offsets in text_runs(batch.column("text")):
            values = Words(data, offsets, lower=True).shingle_sets()
            ends = np.searchsorted(values >> _TEXT_BITS, np.arange(last - first + 1))
            for k in range(last - first):
                row = tuple(keys[first + k])
                if row != key:
                    yield from _linked(ids, sets)
                    key, ids, sets = row, [], []
                ids.append(names[first + k])
                sets.append(values[ends[k]:ends[k + 1]] & _LOW)
    yield from _linked(ids, sets)


def _linked(ids: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if len(ids) < 2:
        return
    ids = np.array(ids)
    near = similar(sets)
    # Spread the smallest id over links; its edges connect the same documents.
    reach = ids.copy()
    while True:
        spread = np.where(near, reach[None, :], reach[:, None]).min(axis=1)
        if (spread == reach).all():
            break
        reach = spread
    moved = reach != ids
    if moved.any():
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(reach[moved])],
                                         names=["node", "other"])


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Whether each two sets reach the similarity, from their exact sizes and
    common elements; only elements of two or more sets are counted."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    return (100 * common >= MIN_PERCENT * union) & (union > 0)
