"""Document quality by an isolation forest over rule statistics.

Fixed rules reject documents that are too short or repeat themselves. The rest
is judged by a forest of random splits: a document whose statistics are unusual
is separated from the others after few splits. How short a path is too short is
read off labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.word_arrays import WINDOW, Words, text_runs
from txnrisk.plans.staging import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TREES = 200
TREE_ROWS = 128
DEPTH = 9
MAX_GOOD_REJECTED = 0.002
SCORE_STEPS = 2000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_WORD_CHARS = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
_WHITE_SPACE = b" \t\n\x0b\x0c\r"


def judge(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Decide for every document whether it is good enough to keep.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad); other columns are ignored. A document fails
    the fixed rules with fewer than 10 words or with more than 20% of its words
    in repeated five-word windows. Of the others the forest rejects those that
    score above a limit, which is chosen so that at most 0.2% of the documents
    labelled good lie above it. The forest is grown on at most 25,600 documents,
    the limit on all labelled ones.

    Returns one row per input row: ``doc_id``, the counts, ``base_failed``,
    ``score`` (0 to 1, higher is more unusual) and ``kept``. A null text has no
    words. Without labelled good documents only the fixed rules reject.
    """
    counted = stage(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_count, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)),
                    "quality", "counts")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    counted = counted.withColumn("base_failed", failed)
    # Rows with the smallest hashes are a random sample of fixed size.
    sample = (counted.where("n_words > 0").orderBy(F.xxhash64("doc_id", F.lit("forest")), "doc_id")
              .limit(TREES * TREE_ROWS).select(COUNTS).toPandas())
    forest = grow(statistics(sample), np.random.default_rng(7)) if len(sample) else None

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.select(COUNTS).to_pandas())
            yield batch.append_column("score", pa.array(anomaly(forest, rows)))

    result = stage(spark, counted.mapInArrow(
        scored, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counted.schema)
        + ", score double"), "quality", "scores")
    limit = _limit(result, labels)
    return result.withColumn("kept", ~F.col("base_failed") & (F.col("score") <= limit))


def _limit(scored: DataFrame, labels: DataFrame) -> float:
    """The lowest score that keeps nearly all documents labelled good."""
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id"))
    bins = (scored.where("NOT base_failed").join(good.distinct(), "doc_id")
            .groupBy(F.ceil(F.col("score") * SCORE_STEPS).alias("bin")).count().collect())
    allowed = MAX_GOOD_REJECTED * sum(r["count"] for r in bins)
    limit = 1.0
    for row in sorted(bins, key=lambda r: -r["bin"]):
        limit = row["bin"] / SCORE_STEPS
        allowed -= row["count"]
        if allowed < 0:
            break
    return limit


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marked)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for first, last, data, offsets in text_runs(batch.column("text")):
            words = Words(data, offsets)
            copies = [_copied_lines(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            columns = [words.counts, *(_per_text(kind[data], offsets)
                                       for kind in (_WORD_CHARS, _SYMBOLS)),
                       np.array(copies), repeated_words(words, last - first),
                       _per_text(_UPPER[data], offsets)]
            yield pa.RecordBatch.from_arrays(
                [ids.slice(first, last - first), *(pa.array(c.astype(np.int64)) for c in columns)],
                names=["doc_id", *COUNTS])


def _copied_lines(text: bytes) -> int:
    """How many lines that hold a word equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def repeated_words(words: Words, n: int) -> np.ndarray:
    """Per text, the words inside five-word windows that occur more than once."""
    hashes, firsts = words.windows()
    if not len(hashes):
        return np.zeros(n, np.int64)
    own = (words.text_of[firsts].astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))
    ordered = np.sort(own)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(words.hashes), bool)
    if len(again):
        place = np.minimum(np.searchsorted(again, own), len(again) - 1)
        hits = firsts[again[place] == own]
        for k in range(WINDOW):
            covered[hits + k] = True
    return np.bincount(words.text_of[covered], minlength=n)


def statistics(counts) -> np.ndarray:
    """Rates that do not depend on a document's length, one row per document.

    Repetition is left to the fixed rules: a good text that says a passage twice
    is rarer than bad texts are, and would look more unusual than they do.
    """
    words = np.maximum(counts["n_words"].to_numpy(), 1)
    chars = np.maximum(counts["word_chars"].to_numpy(), 1)
    return np.stack([counts["n_symbols"] / words, counts["n_upper"] / chars,
                     np.minimum(counts["word_chars"] / words, 20)], axis=1).astype(np.float64)


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Expected splits that separate one of ``n`` random rows."""
    n = np.asarray(n, float)
    longer = 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1)
    return np.where(n > 2, longer, np.where(n == 2, 1.0, 0.0))


def grow(rows: np.ndarray, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """Grow trees that split a random statistic at a random value.

    A tree is stored as an array in which node ``k`` has the children ``2k+1``
    and ``2k+2``; ``path`` holds the path length at leaves.
    """
    nodes = 2 ** (DEPTH + 1) - 1
    forest = {"column": np.full((TREES, nodes), -1, np.int16), "value": np.zeros((TREES, nodes)),
              "path": np.zeros((TREES, nodes)), "rows": min(TREE_ROWS, len(rows))}
    for tree in range(TREES):
        held = {0: rows[rng.choice(len(rows), forest["rows"], replace=False)]}
        for node in range(nodes):
            if node not in held:
                continue
            own, depth = held.pop(node), int(np.log2(node + 1))
            spread = np.flatnonzero(own.min(axis=0) < own.max(axis=0))
            if depth == DEPTH or not len(spread):
                forest["path"][tree, node] = depth + _mean_path(len(own))
                continue
            column = rng.choice(spread)
            value = rng.uniform(own[:, column].min(), own[:, column].max())
            forest["column"][tree, node], forest["value"][tree, node] = column, value
            right = own[:, column] > value
            held[2 * node + 1], held[2 * node + 2] = own[~right], own[right]
    return forest


def anomaly(forest: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Score rows from 0 to 1 by their mean path length; short paths score high."""
    total = np.zeros(len(rows))
    every = np.arange(len(rows))
    for column, value, path in zip(forest["column"], forest["value"], forest["path"]):
        node = np.zeros(len(rows), np.int64)
        for _ in range(DEPTH):
            split = column[node]
            lower = 2 * node + 1 + (rows[every, split] > value[node])
            node = np.where(split < 0, node, lower)
        total += path[node]
    return 2.0 ** (-total / len(forest["path"]) / max(float(_mean_path(forest["rows"])), 1.0))
