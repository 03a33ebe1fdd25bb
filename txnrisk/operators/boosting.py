"""Boosted trees grown leaf by leaf from histograms of gradients.

The training rows lie in blocks of up to a million, with the bin of each input
in one byte. For every new leaf the blocks add up gradients per input and bin,
and the best splits are read off these sums; nothing else leaves the blocks.
Gradients are rounded to whole units first. Whole numbers have the same sum in
any order, so a fit is the same for any number of blocks and on every run. Rows
with the same bins, label and weight are counted together.

A table with few such cells is fitted by a single task. With more, each tree takes
one job per level, and the blocks stay with the executors between jobs.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import FEATURE_COLUMNS, KEY, LABEL
from txnrisk.functions.quantiles import exact_quantiles
from txnrisk.operators.cells import Block, merged
from txnrisk.operators.small_models import Model, packed, probabilities, unpacked
from txnrisk.session import checkpoint_root, run_folder

BLOCK_ROWS = 1_000_000
# Up to so many rows, sums of whole units below 2 ** 30 are exact in doubles.
EXACT_ROWS = 1 << 23
# Rows that are counted at once; what is worked out for them stays small.
SLICE_ROWS = 65_536
BINS = 32
SEED = 42
CHECKPOINT_ROUNDS = 25
LEAST_GAIN = 1e-9


@dataclass(frozen=True)
class Binned:
    """Training rows in written blocks, with the bin of every input, and the upper bounds of the bins.

    ``sizes`` has the rows of each label. Several learners can use the same blocks."""

    blocks: DataFrame
    bounds: list[np.ndarray]
    sizes: dict[int, int]


@dataclass(frozen=True)
class Preset:
    """``rows`` and ``inputs`` are the shares that each tree is grown on."""

    rounds: int = 300
    step: float = 0.05
    leaves: int = 31
    depth: int = 30
    rows: float = 1.0
    inputs: float = 1.0
    penalty: float = 1.0


def boosted_balanced(rounds: int = 300) -> Preset:
    """Up to 31 leaves per tree."""
    return Preset(rounds=rounds)


def boosted_subsampled(rounds: int = 300) -> Preset:
    """Depth 6, on 80% of the rows and of the inputs, drawn once per tree."""
    return Preset(rounds=rounds, leaves=64, depth=6, rows=0.8, inputs=0.8)


def boosted_default(rounds: int = 100) -> Preset:
    """100 rounds at step 0.1, depth 3."""
    return Preset(rounds=rounds, step=0.1, leaves=8, depth=3)


def fit(df: DataFrame, preset: Preset, weight: str = "classWeight", key: str = KEY,
        inputs: Sequence[str] = FEATURE_COLUMNS, block_rows: int = BLOCK_ROWS) -> Model:
    """Fit boosted trees to the label of ``df``, a written table without nulls."""
    size = df.agg(F.count("*").alias("n"), F.max(weight).alias("heaviest")).first()
    # A sum over all rows stays within a long.
    unit = min(2.0 ** 30, 2.0 ** 62 / size["n"]) / size["heaviest"]
    blocks = math.ceil(size["n"] / block_rows)
    if blocks > 1:
        # A few large blocks would leave most of a cluster idle.
        blocks = max(blocks, min(12, 4 * blocks))
    rows, bounds = binned_blocks(df, inputs, weight, key, blocks)
    few = blocks == 1 or (size["n"] <= EXACT_ROWS and _cells(rows) <= 2 * block_rows)
    return _fitted(rows, bounds, preset, unit, few)


def _fitted(rows: DataFrame, bounds: list[np.ndarray], preset: Preset, unit: float, few: bool) -> Model:
    """Fit on written blocks, in a single task if they have ``few`` cells."""
    width = len(bounds)
    if not few:
        return _ensemble(_fit_spread(rows, preset, unit, width), bounds)

    def fit_whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [merged([unpacked(block.as_py())]) for batch in batches for block in batch.column("block")]
        if found:
            trees = _fit_block(merged(found), preset, unit, width)
            yield pa.RecordBatch.from_pydict({"model": [packed(_ensemble(trees, bounds))]})

    return unpacked(bytes(rows.coalesce(1).mapInArrow(fit_whole, "model binary").first()["model"]))


def _cells(rows: DataFrame) -> int:
    """The cells of all blocks, those of several blocks counted in each."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"n": [len(merged([unpacked(block.as_py())])["rows"]) for block in batch.column("block")]})

    return rows.mapInArrow(count, "n long").agg(F.sum("n")).first()[0]


def scores(model: Model, test: DataFrame, name: str, threshold: float,
           inputs: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Test rows with model name, 0/1 prediction (probability strictly above the
    threshold) and fraud probability."""
    content = packed(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        trees = unpacked(content)
        for batch in batches:
            yield pd.Series(probabilities(trees, batch.to_numpy(dtype=float)))

    scored = test.select(KEY, LABEL, probability(F.struct(*inputs)).alias("fraud_probability"))
    return scored.select(F.lit(name).alias("model"), KEY, LABEL,
                         F.when(F.col("fraud_probability") > threshold, 1.0).otherwise(0.0)
                         .alias("prediction"), "fraud_probability")


def binned_blocks(df: DataFrame, inputs: Sequence[str], weight: str, key: str, blocks: int
                  ) -> tuple[DataFrame, list[np.ndarray]]:
    """The rows in written blocks, with the bin of every input, and the upper bounds of the bins."""
    found = exact_quantiles(df, inputs, [k / BINS for k in range(1, BINS)])[0]
    bounds = [np.unique(found[c][1]) for c in inputs]
    folder = f"{run_folder(df.sparkSession, 'blocks')}/blocks"
    (df.select(F.col(key).cast("long"), F.col(LABEL).cast("double"), F.col(weight).cast("double"),
               *(F.col(c).cast("double") for c in inputs))
     .repartition(blocks, key).mapInArrow(_blocks(bounds), "block binary").write.parquet(folder))
    return df.sparkSession.read.parquet(folder), bounds


def binned_features(dataset: DataFrame, label: str = LABEL, key: str = KEY, block_rows: int = 500_000) -> Binned:
    """The rows of a table with a ``features`` vector, in blocks; all weigh the same.

    A small table is dealt out too, as some learners count each row many times."""
    width = len(dataset.select("features").first()[0])
    names = [f"f{k}" for k in range(width)]
    # Written as plain columns, since each pass for the quantiles would take all vectors apart again.
    folder = f"{run_folder(dataset.sparkSession, 'inputs')}/rows"
    arrays = dataset.select(F.col(key).alias(KEY), F.col(label).alias(LABEL), vector_to_array("features").alias("x"))
    arrays.select(KEY, LABEL, F.lit(1.0).alias("weight"), *(F.col("x")[k].alias(n) for k, n in enumerate(names))
                  ).write.parquet(folder)
    rows = dataset.sparkSession.read.parquet(folder)
    sizes = {int(r[LABEL]): r["count"] for r in rows.groupBy(LABEL).count().collect()}
    size = sum(sizes.values())
    blocks = max(math.ceil(size / block_rows), min(24, math.ceil(size / 20_000)))
    return Binned(*binned_blocks(rows, names, "weight", KEY, blocks), sizes)


def _blocks(bounds: list[np.ndarray]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put each partition into one block, with the bin of every input."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            key, label, weight, *values = (c.to_numpy() for c in batch.columns)
            bins = [np.searchsorted(b, v).astype(np.uint8) for b, v in zip(bounds, values)]
            parts.append((key, label, weight, np.column_stack(bins)))
        if parts:
            key, label, weight, bins = (np.concatenate(part) for part in zip(*parts))
            block = {"key": key, "label": label, "weight": weight, "bins": bins, "score": np.zeros(len(key))}
            yield pa.RecordBatch.from_pydict({"block": [packed(block)]})
    return pack


@dataclass
class Tree:
    """Nodes as parallel lists; a leaf has the input -1, and a right child follows its left one."""

    feature: list[int] = field(default_factory=lambda: [-1])
    part: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    depth: list[int] = field(default_factory=lambda: [0])

    def split(self, leaf: int, feature: int, part: int, values: tuple[float, float]) -> list[int]:
        """Give a leaf two children and return them."""
        first = len(self.feature)
        self.feature[leaf], self.part[leaf], self.left[leaf] = feature, part, first
        for value in values:
            self.feature.append(-1)
            self.part.append(0)
            self.left.append(0)
            self.value.append(value)
            self.depth.append(self.depth[leaf] + 1)
        return [first, first + 1]

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        at = np.zeros(len(bins), np.int64)
        for rows, nodes in self._steps(bins, np.arange(len(bins)), np.array(self.feature) >= 0):
            at[rows] = nodes
        return at

    def reaching(self, bins: np.ndarray, rows: np.ndarray, fresh: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that end in the leaves ``fresh``, all of one depth, and their leaves."""
        toward = np.zeros(len(self.feature), bool)
        toward[fresh] = True
        for node in range(len(self.feature) - 1, -1, -1):
            if self.feature[node] >= 0:
                toward[node] = toward[self.left[node]] or toward[self.left[node] + 1]
        nodes = np.zeros(len(rows), np.int64)
        for _, (rows, nodes) in zip(range(self.depth[fresh[0]]), self._steps(bins, rows, toward)):
            pass
        return rows[toward[nodes]], nodes[toward[nodes]]

    def _steps(self, bins: np.ndarray, rows: np.ndarray, going: np.ndarray
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Move rows down from the root, one level a step, as long as their node is ``going``."""
        feature, part, left = np.array(self.feature), np.array(self.part), np.array(self.left)
        flat, width, at = bins.ravel(), bins.shape[1], np.zeros(len(rows), np.int64)
        while len(rows := rows[going[at]]):
            at = at[going[at]]
            at = left[at] + (flat[rows * width + feature[at]] > part[at])
            yield rows, at


# Tree number, tree so far and new leaves -> their sums.
Sums = Callable[[int, Tree, list[int]], np.ndarray]


def histograms(block: Block, number: int, tree: Tree, fresh: list[int], preset: Preset,
               unit: float) -> np.ndarray:
    """Per new leaf, input and bin: gradients and curvatures in whole units, and rows."""
    if "seen" not in block:
        block = _sampled(block, number, preset)
    parts = {name: block[name] for name in ("bins", "label", "weight", "score", "seen")}
    return sum(_slice_histograms({name: part[start:start + SLICE_ROWS] for name, part in parts.items()},
                                 tree, fresh, unit)
               for start in range(0, len(block["label"]), SLICE_ROWS))


def _slice_histograms(block: Block, tree: Tree, fresh: list[int], unit: float) -> np.ndarray:
    place = np.full(len(tree.feature), -1)
    place[fresh] = range(len(fresh))
    used, leaf = tree.reaching(block["bins"], np.flatnonzero(block["seen"]), fresh)
    own, bins, seen = place[leaf] * BINS, block["bins"][used], block["seen"][used]
    p = 1 / (1 + np.exp(-block["score"][used]))
    weight = block["weight"][used]
    # Sums of whole numbers in doubles are exact for a block of this size.
    parts = (np.rint(weight * (block["label"][used] - p) * unit) * seen,
             np.rint(weight * p * (1 - p) * unit) * seen, seen)
    found = np.empty((len(fresh), bins.shape[1], BINS, 3), np.int64)
    for k in range(bins.shape[1]):
        cell = own + bins[:, k]
        for kind, part in enumerate(parts):
            found[:, k, :, kind] = np.bincount(cell, part, len(fresh) * BINS).reshape(len(fresh), BINS)
    return found


def _sampled(block: Block, number: int, preset: Preset) -> Block:
    """The block with the number of rows that a tree sees of each cell."""
    rows = block.get("rows", np.ones(len(block["label"]), np.int64))
    if preset.rows == 1:
        return block | {"seen": rows}
    drawn = np.concatenate([_drawn(block["key"][start:start + SLICE_ROWS], number, preset.rows)
                            for start in range(0, len(block["key"]), SLICE_ROWS)])
    return block | {"seen": np.add.reduceat(drawn, np.cumsum(rows) - rows, dtype=np.int64)}


def _drawn(key: np.ndarray, number: int, share: float) -> np.ndarray:
    """The rows that a tree sees, by a hash of the row's key and the tree's number."""
    return mixed_keys(key, number) / 2.0 ** 64 < share


def mixed_keys(key: np.ndarray, number: int) -> np.ndarray:
    """Evenly spread numbers of 64 bits, by the row's key and a number."""
    mixed = key.astype(np.uint64) + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed


def grow(number: int, sums: Sums, preset: Preset, unit: float, width: int) -> Tree:
    """Grow one tree: split the leaves that gain most, until it has all its leaves."""
    rng = np.random.default_rng([SEED, number])
    drawn = np.isin(np.arange(width), rng.permutation(width)[:round(preset.inputs * width)])
    tree, fresh, leaves = Tree(), [0], 1
    found = sums(number, tree, fresh)
    while True:
        below = found.cumsum(axis=2)
        whole = below[:, :1, -1:]
        gain = (_gain(below, preset, unit) + _gain(whole - below, preset, unit) - _gain(whole, preset, unit))
        allowed = (below[..., 2] > 0) & (whole - below)[..., 2].astype(bool) & drawn[:, None]
        gain = np.where(allowed, gain, 0.0).reshape(len(fresh), -1)
        if fresh == [0]:
            tree.value[0] = _value(whole[0, 0, 0], preset, unit)
        best, children, smaller, parents = gain.argmax(axis=1), [], [], []
        for k in np.argsort(-gain.max(axis=1), kind="stable")[:preset.leaves - leaves]:
            if gain[k, best[k]] > LEAST_GAIN:
                feature, part = divmod(int(best[k]), BINS)
                left = below[k, feature, part]
                values = _value(left, preset, unit), _value(whole[k, 0, 0] - left, preset, unit)
                children += tree.split(fresh[k], feature, part, values)
                smaller.append(int(2 * left[2] > whole[k, 0, 0, 2]))
                parents.append(found[k])
                leaves += 1
        if not children or leaves >= preset.leaves or tree.depth[children[0]] >= preset.depth:
            return tree
        # Only the smaller child of each split is counted; the other has the rest.
        counted = sums(number, tree, [children[2 * k + side] for k, side in enumerate(smaller)])
        found = np.stack([part for own, parent, side in zip(counted, parents, smaller)
                          for part in ((parent - own, own) if side else (own, parent - own))])
        fresh = children


def _gain(sums: np.ndarray, preset: Preset, unit: float) -> np.ndarray:
    return (sums[..., 0] / unit) ** 2 / (sums[..., 1] / unit + preset.penalty)


def _value(sums: np.ndarray, preset: Preset, unit: float) -> float:
    return float(preset.step * (sums[0] / unit) / (sums[1] / unit + preset.penalty))


def _moved(block: Block, tree: Tree) -> Block:
    """The block with the tree's values added to the rows' scores."""
    value, bins = np.array(tree.value), block["bins"]
    moves = [value[tree.leaves(bins[start:start + SLICE_ROWS])] for start in range(0, len(bins), SLICE_ROWS)]
    return block | {"score": block["score"] + np.concatenate(moves)}


def _fit_block(block: Block, preset: Preset, unit: float, width: int) -> list[Tree]:
    trees = []
    for number in range(preset.rounds):
        block = _sampled(block, number, preset)
        trees.append(grow(number, lambda n, tree, fresh: histograms(block, n, tree, fresh, preset, unit),
                          preset, unit, width))
        block = _moved(block, trees[-1])
    return trees


def _fit_spread(rows: DataFrame, preset: Preset, unit: float, width: int) -> list[Tree]:
    """Fit on many blocks. They keep their scores from tree to tree, which a
    table can't do without being written anew, so they are held as an RDD."""
    checkpoint_root(rows.sparkSession)
    state = rows.rdd.map(lambda r: _sampled(_kept(merged([unpacked(bytes(r["block"]))]), preset), 0, preset)
                         ).persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Tree] = []
    before = None
    for number in range(preset.rounds):
        def sums(number: int, tree: Tree, fresh: list[int], state=state) -> np.ndarray:
            found = state.map(lambda b: histograms(b, number, tree, fresh, preset, unit))
            # The sums of few blocks go straight to the driver; a second stage would take longer.
            return found.treeReduce(np.add, depth=1 if state.getNumPartitions() <= 32 else 2)

        # The first sums of a tree also move the scores by the tree before.
        tree = grow(number, sums, preset, unit, width)
        if before is not None:
            before.unpersist()
        before, state = state, state.map(
            lambda b, tree=tree, number=number: _sampled(_moved(b, tree), number + 1, preset)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        if number % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            state.checkpoint()
        trees.append(tree)
    before.unpersist()
    return trees


def _kept(block: Block, preset: Preset) -> Block:
    """The block without the rows' keys, unless trees draw rows by them."""
    return block if preset.rows < 1 else {name: part for name, part in block.items() if name != "key"}


def _ensemble(trees: list[Tree], bounds: list[np.ndarray]) -> Model:
    """All trees in one set of arrays, with thresholds in place of bins."""
    roots = np.cumsum([0] + [len(t.feature) for t in trees[:-1]])
    thresholds = [bounds[f][p] if f >= 0 else 0.0 for t in trees for f, p in zip(t.feature, t.part)]
    return {"feature": np.concatenate([t.feature for t in trees]), "threshold": np.array(thresholds),
            "left": np.concatenate([np.array(t.left) + root for t, root in zip(trees, roots)]),
            "value": np.concatenate([t.value for t in trees]), "roots": roots, "start": np.array(0.0)}


class BoostedTrees(Estimator):
    """Fits boosted trees to ``features`` as an MLlib estimator does; the model is MLlib's own.

    All rows weigh the same. The trees of a fit on many blocks equal those of a fit on one.
    """

    def __init__(self, preset: Preset, labelCol: str = LABEL, keyCol: str = KEY,
                 bins: Callable[[], Binned] | None = None):
        """``bins`` gives the rows' bins if other learners share them."""
        super().__init__()
        self.preset = preset
        self.labelCol = labelCol
        self.keyCol = keyCol
        self.bins = bins

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        binned = self.bins() if self.bins else binned_features(dataset, self.labelCol, self.keyCol)
        size = sum(binned.sizes.values())
        few = size <= BLOCK_ROWS or (size <= EXACT_ROWS and _cells(binned.blocks) <= 2 * BLOCK_ROWS)
        model = _fitted(binned.blocks, binned.bounds, self.preset, min(2.0 ** 30, 2.0 ** 62 / size), few)
        return _mllib_model(dataset, model, len(binned.bounds))


def _mllib_model(dataset: DataFrame, model: Model, width: int) -> GBTClassificationModel:
    """The trees as an MLlib model, which can be saved and put into a pipeline."""
    context = dataset.sparkSession.sparkContext
    ml, number = context._jvm.org.apache.spark.ml, context._jvm.double
    impurity = context._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(
        context._gateway.new_array(number, 3), 0)

    def node(at: int):
        # MLlib's margin is half the logarithm of the odds.
        if model["feature"][at] < 0:
            return leaf_node(float(model["value"][at]) / 2, 0.0, impurity)
        left = int(model["left"][at])
        split = split_at(int(model["feature"][at]), float(model["threshold"][at]))
        return inner_node(float(model["value"][at]) / 2, 0.0, 0.0, node(left), node(left + 1), split, impurity)

    # Each look-up of a class asks the JVM.
    leaf_node, inner_node, split_at = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
    trees = context._gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(model["roots"]))
    weights = context._gateway.new_array(number, len(model["roots"]))
    for k, root in enumerate(model["roots"]):
        trees[k] = ml.regression.DecisionTreeRegressionModel(f"tree_{k}", node(int(root)), width)
        weights[k] = 1.0
    fitted = ml.classification.GBTClassificationModel(f"GBTClassifier_{uuid.uuid4().hex[:12]}", trees, weights,
                                                      width, 2)
    boosted = GBTClassificationModel(fitted)
    boosted._resetUid(fitted.uid())
    return boosted
