"""Random forests grown level by level from counts of the two labels.

The training rows lie in blocks, with the bin of each input in one byte. Rows with the
same bins and label are put together first, with the number of times that each tree sees
them. For a level of many trees at once, the blocks count labels per new node, input and
bin; the counts of each tree are added up and its best splits are chosen where they meet.
A forest thus takes about one job per level, whatever its number of trees. How often a tree sees a
row follows from the row's key, and counts have the same sum in any order, so a fit is
the same for any number of blocks and on every run. The fitted model is MLlib's own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import KEY, LABEL
from txnrisk.operators.boosting import BINS, SEED, SLICE_ROWS, Binned, binned_features, mixed_keys
from txnrisk.operators.cells import Block, cell_order
from txnrisk.operators.small_models import unpacked
from txnrisk.session import run_folder

# Nodes counted in one job. Each takes two kilobytes when four inputs are tried.
JOB_NODES = 16_384
LEAST_GAIN = 1e-9
# Share of rows drawn at most k times into a sample as large as the table.
_DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
_TIMES = np.searchsorted(_DRAWN_AT_MOST, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Tree:
    """Nodes as parallel lists; a leaf has the input -1, and a right child follows its left one.

    ``gain`` is the drop of impurity times the weight of the node's rows, ``share`` the
    weighted share of label 1."""

    feature: list[int] = field(default_factory=lambda: [-1])
    part: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    gain: list[float] = field(default_factory=lambda: [0.0])
    share: list[float] = field(default_factory=lambda: [0.0])
    fresh: list[int] = field(default_factory=lambda: [0])


@dataclass(frozen=True)
class Growth:
    """What the tasks need to know to count and split the new nodes of one tree."""

    number: int
    depth: int
    feature: np.ndarray
    part: np.ndarray
    left: np.ndarray
    fresh: np.ndarray
    tried: np.ndarray


class BalancedForest(Estimator):
    """Fits trees on bootstrap samples of ``features``, with equal total weight of both labels.

    Each split is the best of a fresh choice of inputs, as many as the root of their number.
    """

    def __init__(self, trees: int, depth: int, least_rows: int, labelCol: str = LABEL, keyCol: str = KEY,
                 block_rows: int = 500_000, bins: Callable[[], Binned] | None = None):
        """``bins`` gives the rows' bins if other learners share them."""
        super().__init__()
        self.trees = trees
        self.depth = depth
        self.least_rows = least_rows
        self.labelCol = labelCol
        self.keyCol = keyCol
        self.block_rows = block_rows
        self.bins = bins

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        binned = self.bins() if self.bins else binned_features(dataset, self.labelCol, self.keyCol, self.block_rows)
        size, width = sum(binned.sizes.values()), len(binned.bounds)
        weights = np.array([size / (2 * binned.sizes[label]) if label in binned.sizes else 0.0 for label in (0, 1)])
        # Each part passes on counts for all new nodes, so there are few parts.
        parts = max(min(24, binned.blocks.rdd.getNumPartitions()), math.ceil(size / 4_000_000))
        return _mllib_model(dataset, self._grown(binned.blocks, weights, width, parts), binned.bounds, width)

    def _grown(self, table: DataFrame, weights: np.ndarray, width: int, parts: int) -> list[Tree]:
        number = self.trees
        state = (table.rdd.flatMap(lambda r: _dealt(_cells(unpacked(bytes(r["block"])), number), parts))
                 .partitionBy(parts, int).mapPartitions(lambda dealt: _slices([cells for _, cells in dealt]))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        trees, least = [Tree() for _ in range(self.trees)], self.least_rows
        for depth in range(self.depth):
            growing = [_growth(k, depth, tree, width) for k, tree in enumerate(trees) if tree.fresh]
            for job in _jobs(growing):
                by_number = {g.number: g for g in job}
                found = (state.mapPartitions(lambda slices, job=job: _counted(slices, job))
                         .reduceByKey(np.add)
                         .map(lambda own, known=by_number: (own[0], best_splits(known[own[0]], own[1], weights, least))))
                for number, splits in found.collect():
                    _split(trees[number], splits, depth + 1 < self.depth)
        state.unpersist()
        return trees


def _cells(block: Block, trees: int) -> Block:
    """The block's cells, and how many times each tree sees rows of them."""
    label = block["label"].astype(np.uint8)
    order, first = cell_order([*block["bins"].T, label])
    key, times = block["key"][order], []
    for group in range(math.ceil(trees / 4)):
        # One mixed key gives the draws of four trees.
        drawn = _TIMES[mixed_keys(key, group).view(np.uint16)].reshape(-1, 4)
        times += [_small(np.add.reduceat(drawn[:, k], first, dtype=np.int64)) for k in range(4)]
    return {"bins": block["bins"][order[first]], "label": label[order[first]], "times": np.column_stack(times[:trees])}


def _small(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _dealt(cells: Block, parts: int) -> Iterator[tuple[int, Block]]:
    """Deal cells out by their bins, so that equal ones of all blocks meet."""
    mixed = np.zeros(len(cells["label"]), np.uint64)
    for column in cells["bins"].T:
        mixed = mixed * np.uint64(BINS + 1) + column
    part = mixed_keys(mixed, 0) % np.uint64(parts)
    for k in range(parts):
        own = np.flatnonzero(part == k)
        if len(own):
            yield k, {name: values[own] for name, values in cells.items()}


def _slices(dealt: list[Block]) -> Iterator[Block]:
    """Put equal cells together and cut them into slices, with inputs and trees as rows."""
    if dealt:
        joined = {name: np.concatenate([cells[name] for cells in dealt]) for name in dealt[0]}
        order, first = cell_order([*joined["bins"].T, joined["label"]])
        times = [_small(np.add.reduceat(own[order], first, dtype=np.int64)) for own in joined["times"].T]
        for start in range(0, len(first), SLICE_ROWS):
            own = order[first[start:start + SLICE_ROWS]]
            yield {"label": joined["label"][own], "bins": np.ascontiguousarray(joined["bins"][own].T),
                   "times": np.stack([tree[start:start + SLICE_ROWS] for tree in times])}


def _growth(number: int, depth: int, tree: Tree, width: int) -> Growth:
    order = np.random.default_rng([SEED, number, depth]).random((len(tree.fresh), width)).argsort(axis=1)
    return Growth(number, depth, np.array(tree.feature), np.array(tree.part), np.array(tree.left),
                  np.array(tree.fresh), order[:, :math.ceil(math.sqrt(width))])


def _jobs(growing: list[Growth]) -> Iterator[list[Growth]]:
    """The trees in groups whose new nodes are counted together."""
    job: list[Growth] = []
    for growth in growing:
        if job and sum(len(g.fresh) for g in job) + len(growth.fresh) > JOB_NODES:
            yield job
            job = []
        job.append(growth)
    if job:
        yield job


def _counted(slices: Iterable[Block], job: list[Growth]) -> Iterator[tuple[int, np.ndarray]]:
    totals: dict[int, np.ndarray] = {}
    for rows in slices:
        for growth in job:
            counts = label_counts(rows, growth, rows["times"][growth.number])
            if growth.number in totals:
                totals[growth.number] += counts
            else:
                totals[growth.number] = counts
    yield from totals.items()


def label_counts(rows: Block, growth: Growth, times: np.ndarray) -> np.ndarray:
    """Per new node, label, tried input and bin: the rows, each as often as the tree sees it."""
    bins, size = rows["bins"].ravel(), len(rows["label"])
    new = np.full(len(growth.feature), -1)
    new[growth.fresh] = range(len(growth.fresh))
    going = (growth.feature >= 0) | (new >= 0)
    own = np.flatnonzero(times)
    at = np.zeros(len(own), np.int64)
    for _ in range(growth.depth):
        right = bins[growth.feature[at] * size + own] > growth.part[at]
        at = growth.left[at] + right
        if not (goes := going[at]).all():
            own, at = own[goes], at[goes]
    node, seen = new[at], times[own].astype(float)
    tried = growth.tried.shape[1]
    cell = (node * 2 + rows["label"][own]) * (tried * BINS)
    counts = np.zeros(len(growth.fresh) * 2 * tried * BINS)
    for k in range(tried):
        counts += np.bincount(cell + k * BINS + bins[growth.tried[node, k] * size + own], seen, len(counts))
    return counts.astype(np.int64).reshape(len(growth.fresh), 2, tried, BINS)


def best_splits(growth: Growth, counts: np.ndarray, weights: np.ndarray, least: int) -> np.ndarray:
    """Per new node: gain, input and part of the best split (gain 0 if there is none), then the
    weighted share of label 1 in the node and on both sides of the split."""
    below = counts.cumsum(axis=3)
    whole = below[..., -1:]
    sides = [side * weights[:, None, None] for side in (below, whole - below, whole)]
    left, right, both = (_purity(side) for side in sides)
    rows = below.sum(axis=1), (whole - below).sum(axis=1)
    gain = np.where((rows[0] >= least) & (rows[1] >= least), left + right - both, 0.0).reshape(len(counts), -1)
    best, every = gain.argmax(axis=1), np.arange(len(counts))
    k, part = np.divmod(best, BINS)
    shares = [_share(sides[2][:, :, 0, 0]), *(_share(side[every, :, k, part]) for side in sides[:2])]
    return np.column_stack([gain[every, best], growth.tried[every, k], part, *shares])


def _purity(side: np.ndarray) -> np.ndarray:
    """The rows' weight less their Gini impurity, summed."""
    return (side ** 2).sum(axis=1) / np.maximum(side.sum(axis=1), 1e-300)


def _share(side: np.ndarray) -> np.ndarray:
    return side[:, 1] / np.maximum(side.sum(axis=1), 1e-300)


def _split(tree: Tree, splits: np.ndarray, further: bool) -> None:
    """Split the new nodes; children with both labels are the next new ones."""
    fresh, tree.fresh = tree.fresh, []
    for node, (gain, feature, part, share, *shares) in zip(fresh, splits.tolist()):
        tree.share[node] = share
        if gain > LEAST_GAIN:
            first = len(tree.feature)
            tree.feature[node], tree.part[node], tree.left[node], tree.gain[node] = int(feature), int(part), first, gain
            for child, own in enumerate(shares):
                tree.feature.append(-1)
                tree.part.append(0)
                tree.left.append(0)
                tree.gain.append(0.0)
                tree.share.append(own)
                if further and 0 < own < 1:
                    tree.fresh.append(first + child)


def _mllib_model(dataset: DataFrame, trees: list[Tree], bounds: list[np.ndarray], width: int
                 ) -> RandomForestClassificationModel:
    """The trees as an MLlib model, which can be saved and put into a pipeline.

    A forest has up to a million nodes, too many to make one by one from Python. So a
    forest of bare roots is saved, its nodes are written as a table, and MLlib reads it."""
    spark = dataset.sparkSession
    context = spark.sparkContext
    ml, number = context._jvm.org.apache.spark.ml, context._jvm.double
    single_tree = ml.classification.DecisionTreeClassificationModel
    gini = context._jvm.org.apache.spark.mllib.tree.impurity.GiniCalculator
    root = ml.tree.LeafNode(0.0, 0.0, gini(context._gateway.new_array(number, 2), 1))
    roots = context._gateway.new_array(single_tree, len(trees))
    for k in range(len(trees)):
        roots[k] = single_tree(f"tree_{k}", root, width, 2)
    bare = ml.classification.RandomForestClassificationModel(roots, width, 2)
    # A saved forest is read back only if it names its number of trees.
    bare.set(bare.numTrees(), len(trees))
    path = f"{run_folder(spark, 'forest')}/model"
    RandomForestClassificationModel(bare).write().save(path)
    nodes = spark.createDataFrame(pa.concat_tables(_node_table(k, tree, bounds) for k, tree in enumerate(trees)))
    nodes.selectExpr(
        "treeID", "struct(id, prediction, impurity, array(1 - share, share) AS impurityStats, 1L AS rawCount, gain,"
        " leftChild, rightChild, struct(featureIndex, IF(featureIndex < 0, array(), array(threshold))"
        " AS leftCategoriesOrThreshold, -1 AS numCategories) AS split) AS nodeData"
    ).write.mode("overwrite").parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)


def _node_table(number: int, tree: Tree, bounds: list[np.ndarray]) -> pa.Table:
    feature, share, left = np.array(tree.feature, np.int32), np.array(tree.share), np.array(tree.left, np.int32)
    inner = feature >= 0
    return pa.table({
        "treeID": np.full(len(feature), number, np.int32), "id": np.arange(len(feature), dtype=np.int32),
        "prediction": (share > 0.5).astype(float), "impurity": 2 * share * (1 - share), "share": share,
        "gain": np.where(inner, tree.gain, -1.0), "leftChild": np.where(inner, left, -1).astype(np.int32),
        "rightChild": np.where(inner, left + 1, -1).astype(np.int32), "featureIndex": feature,
        "threshold": np.array([bounds[f][p] if f >= 0 else 0.0 for f, p in zip(tree.feature, tree.part)])})
