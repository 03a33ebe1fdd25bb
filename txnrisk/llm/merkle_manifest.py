"""A Merkle manifest of a document table: one root for all, a proof for each.

Documents are the leaves of one binary tree per language, and the languages'
roots are the leaves of a tree of their own. A tree is cut into blocks of 4,096
aligned leaves. The task that owns a block hashes its nodes and stores them in
van Emde Boas order: a subtree is split at half its height, and the upper half
comes before the lower ones, each laid out in the same way. A node's place
follows from its depth and index by arithmetic alone, and a leaf's siblings lie
close together whatever the size of a page or cache line. The roots of the
blocks are the leaves of the next layer of blocks, until one block is left.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.plans.staging import stage
from txnrisk.session import run_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 12
DIGEST_BYTES = 32

PROOFS = ("doc_id long, leaf string, subroot string, root string, proof_sha256 string,"
          " folded_root string, verified boolean")


def verify_documents(spark: SparkSession, docs: DataFrame, received: dict[str, Column] | None = None,
                     block_levels: int = BLOCK_LEVELS, folder: str | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check the documents as received against it.

    ``docs`` needs the columns of ``FIELDS``; others are ignored. ``received``
    gives the columns that may have changed on the way, as expressions over
    ``docs``; without it, the documents are checked as they are. The manifest's
    nodes go to ``folder``, by default a new one.

    Returns one row per input row: ``doc_id``, ``leaf`` (digest of the original
    document), ``subroot`` (of its language), ``root``, ``proof_sha256`` (digest
    of its siblings from the leaf to the root), ``folded_root`` (the root that
    the received document leads to) and ``verified`` (whether they are equal).

    Every field may be null; a null differs from an empty text. Within a
    language, leaves are in the order of ``doc_id``, nulls first; rows that
    repeat an id follow one another by digest. The null language comes first.
    """
    folder = folder or run_folder(spark, "merkle_manifest")
    changed = {name: F.col(name) for name in FIELDS} | (received or {})
    # A prefix keeps the null language apart from the empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = stage(spark, docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"),
        _leaf([F.col(name) for name in FIELDS]).alias("digest"),
        _leaf([changed[name] for name in FIELDS]).alias("received"),
        F.monotonically_increasing_id().alias("row")), "merkle_manifest", "leaves")
    leaves = _numbered(spark, leaves, ["doc_id", "digest", "row"])
    layers = build_layers(spark, leaves, f"{folder}/documents", block_levels)
    languages = _numbered(spark, _roots(layers, block_levels).select(
        F.lit("").alias("tree"), F.col("tree").alias("language"), "digest"), ["language"])
    top = build_layers(spark, languages, f"{folder}/languages", block_levels)

    blocks = _with_siblings(layers, block_levels)
    roots = _with_siblings(top, block_levels)
    languages = _prove(languages, roots, block_levels, _paths, "language string, subroot string,"
                                                               " further array<string>, root string")
    # One small row per block; its language's siblings complete the way to the root.
    ways = (blocks.drop("root").join(languages, F.col("tree") == F.col("language"))
            .withColumn("siblings", F.concat("siblings", "further")).drop("language", "further"))
    return _prove(leaves, ways, block_levels, _proofs, PROOFS)


def _leaf(fields: list[Column]) -> Column:
    """The digest of a document's fields, each as its length in bytes and its value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts)), 256)


def _numbered(spark: SparkSession, leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``place`` in its tree, from 0, and the tree's ``size``.

    Leaves are dealt out by ranges, so a tree of any size is numbered by many
    tasks: each numbers its own leaves, after those of the ranges before it.
    """
    dealt = stage(spark, leaves.repartitionByRange("tree", *order)
                  .withColumn("part", F.spark_partition_id()), "merkle_manifest", "dealt")
    held = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
    ranges = Window.partitionBy("tree").orderBy("part")
    first = held.select("tree", "part", (F.sum("n").over(ranges) - F.col("n")).alias("first"),
                        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return stage(spark, dealt.withColumn("place", place).join(first, ["tree", "part"])
                 .withColumn("place", F.col("first") + F.col("place") - 1).drop("part", "first"),
                 "merkle_manifest", "numbered")


def build_layers(spark: SparkSession, leaves: DataFrame, folder: str,
                 block_levels: int = BLOCK_LEVELS) -> list[DataFrame]:
    """Hash all nodes above ``leaves`` (tree, size, place, digest), block by block.

    Each layer of blocks is written below ``folder``: ``tree``, ``size`` (leaves
    of the layer in this tree), ``block``, ``nodes`` and ``digest`` (the block's
    root). Trees that still have several blocks go on to the next layer.
    """
    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        levels = min(block_levels, (size - 1).bit_length())
        nodes, root = block_nodes(list(block["digest"]), levels)
        return pd.DataFrame({"tree": [block["tree"].iloc[0]], "size": [size], "nodes": [nodes],
                             "block": [int(block["place"].iloc[0]) >> block_levels], "digest": [root]})

    layers = []
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while not layers or widest > 1:
        path = f"{folder}/layer={len(layers)}"
        (leaves.select("tree", "size", "place", "digest")
         .groupBy("tree", F.shiftright("place", block_levels))
         .applyInPandas(build, "tree string, size long, block long, nodes binary, digest string")
         .write.parquet(path))
        layers.append(spark.read.parquet(path))
        leaves = layers[-1].where(F.col("size") > 1 << block_levels).select(
            "tree", F.ceil(F.col("size") / (1 << block_levels)).alias("size"),
            F.col("block").alias("place"), "digest")
        widest = -(-widest >> block_levels)
    return layers


def _roots(layers: list[DataFrame], block_levels: int) -> DataFrame:
    """The root of every tree: that of the block which is alone in its layer."""
    alone = [layer.where(F.col("size") <= 1 << block_levels).select("tree", "digest") for layer in layers]
    return functools.reduce(DataFrame.union, alone)


def _with_siblings(layers: list[DataFrame], block_levels: int) -> DataFrame:
    """The lowest blocks with the siblings on the way from their root to the tree's ``root``."""
    known = None
    for layer in reversed(layers):
        nothing = F.array().cast("array<string>")
        alone = (layer.where(F.col("size") <= 1 << block_levels)
                 .withColumns({"siblings": nothing, "root": F.col("digest")}))
        if known is not None:
            shared = layer.where(F.col("size") > 1 << block_levels)
            known = known.groupBy("tree", "block").applyInPandas(
                lambda way: _members(way, block_levels),
                "tree string, block long, siblings array<string>, root string")
            alone = alone.unionByName(shared.join(known, ["tree", "block"]))
        known = alone
    return known.drop("digest")


def _members(way: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    """The way to the root from each leaf of one block."""
    way = way.iloc[0]
    first = way["block"] << block_levels
    paths = list(siblings(way, block_levels))
    return pd.DataFrame({"tree": way["tree"], "block": range(first, first + len(paths)),
                         "siblings": paths, "root": way["root"]})


def _prove(leaves: DataFrame, ways: DataFrame, block_levels: int,
           proofs: Callable[[pd.DataFrame, Iterable[list[str]], pd.Series], pd.DataFrame],
           schema: str) -> DataFrame:
    """Apply ``proofs`` to the leaves of each block and their ways to the root."""
    def prove(block: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        way = way.iloc[0]
        return proofs(block.sort_values("place"), siblings(way, block_levels), way)

    block = F.shiftright("place", block_levels).alias("block")
    return (leaves.groupBy("tree", block).cogroup(ways.groupBy("tree", "block"))
            .applyInPandas(prove, schema))


def _paths(block: pd.DataFrame, paths: Iterable[list[str]], way: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"language": block["language"], "subroot": block["digest"],
                         "further": list(paths), "root": way["root"]})


def _proofs(block: pd.DataFrame, paths: Iterable[list[str]], way: pd.Series) -> pd.DataFrame:
    told, folded = [], []
    for path, received in zip(paths, block["received"]):
        told.append(_digest("".join(path).translate(_SIDES)))
        folded.append(fold(received, path))
    return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": way["subroot"],
                         "root": way["root"], "proof_sha256": told, "folded_root": folded,
                         "verified": [root == way["root"] for root in folded]})


_SIDES = str.maketrans("", "", "<>")


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf leads to. Siblings to the left are marked ``<``, others ``>``."""
    for sibling in path:
        leaf = _digest(sibling[1:] + leaf if sibling[0] == "<" else leaf + sibling[1:])
    return leaf


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def block_nodes(digests: list[str], levels: int) -> tuple[bytes, str]:
    """Hash the nodes above a block's leaves; return them in their order, and the root."""
    nodes = np.zeros((2 << levels) - 1, f"V{DIGEST_BYTES}")
    for depth in range(levels, -1, -1):
        at = address(levels, depth, np.arange(len(digests)))
        nodes[at] = np.frombuffer(bytes.fromhex("".join(digests)), nodes.dtype)
        if depth:
            digests = [_digest("".join(digests[k:k + 2])) for k in range(0, len(digests), 2)]
    return nodes.tobytes(), digests[0]


def siblings(way: pd.Series, block_levels: int) -> Iterator[list[str]]:
    """The siblings on the way to the root, for each leaf of a block in order.

    ``way`` has the block's ``nodes``, its number, the tree's ``size`` and the
    ``siblings`` above the block. A node without a sibling gets a mark alone.
    """
    held = min(1 << block_levels, way["size"] - (way["block"] << block_levels))
    levels = min(block_levels, (int(way["size"]) - 1).bit_length())
    nodes = np.frombuffer(way["nodes"], f"V{DIGEST_BYTES}")
    marked = []
    for height in range(levels):
        present = -(-held >> height)
        index = np.arange(present) ^ 1
        there = nodes[address(levels, levels - height, np.minimum(index, present - 1))]
        marked.append([("<" if k % 2 else ">") + (digest.tobytes().hex() if other < present else "")
                       for k, (other, digest) in enumerate(zip(index, there))])
    above = list(way["siblings"])
    for leaf in range(held):
        yield [level[leaf >> height] for height, level in enumerate(marked)] + above


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """The places of nodes in a tree with ``levels`` below its root, laid out by halves.

    The upper half of the levels comes first, then the subtrees below it from
    left to right; all are laid out in the same way.
    """
    rows, before = levels + 1, 0
    while rows > 1:
        below = rows // 2
        above = rows - below
        if depth < above:
            rows = above
            continue
        depth, rows = depth - above, below
        before = before + (1 << above) - 1 + (index >> depth) * ((1 << below) - 1)
        index = index & ((1 << depth) - 1)
    return before + index
