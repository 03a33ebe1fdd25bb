"""Exact quantiles of many columns at once, by counting.

A pass over the table counts how many values of every column lie in each of
4,096 ranges, and notes the smallest and largest value of each range. The next
pass cuts only the ranges that hold a wanted rank into finer ones. A rank is
found when it is the first or last of its range, or when all values there are
equal. Doubles are taken in the order of their bits, so eight passes are enough
for any values, and three to five for most. Rows are neither copied nor joined
nor shuffled; tasks pass on their counts alone.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096
# Parts of each range, however many ranges of a column are cut in one pass.
LEAST_PARTS = 256
BATCH_ROWS = 131_072
# Smallest and largest key of a range, and how many values it holds.
Range = tuple[int, int, int]
# The ranges of each group and column, in order.
Ranges = dict[tuple[object, int], list[Range]]
ALL_KEYS = (-(1 << 63), (1 << 63) - 1, 0)


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    group: str | None = None) -> dict[object, dict[str, tuple[int, list[float]]]]:
    """Quantiles of each column's numbers, per value of ``group`` (few values) if given.

    The quantile at p is the value at position p (n - 1) of the n sorted values,
    counted from 0 and interpolated linearly. Nulls and NaN are left out.
    Returns ``{group: {column: (n, [quantile per p])}}``; without ``group`` the
    key is 0. A column without numbers is absent. The table is read once per
    pass, so callers give a written one.
    """
    ranges = _collected(range_counts(df, columns, group))
    sizes = {own: sum(n for *_, n in found) for own, found in ranges.items()}
    while wide := {own: cut for own, n in sizes.items() if (cut := _undecided(ranges[own], n, probs))}:
        for own, finer in _collected(range_counts(df, columns, group, wide)).items():
            ranges[own] = sorted(set(ranges[own]) - set(wide[own]) | set(finer))
    result: dict[object, dict[str, tuple[int, list[float]]]] = {}
    for (value, column), n in sizes.items():
        result.setdefault(value, {})[columns[column]] = n, _quantiles(
            ranges[value, column], [p * (n - 1) for p in probs])
    return result


def range_counts(df: DataFrame, columns: Sequence[str], group: str | None = None,
                 wide: Ranges | None = None) -> DataFrame:
    """Count each column's values in finer ranges of the ``wide`` ones, by default of all values.

    Returns ``value`` (of the group), ``column`` (its position), ``low``,
    ``high`` and ``n``, at most about 8,000 rows per group and column of 31 wide ranges.
    """
    value = F.col(group) if group else F.lit(0)
    # Columns whose quantiles are all found are not read again.
    used = sorted({column for _, column in wide}) if wide else range(len(columns))
    data = df.select(value.alias("value"), *(F.col(columns[k]).cast("double").alias(f"c{k}") for k in used))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {own: _parts(ranges) for own, ranges in wide.items()} if wide else {}
        every = _parts([ALL_KEYS])
        held: dict[tuple, np.ndarray] = {}
        kind = pa.null()
        for batch in _gathered(batches):
            kind = batch.column(0).type
            groups = batch.column(0).dictionary_encode(null_encoding="encode")
            codes = groups.indices.to_numpy()
            for code, value in enumerate(groups.dictionary.to_pylist()):
                for place, column in enumerate(used, 1):
                    own = parts.get((value, column)) if wide else every
                    if own is not None:
                        found = held.setdefault((value, column), _nothing(len(own[0])))
                        _add(found, _sorted_keys(batch.column(place), codes == code), *own)
        for (value, column), found in held.items():
            some = np.flatnonzero(found[2])
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(some), kind), pa.array([column] * len(some), pa.int32()),
                 pa.array(some), *(pa.array(part[some]) for part in found)],
                names=["value", "column", "part", "low", "high", "n"])

    kind = data.schema["value"].dataType.simpleString()
    counted = data.mapInArrow(count, f"value {kind}, column int, part long, low long, high long, n long")
    return counted.groupBy("value", "column", "part").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in larger batches, as each one is looked through for every part."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(len(part) for part in held) >= BATCH_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _parts(ranges: Sequence[Range]) -> tuple[np.ndarray, np.ndarray]:
    """First and last key of each part of the ranges, which share the parts of a pass."""
    number, firsts, lasts = max(LEAST_PARTS, RANGES // len(ranges)), [], []
    for low, high, _ in ranges:
        size = (high - low) // number + 1
        # Keys reach over all integers of 64 bits; unsigned sums come out right beyond them.
        first = (np.arange((high - low) // size + 1, dtype=np.uint64) * np.uint64(size)
                 + np.uint64(low % (1 << 64))).view(np.int64)
        firsts.append(first)
        lasts.append(np.append(first[1:] - 1, high))
    return np.concatenate(firsts), np.concatenate(lasts)


def _sorted_keys(values: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Integers in the order of the doubles; the two zeros are equal."""
    numbers = values.to_numpy(zero_copy_only=False)
    if not rows.all():
        numbers = numbers[rows]
    return np.sort(_keys(numbers[~np.isnan(numbers)] + 0.0))


def _keys(numbers: np.ndarray) -> np.ndarray:
    bits = numbers.view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(ALL_KEYS[1]))


def _number(key: int) -> float:
    """The double that has this key: the same exchange of bits turns it back."""
    return float(_keys(np.array([key]).view(float)).view(float)[0])


def _nothing(parts: int) -> np.ndarray:
    """Smallest key, largest key and number of values for each part."""
    return np.repeat(np.array([[ALL_KEYS[1]], [ALL_KEYS[0]], [0]]), parts, axis=1)


def _add(found: np.ndarray, keys: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
    """Count sorted keys in the parts from ``first`` to ``last``."""
    start, end = np.searchsorted(keys, first), np.searchsorted(keys, last, "right")
    at = np.flatnonzero(end > start)
    found[0, at] = np.minimum(found[0, at], keys[start[at]])
    found[1, at] = np.maximum(found[1, at], keys[end[at] - 1])
    found[2, at] += end[at] - start[at]


def _collected(counts: DataFrame) -> Ranges:
    ranges: Ranges = {}
    # Many columns and quantiles have many ranges; a column at a time, they are soon read.
    found = counts.select("value", "column", "low", "high", "n").toArrow()
    for value, column, *own in zip(*(part.to_pylist() for part in found.columns)):
        ranges.setdefault((value, column), []).append(tuple(own))
    return {own: sorted(found) for own, found in ranges.items()}


def _holding(ranges: list[Range], ranks: Iterable[int]) -> dict[int, tuple[Range, int]]:
    """The range that holds each rank, and the rank's place in it."""
    ends = list(accumulate(n for *_, n in ranges))
    at = {rank: bisect_right(ends, rank) for rank in ranks}
    return {rank: (ranges[k], rank - ends[k] + ranges[k][2]) for rank, k in at.items()}


def _undecided(ranges: list[Range], n: int, probs: Sequence[float]) -> list[Range]:
    """The ranges that must be cut to find the values on both sides of each quantile."""
    ranks = {r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
    return list({found for found, place in _holding(ranges, ranks).values()
                 if found[0] != found[1] and 0 < place < found[2] - 1})


def _quantiles(ranges: list[Range], positions: list[float]) -> list[float]:
    holding = _holding(ranges, {r for p in positions for r in (math.floor(p), math.ceil(p))})

    def value(rank: int) -> float:
        (low, high, _), place = holding[rank]
        return _number(high if place else low)

    def between(position: float) -> float:
        below = value(math.floor(position))
        share = position - math.floor(position)
        return below + share * (value(math.ceil(position)) - below) if share else below

    return [between(p) for p in positions]
