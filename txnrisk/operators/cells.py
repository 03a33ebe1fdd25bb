"""Training rows in cells: all rows with the same bins, label and weight.

A tree can't tell the rows of a cell apart, so it is enough to count them. Inputs in
32 bins have far fewer cells than a large table has rows, and the more rows a table
has, the more of them share a cell. What is counted stays the same to the last row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

Block = dict[str, np.ndarray]
MOST_CODES = 1 << 62


def cell_order(columns: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows of small whole numbers together, and where each cell starts."""
    code, reach = np.zeros(1, np.int64), 1
    for column in columns:
        size = int(column.max()) + 1
        if reach * size > MOST_CODES:
            known, code = np.unique(code, return_inverse=True)
            reach = len(known)
        code, reach = code * size + column, reach * size
    order = np.argsort(code, kind="stable")
    return order, np.flatnonzero(np.diff(code[order], prepend=-1))


def merged(blocks: Sequence[Block]) -> Block:
    """One block of cells from blocks of rows or of cells.

    ``rows`` is the size of each cell; the ``key`` of each row stays, in the order of the cells."""
    blocks = [block if "rows" in block else block | {"rows": np.ones(len(block["label"]), np.int64)}
              for block in blocks]
    joined = {name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]}
    weight = np.unique(joined["weight"], return_inverse=True)[1]
    order, first = cell_order([*joined["bins"].T, joined["label"].astype(np.int64), weight])
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
    cells = {name: joined[name][order[first]] for name in ("bins", "label", "weight", "score")}
    by_cell = np.argsort(np.repeat(place, joined["rows"]), kind="stable")
    return cells | {"rows": np.add.reduceat(joined["rows"][order], first), "key": joined["key"][by_cell]}
