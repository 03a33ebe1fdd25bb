"""Rows with the same bins and label count together: as many trees and sums as row by row,
from far fewer entries."""

from __future__ import annotations

import numpy as np
import pytest

from txnrisk.operators import boosting, forest
from txnrisk.operators.cells import cell_order, merged


@pytest.fixture
def block():
    """Made-up rows of few cells."""
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 3, (30_000, 4)).astype(np.uint8)
    label = (bins[:, 0] + rng.integers(0, 2, len(bins)) > 2).astype(float)
    return {"key": rng.permutation(len(bins)), "label": label, "weight": 1 + 3 * label,
            "score": np.zeros(len(bins)), "bins": bins}


def parts(block):
    return [{name: values[part] for name, values in block.items()} for part in (slice(9000), slice(9000, None))]


@pytest.mark.parametrize("preset", [boosting.boosted_balanced(3), boosting.boosted_subsampled(3)],
                         ids=["all rows", "drawn rows"])
def test_boosted_trees_of_cells_equal_those_of_rows(block, preset):
    cells = merged([merged([part]) for part in parts(block)])
    assert len(cells["label"]) <= 2 * 3 ** 4 and cells["rows"].sum() == len(block["label"])
    by_row = boosting._fit_block(block, preset, 2.0 ** 28, 4)
    assert boosting._fit_block(cells, preset, 2.0 ** 28, 4) == by_row


def test_forest_counts_of_cells_equal_those_of_rows(block):
    dealt = [cells for part in parts(block) for _, cells in forest._dealt(forest._cells(part, 6), 3)]
    (cells,) = forest._slices(dealt)
    assert len(cells["label"]) <= 2 * 3 ** 4 and cells["times"].shape[0] == 6
    rows = {"label": block["label"].astype(np.uint8), "bins": np.ascontiguousarray(block["bins"].T)}
    for number in range(6):
        growth = forest.Growth(number, 1, np.array([0, -1, -1]), np.array([1, 0, 0]), np.array([1, 0, 0]),
                               np.array([1, 2]), np.array([[2, 0], [1, 3]]))
        drawn = forest._TIMES[forest.mixed_keys(block["key"], number // 4).view(np.uint16)].reshape(-1, 4)
        want = forest.label_counts(rows, growth, drawn[:, number % 4])
        assert (forest.label_counts(cells, growth, cells["times"][number]) == want).all() and want.sum() > 0


def test_cells_of_many_columns_stay_apart():
    columns = np.random.default_rng(6).integers(0, 2, (500, 3)).repeat(8, axis=1) * 200
    order, first = cell_order(columns.T)
    assert len(first) == 8 and len(order) == 500
    for rows in np.split(order, first[1:]):
        assert (columns[rows] == columns[rows[0]]).all()
