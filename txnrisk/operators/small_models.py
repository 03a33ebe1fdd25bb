"""The catalog's classifiers for a table that fits into one task.

MLlib runs several jobs per tree level or gradient step, which suits large
tables. For thousands of small ones that cost would be all there is, so they are
fitted here with numpy, one table per task, with the same settings. Trees
choose among 32 quantile bins of each input, as MLlib's do.

A fitted model is a dictionary of arrays, with the feature steps it needs, so it
can be stored in a table and score new payments anywhere.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd

from txnrisk.functions.columns import AMOUNT, MONEY_COLUMNS, TYPE

Model = dict[str, np.ndarray]
BINS = 32
SEED = 42


def fit_steps(rows: pd.DataFrame) -> Model:
    """Learn the feature steps: mean amount, medians, scales, type mode and categories."""
    types = rows[TYPE].dropna()
    counts = types.value_counts()
    steps = {"mean_amount": np.array(rows[AMOUNT].mean()),
             "categories": np.array(sorted(counts.index), dtype=str),
             "mode": np.array(min(counts[counts == counts.max()].index) if len(types) else "")}
    numbers = _numbers(steps, rows)
    medians = pd.DataFrame(numbers).median().fillna(0.0).to_numpy()
    filled = np.where(np.isnan(numbers), medians, numbers)
    return steps | {"medians": medians, "means": filled.mean(axis=0), "scales": filled.std(axis=0)}


def inputs(steps: Model, rows: pd.DataFrame) -> np.ndarray:
    """The model inputs: nine filled and standardised numbers, then one slot per type."""
    numbers = _numbers(steps, rows)
    centred = np.where(np.isnan(numbers), steps["medians"], numbers) - steps["means"]
    scales = steps["scales"]
    scaled = np.where(scales > 0, centred / np.where(scales > 0, scales, 1), 0.0)
    types = rows[TYPE].fillna(str(steps["mode"])).to_numpy(dtype=str)
    return np.hstack([scaled, (types[:, None] == steps["categories"][None, :]).astype(float)])


def _numbers(steps: Model, rows: pd.DataFrame) -> np.ndarray:
    money = rows[MONEY_COLUMNS].to_numpy(dtype=float)
    amount, old_sender, new_sender, old_dest, new_dest = money.T
    return np.column_stack([money, old_sender - new_sender, new_dest - old_dest,
                            new_sender == 0, amount > steps["mean_amount"]])


def fit_logistic(x: np.ndarray, y: np.ndarray) -> Model:
    """Balanced weights, an L2 penalty of 1 on the summed loss, Newton's method."""
    x, weight = np.column_stack([x, np.ones(len(x))]), balanced(y)
    penalty = np.append(np.ones(x.shape[1] - 1), 0.0)
    sign = np.where(y == 1, -1.0, 1.0)

    def loss(w: np.ndarray) -> float:
        return weight @ np.logaddexp(0, sign * (x @ w)) + penalty @ w ** 2 / 2

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = _sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + penalty * w
        bend = (x.T * (weight * p * (1 - p))) @ x + np.diag(penalty + 1e-12)
        step = np.linalg.solve(bend, slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-12:
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-9:
            break
    return {"coefficients": w}


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 160, depth: int = 12) -> Model:
    """Trees on bootstrap samples with balanced weights, at least two rows per
    leaf, and the root of the number of inputs tried at each split."""
    rng, bins = np.random.default_rng(SEED), Bins(x)
    weight = balanced(y)
    grown = []
    for _ in range(trees):
        drawn = rng.poisson(1.0, len(y))
        rows = np.flatnonzero(drawn)
        grown.append(_grow(bins, rows, y.astype(float), weight * drawn, drawn, depth, 2,
                           math.ceil(math.sqrt(x.shape[1])), rng)[0])
    return _ensemble(grown) | {"share": np.array(1 / trees)}


def fit_boosted(x: np.ndarray, y: np.ndarray, rounds: int = 100, step: float = 0.1,
                depth: int = 3) -> Model:
    """Unweighted boosting of the logistic loss; each leaf takes one Newton step."""
    rng, bins = np.random.default_rng(SEED), Bins(x)
    start = math.log(y.mean() / (1 - y.mean()))
    score, one = np.full(len(y), start), np.ones(len(y))
    grown = []
    for _ in range(rounds):
        p = _sigmoid(score)
        tree, leaf = _grow(bins, np.arange(len(y)), y - p, one, one, depth, 1, x.shape[1], rng)
        bend = np.bincount(leaf, p * (1 - p), len(tree["value"]))
        slope = np.bincount(leaf, y - p, len(tree["value"]))
        tree["value"] = step * slope / np.maximum(bend, 1e-9)
        score = score + tree["value"][leaf]
        grown.append(tree)
    return _ensemble(grown) | {"start": np.array(start)}


FITS = {"Logistic Regression": fit_logistic, "Random Forest": fit_forest,
        "Gradient Boosting": fit_boosted}


def probabilities(model: Model, x: np.ndarray) -> np.ndarray:
    """The fraud probability of each row of inputs."""
    if "coefficients" in model:
        return _sigmoid(np.column_stack([x, np.ones(len(x))]) @ model["coefficients"])
    total = np.zeros(len(x))
    every = np.arange(len(x))
    for root in model["roots"]:
        at = np.full(len(x), root)
        while (inner := model["feature"][at] >= 0).any():
            right = x[every, model["feature"][at]] > model["threshold"][at]
            at = np.where(inner, model["left"][at] + right, at)
        total += model["value"][at]
    return total * model["share"] if "share" in model else _sigmoid(model["start"] + total)


def balanced(y: np.ndarray) -> np.ndarray:
    """Weights that give both classes the same total."""
    return len(y) / (2.0 * np.bincount(y, minlength=2)[y])


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -score))


class Bins:
    """The inputs as numbers of quantile bins, and the upper bound of each bin."""

    def __init__(self, x: np.ndarray):
        self.bounds = np.full((x.shape[1], BINS - 1), np.inf)
        self.place = np.empty(x.shape, np.int64)
        for k, column in enumerate(x.T):
            values = np.unique(column)
            if len(values) > BINS:
                values = np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower"))
                bounds = values
            else:
                bounds = (values[1:] + values[:-1]) / 2
            self.bounds[k, :len(bounds)] = bounds
            self.place[:, k] = np.searchsorted(bounds, column)


def _grow(bins: Bins, rows: np.ndarray, target: np.ndarray, weight: np.ndarray, copies: np.ndarray,
          depth: int, least: int, tried: int, rng: np.random.Generator) -> tuple[Model, np.ndarray]:
    """Grow one tree level by level, by the largest drop of the weighted squared
    error; for a 0/1 target that is the drop of the Gini impurity. Returns the
    tree and the leaf of each of ``rows``."""
    width = bins.place.shape[1]
    feature, threshold, left, value = [], [], [], []
    at, leaf = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    active, first, size = np.arange(len(rows)), 0, 1
    for level in range(depth + 1):
        own, node = rows[active], at[active]
        cell = (node[:, None] * width + np.arange(width)) * BINS + bins.place[own]
        w, wy, n = (np.bincount(cell.ravel(), np.repeat(part[own], width), size * width * BINS)
                    .reshape(size, width, BINS).cumsum(axis=2)
                    for part in (weight, weight * target, copies))
        value.append(wy[:, 0, -1] / w[:, 0, -1])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = (wy ** 2 / w + (wy[..., -1:] - wy) ** 2 / (w[..., -1:] - w)
                    - wy[..., -1:] ** 2 / w[..., -1:])[..., :-1]
        allowed = (n[..., :-1] >= least) & (n[..., -1:] - n[..., :-1] >= least)
        if tried < width:
            allowed &= (rng.random((size, width)).argsort(axis=1) < tried)[..., None]
        gain = np.where(allowed & (gain > 1e-12), gain, 0).reshape(size, -1)
        best = gain.argmax(axis=1)
        split = (gain.max(axis=1) > 0) & (level < depth)
        chosen, part = best // (BINS - 1), best % (BINS - 1)
        # Children follow the nodes of this level, two by two.
        child = 2 * (np.cumsum(split) - 1)
        feature.append(np.where(split, chosen, -1))
        threshold.append(np.where(split, bins.bounds[chosen, part], 0.0))
        left.append(np.where(split, first + size + child, 0))
        leaf[active] = first + node
        further = split[node]
        active, node, own = active[further], node[further], own[further]
        at[active] = child[node] + (bins.place[own, chosen[node]] > part[node])
        first, size = first + size, 2 * int(split.sum())
        if not size:
            break
    return {"feature": np.concatenate(feature), "threshold": np.concatenate(threshold),
            "left": np.concatenate(left), "value": np.concatenate(value)}, leaf


def _ensemble(trees: list[Model]) -> Model:
    """All trees in one set of arrays; ``roots`` says where each begins."""
    roots = np.cumsum([0] + [len(t["value"]) for t in trees[:-1]])
    together = {name: np.concatenate([t[name] for t in trees]) for name in ("feature", "threshold", "value")}
    return together | {"left": np.concatenate([t["left"] + root for t, root in zip(trees, roots)]),
                       "roots": roots}


def packed(model: Model) -> bytes:
    """A model as the content of a compressed array file."""
    out = io.BytesIO()
    np.savez_compressed(out, **model)
    return out.getvalue()


def unpacked(content: bytes) -> Model:
    with np.load(io.BytesIO(content)) as arrays:
        return dict(arrays)
