"""Extremely randomised trees without a depth limit (Geurts et al., 2006).

Each node draws a few features, cuts each at a uniform random place of its range and keeps the cut with the lowest Gini
impurity. A node is a leaf once its rows have one class or equal features.

Trees are grown in two phases, and rows to be scored go down along with the training rows, so no model, which without a
depth limit is as large as its data, is ever gathered:

1. Nodes with more than ``task_rows`` training rows are split together, one pass over the table a level. A pass counts
   both sides of all candidate cuts and takes the ranges of their features, from which the next level draws its cuts.
   Only these few upper nodes reach the driver.
2. The rows of each smaller node are sent to one task, which grows the rest of that node's tree.

All draws depend on the seed and the node alone, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaykit.functions.columns import col
from assaykit.operators.tree_tasks import UpperNodes, in_larger_batches, matrix, scores_below

SEED = 42


def _cuts(lo: np.ndarray, hi: np.ndarray, n_features: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """For each node ``n_features`` features, those that vary first, and a cut of each; NaN where a feature is constant."""
    order = np.where(hi > lo, random.random(lo.shape), 2.0)
    chosen = np.argsort(order, axis=1)[:, :n_features]
    low, high = np.take_along_axis(lo, chosen, 1), np.take_along_axis(hi, chosen, 1)
    cut = low + random.random(chosen.shape) * (high - low)
    # Rounding must not leave the upper side empty.
    cut = np.where(cut < high, cut, low)
    return chosen, np.where(high > low, cut, np.nan)


def _impurity(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Rows times their Gini impurity."""
    return 2 * ones * (n - ones) / np.maximum(n, 1)


def grow_and_score(x: np.ndarray, y: np.ndarray, queries: np.ndarray, n_features: int, random: np.random.Generator) -> np.ndarray:
    """Grow one tree on rows ``x`` with classes ``y`` (0 or 1) and return the share of class 1 in the leaf of each query."""
    score = np.zeros(len(queries))
    node, query_node, waiting = np.zeros(len(x), np.int64), np.zeros(len(queries), np.int64), np.arange(len(queries))
    while len(waiting):
        order = np.argsort(node, kind="stable")
        x, y, node = x[order], y[order], node[order]
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        n, ones = np.diff(starts, append=len(node)), np.add.reduceat(y, starts)
        lo, hi = np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
        split = (ones > 0) & (ones < n) & (hi > lo).any(1)
        done = ~split[query_node]
        score[waiting[done]] = (ones / n)[query_node[done]]
        waiting, query_node = waiting[~done], query_node[~done]
        rows = split[node]
        renumbered = np.cumsum(split) - 1
        x, y, node, query_node = x[rows], y[rows], renumbered[node[rows]], renumbered[query_node]
        if not len(waiting):
            break
        n, ones = n[split], ones[split]
        features, cuts = _cuts(lo[split], hi[split], n_features, random)
        cost = np.full(features.shape, np.inf)
        for k in range(features.shape[1]):
            left = x[np.arange(len(x)), features[node, k]] <= cuts[node, k]
            n_left, ones_left = np.bincount(node[left], minlength=len(n)), np.bincount(node[left], y[left], len(n))
            cost[:, k] = np.where(np.isnan(cuts[:, k]), np.inf, _impurity(n_left, ones_left) + _impurity(n - n_left, ones - ones_left))
        best = cost.argmin(1)[:, None]
        feature, cut = np.take_along_axis(features, best, 1)[:, 0], np.take_along_axis(cuts, best, 1)[:, 0]
        node = 2 * node + (x[np.arange(len(x)), feature[node]] > cut[node])
        query_node = 2 * query_node + (queries[waiting, feature[query_node]] > cut[query_node])
    return score


def _side_summaries(train: DataFrame, n: int, upper: UpperNodes, n_trees: int, candidates: dict[int, tuple[np.ndarray, np.ndarray]]) -> dict[tuple[int, int, bool], tuple]:
    """Rows, rows of class 1, and the features' ranges on both sides of every candidate cut of the open nodes."""
    names = [f"x{k}" for k in range(n)]
    ranges = [f"{end}{k}" for end in ("lo", "hi") for k in range(n)]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_larger_batches(batches):
            x, y = matrix(batch, names), batch["y"].to_numpy()
            places, rows = upper.places(x, n_trees).ravel(), []
            order = np.argsort(places, kind="stable")
            places = places[order]
            for node, (features, cuts) in candidates.items():
                tree_rows = order[np.searchsorted(places, node) : np.searchsorted(places, node, "right")] // n_trees
                for k, (feature, cut) in enumerate(zip(features, cuts)):
                    right = x[tree_rows, feature] > cut
                    for side in (False, True):
                        at = tree_rows[right == side]
                        if len(at) and not np.isnan(cut):
                            rows.append((node, k, side, len(at), int(y[at].sum()), *x[at].min(0), *x[at].max(0)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["node", "k", "side", "n", "ones", *ranges])

    schema = "node long, k long, side boolean, n long, ones long, " + ", ".join(f"{c} double" for c in ranges)
    merged = [F.sum("n").alias("n"), F.sum("ones").alias("ones"), *[(F.min if c[0] == "l" else F.max)(c).alias(c) for c in ranges]]
    found = train.mapInArrow(summarise, schema).groupBy("node", "k", "side").agg(*merged).collect()
    return {(r["node"], r["k"], r["side"]): (r["n"], r["ones"], np.array(r[5 : 5 + n]), np.array(r[5 + n :])) for r in found}


def _split_upper_nodes(train: DataFrame, n: int, n_trees: int, n_features: int, task_rows: int, seed: int) -> UpperNodes:
    names = [f"x{k}" for k in range(n)]
    whole = train.agg(F.count("*"), F.sum("y"), *map(F.min, names), *map(F.max, names)).first()
    upper, summaries = UpperNodes(), {}
    for _ in range(n_trees):
        summaries[upper.add()] = (whole[0], whole[1] or 0, np.array(whole[2 : 2 + n], float), np.array(whole[2 + n :], float))
    while True:
        candidates = {}
        for node, (rows, ones, lo, hi) in summaries.items():
            if not rows:
                upper.share[node] = np.nan
            elif not 0 < ones < rows or not (hi > lo).any():
                upper.share[node] = ones / rows
            elif rows > task_rows:
                features, cuts = _cuts(lo[None], hi[None], n_features, np.random.default_rng((seed, node)))
                candidates[node] = (features[0], cuts[0])
        if not candidates:
            return upper
        sides = _side_summaries(train, n, upper, n_trees, candidates)
        summaries = {}
        for node, (features, cuts) in candidates.items():
            cost = {k: sum(float(_impurity(*map(np.asarray, sides[node, k, side][:2]))) for side in (False, True)) for k in range(len(cuts)) if not np.isnan(cuts[k])}
            best = min(cost, key=lambda k: (cost[k], k))
            left, right = upper.add(), upper.add()
            upper.feature[node], upper.cut[node], upper.left[node] = int(features[best]), float(cuts[best]), left
            summaries[left], summaries[right] = sides[node, best, False], sides[node, best, True]


def extra_trees_scores(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    label: str,
    key: str = "row_id",
    n_trees: int = 100,
    n_features: int | None = None,
    task_rows: int = 200_000,
    seed: int = SEED,
) -> DataFrame:
    """``key`` and ``probability`` of class 1 for each row of ``queries``: the mean over the trees' leaves.

    Labels are 0 or 1. Rows with a null among features or label don't train; queries with one, and all of them if nothing
    trains, get a null probability. Repeated rows count, and are scored, as often as they occur.
    """
    n = len(features)
    numbers = [col(f).cast("double").alias(f"x{k}") for k, f in enumerate(features)]
    known = train.select(F.col(label).cast("long").alias("y"), *numbers).na.drop()
    tried = n_features or max(1, int(n**0.5))
    upper = _split_upper_nodes(known, n, n_trees, tried, task_rows, seed)

    def grow(x: np.ndarray, y: np.ndarray, weight: np.ndarray, asked: np.ndarray, random: np.random.Generator) -> np.ndarray:
        return grow_and_score(x, y, asked, tried, random)

    return scores_below(known, queries, features, key, upper, n_trees, lambda batch: None, grow, seed)
