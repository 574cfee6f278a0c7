"""Random-forest classifiers without a depth limit (Breiman, 2001).

Each tree sees a bootstrap of the training rows. A node tries a few of the features that vary in it and takes the cut with
the lowest Gini impurity; it is a leaf once its rows have one class or equal features.

1. Nodes with more than ``task_rows`` different rows are split together, one pass over the table a level. A pass counts rows
   by steps of each feature, whose ends come from a bounded sample, and cuts lie between steps.
2. The rows of each smaller node are sent to one task, which tries all cuts between its values.

Equal rows are one row with a count. All draws depend on the seed, the node and the row's values, never on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaykit.functions.columns import col
from assaykit.operators.tree_tasks import UpperNodes, matrix, scores_below, written

SEED = 42
#: Steps of each feature in the upper nodes, the rows that they are learnt from, and the nodes that a pass splits.
_STEPS = 64
_SAMPLE_ROWS = 50_000
_NODES_AT_ONCE = 4_000


def _impurity(n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Rows times their Gini impurity."""
    return 2 * ones * (n - ones) / np.maximum(n, 1)


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Random-looking 64-bit numbers, one for each of ``numbers``."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def grow_and_score(x: np.ndarray, y: np.ndarray, weight: np.ndarray, queries: np.ndarray, tried: int, seed: int) -> np.ndarray:
    """Grow one tree on rows ``x`` of classes ``y`` (0 or 1), and return the share of class 1 in the leaf of each query.

    A node's draws depend on its place in the tree, so branches without queries can stay ungrown.
    """
    # Ranks in place of values let one number hold a row's node and its place in there.
    found = [np.unique(column, return_inverse=True) for column in x.T]
    rank, sizes = np.column_stack([at for _, at in found]), np.array([len(values) for values, _ in found])
    values, starts_of, most = np.concatenate([values for values, _ in found]), np.cumsum(sizes) - sizes, sizes.max()
    score, waiting, path = np.zeros(len(queries)), np.arange(len(queries)), np.array([seed], np.uint64)
    node, query_node = np.zeros(len(x), np.int64), np.zeros(len(queries), np.int64)
    while True:
        order = np.argsort(node, kind="stable")
        rank, y, weight, node = rank[order], y[order], weight[order], node[order]
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        n, ones = np.add.reduceat(weight, starts), np.add.reduceat(weight * y, starts)
        varies = np.maximum.reduceat(rank, starts) > np.minimum.reduceat(rank, starts)
        split = (ones > 0) & (ones < n) & varies.any(1)
        done = ~split[query_node]
        score[waiting[done]] = (ones / n)[query_node[done]]
        waiting, query_node = waiting[~done], query_node[~done]
        if not len(waiting):
            return score
        split &= np.bincount(query_node, minlength=len(split)) > 0
        rows, renumbered = split[node], np.cumsum(split) - 1
        rank, y, weight, node, query_node = rank[rows], y[rows], weight[rows], renumbered[node[rows]], renumbered[query_node]
        n, ones, varies, path = n[split], ones[split], varies[split], path[split]
        starts, before, ones_before = np.flatnonzero(np.diff(node, prepend=-1)), np.cumsum(n) - n, np.cumsum(ones) - ones
        drawn = _mixed(path[:, None] + np.arange(1, varies.shape[1] + 1, dtype=np.uint64)) >> np.uint64(1)
        chosen = np.argsort(np.where(varies, drawn, np.uint64(2**64 - 1)), axis=1)[:, :tried]
        least, feature, below, cut = np.full(len(n), np.inf), np.zeros(len(n), np.int64), np.zeros(len(n), np.int64), np.zeros(len(n))
        for k in range(chosen.shape[1]):
            own = rank[np.arange(len(rank)), chosen[node, k]]
            order = np.argsort(node * most + own)
            place = own[order]
            n_left, ones_left = np.cumsum(weight[order]) - before[node], np.cumsum((weight * y)[order]) - ones_before[node]
            cost = _impurity(n_left, ones_left) + _impurity(n[node] - n_left, ones[node] - ones_left)
            between = np.append((node[1:] == node[:-1]) & (place[1:] > place[:-1]), False)
            cost = np.where(between, cost, np.inf)
            best = np.minimum.reduceat(cost, starts)
            at = np.flatnonzero(between & (cost == best[node]))[::-1]
            first = np.zeros(len(n), np.int64)
            first[node[at]] = at
            better = np.flatnonzero(best < least)
            first, own_values = first[better], starts_of[chosen[better, k]]
            low, high = values[own_values + place[first]], values[own_values + place[first + 1]]
            middle = low + (high - low) / 2
            least[better], feature[better], below[better] = best[better], chosen[better, k], place[first]
            cut[better] = np.where(middle < high, middle, low)
        node = 2 * node + (rank[np.arange(len(rank)), feature[node]] > below[node])
        query_node = 2 * query_node + (queries[waiting, feature[query_node]] > cut[query_node])
        path = _mixed(np.repeat(path, 2) * np.uint64(2) + np.tile(np.arange(2, dtype=np.uint64), len(path)))


def _bootstrap(train: DataFrame, names: Sequence[str], n_trees: int, seed: int) -> DataFrame:
    """The different rows of ``train``, with the number of times that each tree has them (``times``, 32-bit integers)."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["number"].to_numpy().view(np.uint64).tolist(), batch["copies"].to_pylist())
            times = [np.random.default_rng((seed, number)).poisson(copies, n_trees).astype("<u4").tobytes() for number, copies in rows]
            yield batch.select(["y", *names]).append_column("times", pa.array(times, pa.binary()))

    rows = train.groupBy("y", *names).agg(F.count("*").alias("copies")).withColumn("number", F.xxhash64("y", *names))
    return written(rows.mapInArrow(draw, "y long, " + ", ".join(f"{c} double" for c in names) + ", times binary"), "bootstrap")


def _times(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["times"].to_pylist()), "<u4").reshape(batch.num_rows, -1)


def _split_nodes(train: DataFrame, names: Sequence[str], upper: UpperNodes, nodes: list[int], ends: list[np.ndarray], n_trees: int, tried: int, seed: int) -> list:
    """For each of ``nodes`` its best feature and cut, with rows, bootstrapped rows and those of class 1 on both sides.

    The feature is -1 where all rows lie in one step of each feature.
    """
    d, shape = len(names), (len(names), _STEPS, 3)
    local = np.full(len(upper.feature), -1)
    local[nodes] = np.arange(len(nodes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((3, len(nodes) * d * _STEPS))
        for whole in batches:
            for start in range(0, whole.num_rows, 5_000):
                batch = whole.slice(start, 5_000)
                x, times = matrix(batch, names), _times(batch)
                places = local[upper.places(x, n_trees)]
                row, tree = np.nonzero((places >= 0) & (times > 0))
                weight = times[row, tree].astype(float)
                ones = weight * batch["y"].to_numpy()[row]
                for k in range(d):
                    at = (places[row, tree] * d + k) * _STEPS + np.searchsorted(ends[k], x[:, k])[row]
                    for total, values in zip(counts, (None, weight, ones)):
                        total += np.bincount(at, values, len(total))
        counts = counts.reshape(3, len(nodes), -1)
        found = np.flatnonzero(counts[0].any(1))
        if len(found):
            packed = [np.ascontiguousarray(counts[:, i].T).tobytes() for i in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(nodes)[found]), pa.array(packed, pa.binary())], names=["node", "counts"])

    def choose(table: pa.Table) -> pa.Table:
        node = table["node"][0].as_py()
        counts = sum(np.frombuffer(c.as_py()).reshape(shape) for c in table["counts"])
        random = np.random.default_rng((seed, node))
        features = random.permutation(np.flatnonzero((counts[:, :, 0] > 0).sum(1) > 1))[:tried]
        best = (np.inf, -1, 0.0, np.zeros(3), counts[0].sum(0))
        for k in features:
            left = np.cumsum(counts[k], 0)
            right = left[-1] - left
            cost = np.where((left[:, 0] > 0) & (right[:, 0] > 0), _impurity(*left.T[1:]) + _impurity(*right.T[1:]), np.inf)
            at = int(cost.argmin())
            if cost[at] < best[0]:
                best = (cost[at], int(k), float(ends[k][at]), left[at], right[at])
        _, feature, cut, left, right = best
        row = {"node": node, "feature": feature, "cut": cut, "lower": left.tolist(), "upper": right.tolist()}
        return pa.Table.from_pylist([row], schema=pa.schema([("node", pa.int64()), ("feature", pa.int64()), ("cut", pa.float64()), ("lower", pa.list_(pa.float64())), ("upper", pa.list_(pa.float64()))]))

    counted = train.mapInArrow(count, "node long, counts binary").groupBy("node")
    return counted.applyInArrow(choose, "node long, feature long, cut double, lower array<double>, upper array<double>").orderBy("node").collect()


def _split_upper_nodes(train: DataFrame, names: Sequence[str], n_trees: int, tried: int, task_rows: int, seed: int) -> UpperNodes:
    upper = UpperNodes()
    waiting = [upper.add() for _ in range(n_trees)]
    rows = train.count()
    if rows <= task_rows:
        return upper
    sample = train.where(F.pmod(F.xxhash64(*names), F.lit(-(-rows // _SAMPLE_ROWS))) == 0).select(*names).toArrow()
    ends = [np.unique(np.quantile(sample[c].to_numpy(), np.arange(1, _STEPS) / _STEPS, method="lower")) if len(sample) else np.zeros(1) for c in names]
    while waiting:
        asked, waiting = waiting[:_NODES_AT_ONCE], waiting[_NODES_AT_ONCE:]
        for r in _split_nodes(train, names, upper, asked, ends, n_trees, tried, seed):
            if r["feature"] < 0:
                continue
            node, left, right = r["node"], upper.add(), upper.add()
            upper.feature[node], upper.cut[node], upper.left[node] = r["feature"], r["cut"], left
            for child, (different, n, ones) in ((left, r["lower"]), (right, r["upper"])):
                if not 0 < ones < n:
                    upper.share[child] = ones / n
                elif different > task_rows:
                    waiting.append(child)
    return upper


def random_forest_scores(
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
    names = [f"x{k}" for k in range(len(features))]
    # Adding 0.0 makes both zeros equal.
    numbers = [(col(f).cast("double") + F.lit(0.0)).alias(name) for f, name in zip(features, names)]
    tried = n_features or max(1, int(len(names) ** 0.5))
    known = _bootstrap(train.select(F.col(label).cast("long").alias("y"), *numbers).na.drop(), names, n_trees, seed)
    upper = _split_upper_nodes(known, names, n_trees, tried, task_rows, seed)

    def grow(x: np.ndarray, y: np.ndarray, weight: np.ndarray, asked: np.ndarray, random: np.random.Generator) -> np.ndarray:
        return grow_and_score(x, y, weight, asked, tried, int(random.integers(1 << 63)))

    return scores_below(known, queries, features, key, upper, n_trees, _times, grow, seed)
