"""What forests without a depth limit share: nodes that were split over the whole table, and tasks that grow the rest.

The model of such a forest is as large as its data, so it is never gathered. Rows to be scored go down the trees along with
the training rows. Once a node is small enough, all its rows meet in one task, which grows the rest of that node's tree and
scores what has arrived. Rows travel packed, many to a record, since each one goes to every tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaykit.functions.columns import col
from assaykit.session import scratch_path

#: Numbers of one batch's rows in all trees that a task looks at together.
_PLACES_AT_ONCE = 1 << 21


@dataclass
class UpperNodes:
    """The nodes that were split over the whole table, those of all trees in one list; the first ones are the roots."""

    feature: list[int] = field(default_factory=list)
    cut: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    #: The share of class 1 in a leaf that no task needs to see; else NaN.
    share: list[float] = field(default_factory=list)

    def add(self) -> int:
        for values, value in ((self.feature, -1), (self.cut, 0.0), (self.left, -1), (self.share, np.nan)):
            values.append(value)
        return len(self.feature) - 1

    def places(self, x: np.ndarray, n_trees: int) -> np.ndarray:
        """The node of each row in each tree."""
        feature, cut, left = np.array(self.feature), np.array(self.cut), np.array(self.left)
        node = np.tile(np.arange(n_trees), (len(x), 1))
        while (inner := feature[node] >= 0).any():
            row, tree = np.nonzero(inner)
            at = node[row, tree]
            node[row, tree] = left[at] + (x[row, feature[at]] > cut[at])
        return node


def written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in names])


def in_larger_batches(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The same rows with at least ``rows`` in each batch but the last."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.concat_batches(waiting)
            waiting, n = [], 0
    if n:
        yield pa.concat_batches(waiting)


def _packed(node: np.ndarray, part: np.ndarray, values: np.ndarray, column: str) -> Iterator[pa.RecordBatch]:
    """One record for each node and part, with the rows of ``values`` that belong to it."""
    if not len(node):
        return
    order = np.lexsort((part, node))
    node, part, values = node[order], part[order], np.ascontiguousarray(values[order])
    starts = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (part[1:] != part[:-1]))))
    ends = np.append(starts[1:], len(node))
    rows = pa.array([values[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
    nothing = pa.nulls(len(starts), pa.binary())
    columns = [pa.array(node[starts]), pa.array(part[starts]), *((rows, nothing) if column == "train" else (nothing, rows))]
    yield pa.RecordBatch.from_arrays(columns, names=["node", "part", "train", "asked"])


def scores_below(
    train: DataFrame,
    queries: DataFrame,
    features: Sequence[str],
    key: str,
    upper: UpperNodes,
    n_trees: int,
    weights: Callable[[pa.RecordBatch], np.ndarray | None],
    grow: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.random.Generator], np.ndarray],
    seed: int,
) -> DataFrame:
    """``key`` and ``probability``, the mean over the trees' leaves, for each row of ``queries``.

    ``train`` has the columns ``y`` and ``x0``, ``x1``, …. ``weights`` tells for a batch of it how often each tree has each
    row, None for once. ``grow`` gets a node's features, classes, weights and queries, and returns the queries' shares.
    """
    names = [f"x{k}" for k in range(len(features))]
    width = len(names)
    numbers = [col(f).cast("double").alias(name) for f, name in zip(features, names)]
    asked = written(queries.select(F.monotonically_increasing_id().alias("asked_id"), F.col(key), *numbers), "asked-rows")
    # A task takes about as many queries as training rows, however many there are.
    trained = train.count()
    if not trained:
        return asked.select(key, F.lit(None).cast("double").alias("probability"))
    parts = max(1, -(-asked.count() // trained))
    schema = "node long, part long, train binary, asked binary"

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, _PLACES_AT_ONCE // n_trees)
        for batch in in_larger_batches(batches, rows):
            for start in range(0, batch.num_rows, rows):
                yield batch.slice(start, rows)

    def place_training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = np.array(upper.share)
        for batch in slices(batches):
            x, times = matrix(batch, names), weights(batch)
            places, labelled = upper.places(x, n_trees), np.column_stack([x, batch["y"].to_numpy(), np.ones(len(x))])
            for tree in range(n_trees):
                used = np.isnan(share[places[:, tree]])
                if times is not None:
                    used &= times[:, tree] > 0
                    labelled[:, -1] = times[:, tree]
                for part in range(parts):
                    # Training rows go to every part, queries to their own.
                    yield from _packed(places[used, tree], np.full(used.sum(), part), labelled[used], "train")

    def place_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, task = np.array(upper.share), TaskContext.get().partitionId()
        for batch in slices(batches):
            x, ids = matrix(batch, names), batch["asked_id"].to_numpy()
            places, numbered = upper.places(x, n_trees), np.column_stack([x, ids.view(np.float64)])
            for tree in range(n_trees):
                # Queries in a finished leaf need no training rows, so they stay apart by task.
                part = np.where(np.isnan(share[places[:, tree]]), ids % parts, -1 - task)
                yield from _packed(places[:, tree], part, numbered, "asked")

    def finish(table: pa.Table) -> pa.Table:
        node = table["node"][0].as_py()
        rows, wanted = (np.frombuffer(b"".join(table[c].drop_null().to_pylist())).reshape(-1, width + n) for c, n in (("train", 2), ("asked", 1)))
        if len(rows) and len(wanted):
            share = grow(rows[:, :width], rows[:, width].astype(np.int64), rows[:, -1].astype(np.int64), wanted[:, :width], np.random.default_rng((seed, node, 1)))
        else:
            share = np.full(len(wanted), upper.share[node])
        ids = np.ascontiguousarray(wanted[:, -1]).view(np.int64)
        return pa.table([pa.array(ids), pa.array(share, pa.float64(), from_pandas=True)], names=["asked_id", "share"])

    placed = train.mapInArrow(place_training, schema).union(asked.na.drop(subset=names).mapInArrow(place_queries, schema))
    shares = placed.groupBy("node", "part").applyInArrow(finish, "asked_id long, share double")
    means = shares.groupBy("asked_id").agg(F.avg("share").alias("probability"))
    return asked.select("asked_id", key).join(means, "asked_id", "left").select(key, "probability")
