"""Exact and approximate quantiles of many columns at once.

Quantiles interpolate linearly between order statistics at position ``p · (n − 1)`` of the sorted non-null
values (the pandas / numpy default), so ``1, 2, 3, 4`` has quartiles 1.75, 2.5 and 3.25.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one task, which does not survive
a column holding a third of a large table. Here each pass over the table cuts the interval that holds a wanted order
statistic into steps and counts the values in each step, for all columns at once. The step with the wanted rank is the
next interval. An interval of one value is the answer; one of few values is counted value by value. So a pass shuffles a
few hundred counts per column and task, whatever the table's size, and the driver only ever sees per-column summaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaykit.functions.columns import col, stack_columns

#: Steps into which a pass cuts an interval, and the numbers that a task looks at together.
_STEPS = 256
_NUMBERS_AT_ONCE = 1 << 22
#: The first pass has a step for each quarter of a factor of two, of either sign.
_FIRST_STEP = 1 << 50
_LEAST, _MOST = -(2**63), 2**63 - 1


def long_values(df: DataFrame, names: Sequence[str], key: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``names`` into ``(key, value)`` rows as doubles, dropping nulls."""
    stacked = stack_columns(df, names, key, value)
    return stacked.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def _positions(n: int, p: float) -> tuple[int, int, float]:
    pos = p * (n - 1)
    lower = math.floor(pos)
    return lower, math.ceil(pos), pos - lower


def _ranked(n: int, p: float) -> tuple[int, int, float]:
    """The first order statistic that at least a share ``p`` of the values doesn't exceed."""
    rank = max(math.ceil(p * n), 1) - 1
    return rank, rank, 0.0


def _codes(x: np.ndarray) -> np.ndarray:
    """Integers in the order of the doubles ``x``; both zeros have the same."""
    bits = (x + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & _MOST)


def _number(code: int) -> float:
    bits = np.array([code], np.int64)
    return float((bits ^ ((bits >> 63) & _MOST)).view(np.float64)[0])


@dataclass
class _Interval:
    """The values of a column in a group whose codes lie in ``lo … hi``, and the wanted ranks among all its values."""

    group: int
    column: int
    lo: int
    hi: int
    below: int
    step: int
    ranks: list[int]


def _tables(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows * width >= _NUMBERS_AT_ONCE:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)


def _count_steps(n_columns: int, intervals: dict[tuple[int, int], list[tuple[int, int, int, int]]] | None):
    """Count the values in each step of the ``(id, lo, hi, step)`` intervals of each (group, column).

    Without intervals, all values of each group and column are counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tables(batches, n_columns):
            groups = table["g"].to_numpy()
            order = np.argsort(groups, kind="stable") if groups[0] != groups[-1] or (np.diff(groups) != 0).any() else None
            groups = groups if order is None else groups[order]
            starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
            ends = np.append(starts[1:], len(groups))
            found = []
            for column in range(n_columns):
                x = table[f"c{column}"].to_numpy().astype(np.float64, copy=False)
                x = x if order is None else x[order]
                for group, start, end in zip(groups[starts].tolist(), starts, ends):
                    wanted = [(-1, _LEAST, _MOST, _FIRST_STEP)] if intervals is None else intervals.get((group, column))
                    if not wanted:
                        continue
                    part = x[start:end]
                    codes = _codes(part[~np.isnan(part)])
                    if intervals is not None:
                        codes = codes[(codes >= wanted[0][1]) & (codes <= wanted[-1][2])]
                    codes.sort()
                    for place, lo, hi, step in wanted:
                        inside = codes[np.searchsorted(codes, lo) : np.searchsorted(codes, hi, "right")]
                        if not len(inside):
                            continue
                        steps = (inside.view(np.uint64) - np.uint64(lo % 2**64)) // np.uint64(step)
                        first = np.flatnonzero(np.concatenate(([True], steps[1:] != steps[:-1])))
                        last = np.append(first[1:], len(inside))
                        same = np.ones(len(first), np.int64)
                        found.append((same * group, same * column, same * place, inside[first], inside[last - 1], last - first, steps[first].view(np.int64)))
            if found:
                names = ["g", "column", "place", "lo", "hi", "n", "step"]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    return run


def _order_statistics(df: DataFrame, n_columns: int, probs: Sequence[float], max_sorted: int, positions: Callable = _positions) -> tuple[dict, dict]:
    """Sizes, and values by rank, of each (group ``g``, column ``c0``, ``c1``, …) with values."""
    spark = df.sparkSession
    schema = "g long, column long, place long, lo long, hi long, n long, step long"

    def counted(intervals) -> DataFrame:
        steps = df.mapInArrow(_count_steps(n_columns, intervals), schema).groupBy("g", "column", "place", "step")
        found = steps.agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        upto = F.sum("n").over(Window.partitionBy("g", "column", "place").orderBy("lo"))
        return found.withColumn("before", upto - F.col("n"))

    sizes: dict[tuple[int, int], int] = {}
    answers: dict[tuple[int, int, int], float] = {}
    waiting: list[_Interval] = []

    def narrow(group: int, column: int, row, below: int, ranks: list[int]) -> None:
        """Keep the step of ``row``, which holds the order statistics ``ranks``."""
        if row["lo"] == row["hi"]:
            answers.update({(group, column, r): _number(row["lo"]) for r in ranks})
        elif ranks:
            step = 1 if row["n"] <= max_sorted else (row["hi"] - row["lo"]) // _STEPS + 1
            waiting.append(_Interval(group, column, row["lo"], row["hi"], below, step, ranks))

    first: dict[tuple[int, int], list] = {}
    for row in counted(None).collect():
        first.setdefault((row["g"], row["column"]), []).append(row)
    for (group, column), rows in first.items():
        n = sizes[group, column] = sum(r["n"] for r in rows)
        ranks = {r for p in probs for r in positions(n, p)[:2]}
        for row in rows:
            narrow(group, column, row, row["before"], sorted(r for r in ranks if row["before"] <= r < row["before"] + row["n"]))

    while waiting:
        waiting.sort(key=lambda i: (i.group, i.column, i.lo))
        asked, waiting = waiting, []
        intervals: dict[tuple[int, int], list] = {}
        for place, i in enumerate(asked):
            intervals.setdefault((i.group, i.column), []).append((place, i.lo, i.hi, i.step))
        ranks = spark.createDataFrame([(place, r - i.below) for place, i in enumerate(asked) for r in i.ranks], "place long, rank long")
        holds = (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("n"))
        steps = counted(intervals).join(F.broadcast(ranks), "place").where(holds)
        for row in steps.groupBy("place", "lo", "hi", "n", "before").agg(F.collect_list("rank").alias("ranks")).collect():
            i = asked[row["place"]]
            narrow(i.group, i.column, row, i.below + row["before"], sorted(r + i.below for r in row["ranks"]))
    return sizes, answers


def _quantiles(df: DataFrame, n_columns: int, probs: Sequence[float], max_sorted: int) -> dict[tuple[int, int], list[float]]:
    sizes, answers = _order_statistics(df, n_columns, probs, max_sorted)
    out = {}
    for (group, column), n in sizes.items():
        found = []
        for p in probs:
            r0, r1, frac = _positions(n, p)
            a, b = answers[group, column, r0], answers[group, column, r1]
            found.append(a if r0 == r1 else a + (b - a) * frac)
        out[group, column] = found
    return out


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    value: str | Sequence[str],
    probs: Sequence[float],
    max_group_rows: int = 5_000,
) -> dict[tuple, list[float | None]]:
    """Exact linear-interpolation quantiles of ``value`` per group of ``keys``; nulls and NaN don't count.

    Returns ``{key tuple: [q for p in probs]}``; a group is present only if it has at least one value. With a list of
    value columns, the column's name follows the keys in each tuple. Intervals of at most ``max_group_rows`` values are
    counted value by value.
    """
    columns = [value] if isinstance(value, str) else list(value)
    groups = [tuple(r) for r in values.select(*keys).distinct().collect()] if keys else [()]
    if not groups or not columns:
        return {}
    if keys:
        schema = values.select(*[col(k).alias(f"k{i}") for i, k in enumerate(keys)]).schema.add("number", "long")
        numbered = values.sparkSession.createDataFrame([(*k, i) for i, k in enumerate(groups)], schema)
        same = [F.col(f"v.`{k}`").eqNullSafe(F.col(f"k.k{i}")) for i, k in enumerate(keys)]
        numbers = [F.col(f"v.`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)]
        table = values.alias("v").join(F.broadcast(numbered).alias("k"), same).select(F.col("k.number").alias("g"), *numbers)
    else:
        numbers = [col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]
        table = values.select(F.lit(0).cast("long").alias("g"), *numbers)
    found = _quantiles(table, len(columns), probs, max_group_rows)
    named = not isinstance(value, str)
    return {(*groups[g], columns[c]) if named else groups[g]: q for (g, c), q in found.items()}


def column_quantiles(df: DataFrame, names: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of each named column; columns without values map to Nones."""
    found = exact_quantiles(df, [], list(names), probs)
    return {c: found.get((c,), [None] * len(probs)) for c in names}


def column_cuts(df: DataFrame, names: Sequence[str], probs: Sequence[float]) -> dict[str, list[float]]:
    """For each column and ``p``, its least value that at least a share ``p`` of its values doesn't exceed; never interpolated."""
    table = df.select(F.lit(0).cast("long").alias("g"), *[col(c).cast("double").alias(f"c{i}") for i, c in enumerate(names)])
    sizes, values = _order_statistics(table, len(names), probs, 5_000, _ranked)
    found = {column: [values[group, column, _ranked(n, p)[0]] for p in probs] for (group, column), n in sizes.items()}
    return {c: found.get(i, []) for i, c in enumerate(names)}


def column_median(df: DataFrame, name: str) -> float | None:
    return column_quantiles(df, [name], [0.5])[name][0]


def approx_column_quantiles(
    df: DataFrame, names: Sequence[str], probs: Sequence[float], accuracy: int = 100_000
) -> dict[str, list[float | None]]:
    """Approximate quantiles from mergeable sketches: rank error at most ``n / accuracy``."""
    if not names:
        return {}
    rows = (
        long_values(df, names)
        .groupBy("column")
        .agg(F.percentile_approx("value", list(probs), accuracy).alias("q"))
        .collect()
    )
    found = {r["column"]: [float(x) for x in r["q"]] for r in rows}
    return {c: found.get(c, [None] * len(probs)) for c in names}
