"""Cross-moments of many numeric columns in one distributed pass.

Each partition turns its Arrow batches into a numpy block and accumulates, for every column pair, the count,
sums, sums of squares and cross-products over the rows where both values are present (pairwise-complete
rows). Values are shifted by a per-column centre first, so the moments stay accurate for columns that span
many orders of magnitude. Partitions emit only the upper triangle of the ``d × d`` pair grid; Spark sums those
rows by pair, so the driver receives ``d²`` numbers however many rows the table has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from assaykit.functions.columns import col

_SCHEMA = "a int, b int, n double, sa double, sb double, saa double, sbb double, sab double"


@dataclass
class PairMoments:
    """Pairwise-complete moments of ``names``; matrices are indexed by column position."""

    names: list[str]
    shift: np.ndarray
    n: np.ndarray
    sa: np.ndarray  # sa[i, j]: sum of (x_i - shift_i) over rows where i and j are present
    saa: np.ndarray  # saa[i, j]: sum of (x_i - shift_i)² over the same rows
    sab: np.ndarray  # sab[i, j]: sum of (x_i - shift_i)(x_j - shift_j)
    constant: np.ndarray  # column holds a single distinct value (over all its rows)

    def covariance(self, ddof: int = 1) -> np.ndarray:
        """Pairwise covariance matrix (NaN where fewer than ``ddof + 1`` rows)."""
        with np.errstate(invalid="ignore", divide="ignore"):
            cov = (self.sab - self.sa * self.sa.T / self.n) / (self.n - ddof)
        cov[self.n <= ddof] = np.nan
        return cov

    def correlation(self) -> np.ndarray:
        """Pearson r per pair on pairwise-complete rows; NaN for constant columns or fewer than two rows."""
        with np.errstate(invalid="ignore", divide="ignore"):
            cov = self.sab - self.sa * self.sa.T / self.n
            var_a = self.saa - self.sa * self.sa / self.n
            var_b = var_a.T
            r = cov / np.sqrt(var_a * var_b)
        bad = (self.n < 2) | (var_a <= 0) | (var_b <= 0)
        bad |= self.constant[:, None] | self.constant[None, :]
        r[bad] = np.nan
        return np.clip(r, -1.0, 1.0)

    def means(self) -> np.ndarray:
        diag = np.diag(self.sa) / np.diag(self.n)
        return diag + self.shift


def _partition_moments(d: int, shift: np.ndarray):
    def run(batches):
        n = np.zeros((d, d))
        sa = np.zeros((d, d))
        saa = np.zeros((d, d))
        sab = np.zeros((d, d))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack(
                [np.asarray(batch.column(i).to_numpy(zero_copy_only=False), dtype=np.float64) for i in range(d)]
            )
            mask = ~np.isnan(x)
            m = mask.astype(np.float64)
            z = np.where(mask, x - shift, 0.0)
            n += m.T @ m
            sa += z.T @ m
            saa += (z * z).T @ m
            sab += z.T @ z
        ia, ib = np.triu_indices(d)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ia.astype(np.int32)),
                pa.array(ib.astype(np.int32)),
                pa.array(n[ia, ib]),
                pa.array(sa[ia, ib]),
                pa.array(sa[ib, ia]),
                pa.array(saa[ia, ib]),
                pa.array(saa[ib, ia]),
                pa.array(sab[ia, ib]),
            ],
            names=["a", "b", "n", "sa", "sb", "saa", "sbb", "sab"],
        )

    return run


def pair_moments(df: DataFrame, names: Sequence[str]) -> PairMoments:
    """Pairwise-complete moments of ``names`` over all rows of ``df`` (repeated rows counted)."""
    names = list(names)
    d = len(names)
    block = df.select([F.nanvl(col(c).cast("double"), F.lit(None).cast("double")).alias(f"c{i}") for i, c in enumerate(names)])
    first = block.agg(
        *[F.avg(f"c{i}").alias(f"m{i}") for i in range(d)],
        *[(F.min(f"c{i}") == F.max(f"c{i}")).alias(f"k{i}") for i in range(d)],
    ).first()
    shift = np.array([first[f"m{i}"] if first[f"m{i}"] is not None else 0.0 for i in range(d)], dtype=np.float64)
    constant = np.array([bool(first[f"k{i}"]) if first[f"k{i}"] is not None else True for i in range(d)])
    sums = (
        block.mapInArrow(_partition_moments(d, shift), _SCHEMA)
        .groupBy("a", "b")
        .agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])
        .collect()
    )
    mats = {k: np.zeros((d, d)) for k in ["n", "sa", "saa", "sab"]}
    for r in sums:
        a, b = r["a"], r["b"]
        mats["n"][a, b] = mats["n"][b, a] = r["n"]
        mats["sa"][a, b], mats["sa"][b, a] = r["sa"], r["sb"]
        mats["saa"][a, b], mats["saa"][b, a] = r["saa"], r["sbb"]
        mats["sab"][a, b] = mats["sab"][b, a] = r["sab"]
    return PairMoments(names, shift, mats["n"], mats["sa"], mats["saa"], mats["sab"], constant)


def _partition_group_moments(d: int, shift: np.ndarray):
    def run(batches):
        acc: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            gids = np.asarray(batch.column(0).to_numpy(zero_copy_only=False))
            x = np.column_stack(
                [np.asarray(batch.column(i + 1).to_numpy(zero_copy_only=False), dtype=np.float64) for i in range(d)]
            )
            for g in np.unique(gids):
                xs = x[gids == g]
                mask = ~np.isnan(xs)
                m = mask.astype(np.float64)
                z = np.where(mask, xs - shift, 0.0)
                parts = acc.setdefault(int(g), [np.zeros((d, d)) for _ in range(4)])
                parts[0] += m.T @ m
                parts[1] += z.T @ m
                parts[2] += (z * z).T @ m
                parts[3] += z.T @ z
        ia, ib = np.triu_indices(d)
        for g, (n, sa, saa, sab) in acc.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(ia), g, dtype=np.int32)),
                    pa.array(ia.astype(np.int32)),
                    pa.array(ib.astype(np.int32)),
                    pa.array(n[ia, ib]),
                    pa.array(sa[ia, ib]),
                    pa.array(sa[ib, ia]),
                    pa.array(saa[ia, ib]),
                    pa.array(saa[ib, ia]),
                    pa.array(sab[ia, ib]),
                ],
                names=["g", "a", "b", "n", "sa", "sb", "saa", "sbb", "sab"],
            )

    return run


def grouped_pair_moments(df: DataFrame, group_col: str, names: Sequence[str]) -> dict[int, PairMoments]:
    """Pairwise-complete moments of ``names`` per value of the integer column ``group_col``, in one pass.

    The number of groups times ``d²`` numbers reaches the driver, independent of the row count.
    """
    names = list(names)
    d = len(names)
    block = df.select(
        F.col(group_col).cast("int").alias("g"),
        *[F.nanvl(col(c).cast("double"), F.lit(None).cast("double")).alias(f"c{i}") for i, c in enumerate(names)],
    )
    first = block.agg(*[F.avg(f"c{i}").alias(f"m{i}") for i in range(d)]).first()
    shift = np.array([first[f"m{i}"] if first[f"m{i}"] is not None else 0.0 for i in range(d)], dtype=np.float64)
    consts = {
        r["g"]: r
        for r in block.groupBy("g").agg(*[(F.min(f"c{i}") == F.max(f"c{i}")).alias(f"k{i}") for i in range(d)]).collect()
    }
    sums = (
        block.mapInArrow(_partition_group_moments(d, shift), "g int, " + _SCHEMA)
        .groupBy("g", "a", "b")
        .agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])
        .collect()
    )
    mats: dict[int, dict[str, np.ndarray]] = {}
    for r in sums:
        m = mats.setdefault(r["g"], {k: np.zeros((d, d)) for k in ["n", "sa", "saa", "sab"]})
        a, b = r["a"], r["b"]
        m["n"][a, b] = m["n"][b, a] = r["n"]
        m["sa"][a, b], m["sa"][b, a] = r["sa"], r["sb"]
        m["saa"][a, b], m["saa"][b, a] = r["saa"], r["sbb"]
        m["sab"][a, b] = m["sab"][b, a] = r["sab"]
    out = {}
    for g, m in mats.items():
        k = consts[g]
        constant = np.array([bool(k[f"k{i}"]) if k[f"k{i}"] is not None else True for i in range(d)])
        out[g] = PairMoments(names, shift, m["n"], m["sa"], m["saa"], m["sab"], constant)
    return out


def _batch_moments(d: int):
    names = ["column", "n", "mean", "mean_y", "m2", "m2_y", "m2_xy", "lo", "hi", "lo_y", "hi_y"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["y"].to_numpy(zero_copy_only=False)
            found = []
            for column in range(d):
                x = batch[f"c{column}"].to_numpy(zero_copy_only=False)
                known = ~(np.isnan(x) | np.isnan(label))
                x, y = x[known], label[known]
                if not len(x):
                    continue
                # Seen from the first value, a constant column has no rounding error.
                dx, dy = x - x[0], y - y[0]
                mx, my = dx.mean(), dy.mean()
                dx, dy = dx - mx, dy - my
                found.append((column, len(x), x[0] + mx, y[0] + my, dx @ dx, dy @ dy, dx @ dy, x.min(), x.max(), y.min(), y.max()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=names)

    return run


def column_moments(df: DataFrame, names: Sequence[str], label: str | None = None) -> dict[str, Row]:
    """Count ``n``, ``mean``, sum of squared deviations ``m2``, ``lo`` and ``hi`` of each column that has values.

    With a ``label``, only rows that have it count. ``m2_y`` is its sum of squared deviations over the column's rows,
    and ``m2_xy`` that of the products.
    """
    names = list(names)
    numbers = [col(c).cast("double").alias(f"c{i}") for i, c in enumerate(names)]
    table = df.select((col(label) if label else F.lit(0)).cast("double").alias("y"), *numbers)
    fields = ["mean", "mean_y", "m2", "m2_y", "m2_xy", "lo", "hi", "lo_y", "hi_y"]
    parts = table.mapInArrow(_batch_moments(len(names)), "column long, n long, " + ", ".join(f"{f} double" for f in fields))
    same = Window.partitionBy("column")
    n = F.sum("n").over(same)
    parts = parts.withColumns({"all": F.sum(F.col("n") * F.col("mean")).over(same) / n, "all_y": F.sum(F.col("n") * F.col("mean_y")).over(same) / n})
    dx, dy = F.col("mean") - F.col("all"), F.col("mean_y") - F.col("all_y")
    varies, varies_y = F.min("lo") < F.max("hi"), F.min("lo_y") < F.max("hi_y")
    merged = parts.groupBy("column").agg(
        F.sum("n").alias("n"),
        F.when(varies, F.first("all")).otherwise(F.min("lo")).alias("mean"),
        F.when(varies, F.sum(F.col("m2") + F.col("n") * dx * dx)).otherwise(0.0).alias("m2"),
        F.when(varies_y, F.sum(F.col("m2_y") + F.col("n") * dy * dy)).otherwise(0.0).alias("m2_y"),
        F.when(varies & varies_y, F.sum(F.col("m2_xy") + F.col("n") * dx * dy)).otherwise(0.0).alias("m2_xy"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    return {names[r["column"]]: r for r in merged.collect()}
