"""Profiling of the assay table: overviews, statistics, distributions, outliers and correlations.

Every statistic is a distributed aggregate. Per-column results are assembled in long form
(one row per column or per column pair), which keeps plans narrow however wide the table is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from assaykit.functions.columns import col, stack_columns
from assaykit.functions.moments import column_moments, pair_moments
from assaykit.functions.quantiles import approx_column_quantiles, column_quantiles, long_values

QUARTILES = (0.25, 0.5, 0.75)
HIST_BINS = 30
DENSITY_POINTS = 200
WHISKER = 1.5


def _present(c: str, is_float: bool):
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) if is_float else x.isNotNull()


def overview(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, name, Spark SQL type, non-missing count (neither NULL nor NaN), row count."""
    fields = df.schema.fields
    floats = [isinstance(f.dataType, (DoubleType, FloatType)) for f in fields]
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(_present(f.name, fl)).alias(f"n{i}") for i, (f, fl) in enumerate(zip(fields, floats))],
    ).first()
    rows = [
        (i, f.name, f.dataType.simpleString(), int(counts[f"n{i}"]), int(counts["__rows"]))
        for i, f in enumerate(fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column string, data_type string, non_missing bigint, rows bigint"
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with at least one missing (NULL or NaN) value: position, count and rank (most missing first)."""
    fields = df.schema.fields
    counts = df.agg(
        *[
            F.count_if(~_present(f.name, isinstance(f.dataType, (DoubleType, FloatType)))).alias(f"m{i}")
            for i, f in enumerate(fields)
        ]
    ).first()
    rows = [(f.name, i, int(counts[f"m{i}"])) for i, f in enumerate(fields) if counts[f"m{i}"] > 0]
    out = df.sparkSession.createDataFrame(rows, "column string, position int, missing bigint")
    w = Window.orderBy(F.desc("missing"), F.asc("position"))
    return out.withColumn("rank", F.row_number().over(w))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def describe(df: DataFrame, names: Sequence[str] | None = None, approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column over values that are neither NULL nor NaN.

    Quartiles are exact linear interpolations by default; ``approximate`` uses mergeable sketches instead.
    """
    names = list(names) if names is not None else numeric_columns(df)
    spark = df.sparkSession
    moments = column_moments(df, names)
    if approximate:
        quart = approx_column_quantiles(df, names, QUARTILES)
    else:
        quart = column_quantiles(df, names, QUARTILES)
    rows = []
    for c in names:
        m = moments.get(c)
        q = quart.get(c, [None, None, None])
        if m is None:
            rows.append((c, 0, None, None, None, None, None, None, None))
        else:
            std = math.sqrt(m["m2"] / (m["n"] - 1)) if m["n"] > 1 and math.isfinite(m["m2"]) else None
            rows.append((c, m["n"], m["mean"], std, m["lo"], q[0], q[1], q[2], m["hi"]))
    return spark.createDataFrame(
        rows,
        "column string, count bigint, mean double, std double, min double, q25 double, q50 double, "
        "q75 double, max double",
    )


def histogram(df: DataFrame, names: Sequence[str], bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bins over each column's [min, max]; the last bin also holds max.

    Bin ``b`` spans ``[lo + b·w, lo + (b+1)·w)``; a constant column spans value ± 0.5. Empty bins have 0 rows.
    """
    long = long_values(df, names)
    ranges = long.groupBy("column").agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    ranges = ranges.select(
        "column",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    return binned_counts(long, ranges, ["column"], "value", bins)


def binned_counts(values: DataFrame, ranges: DataFrame, keys: list[str], value: str, bins: int) -> DataFrame:
    """Count ``value`` into ``bins`` equal-width bins per key, given per-key ``lo``, ``hi`` and ``w``.

    ``ranges`` has one row per key (its size is bounded by the number of keys), so it is broadcast.
    """
    v = F.col(value)
    guess = F.floor((v - F.col("lo")) / F.col("w")).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    lower = F.col("lo") + guess.cast("double") * F.col("w")
    upper = F.col("lo") + (guess + 1).cast("double") * F.col("w")
    fixed = (
        F.when((v < lower) & (guess > 0), guess - 1)
        .when((v >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    counts = (
        values.join(F.broadcast(ranges), keys)
        .withColumn("bin", fixed)
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid = ranges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            "bin",
            (F.col("lo") + F.col("bin").cast("double") * F.col("w")).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1).cast("double") * F.col("w")).alias("upper"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def density(df: DataFrame, names: Sequence[str], points: int = DENSITY_POINTS, bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density per column on ``points`` evenly spaced grid points over [min, max].

    Bandwidth ``h = s · n^(-1/5)`` (Scott's rule, ``s`` the sample std). ``scaled`` multiplies the density by
    ``n · (max − min) / bins`` so the curve overlays a ``bins``-bin count histogram. Constant columns give no rows.
    Each value contributes to every grid point inside the task that holds it; only per-point partial sums shuffle.
    """
    long = long_values(df, names)
    stats = (
        long.groupBy("column")
        .agg(
            F.count("value").alias("n"),
            F.stddev_samp("value").alias("s"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .where((F.col("hi") > F.col("lo")) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid_x = F.col("lo") + F.col("point").cast("double") * step
    z = (grid_x - F.col("value")) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    sums = (
        long.join(F.broadcast(stats.select("column", "lo", "hi", "h")), "column")
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .groupBy("column", "point")
        .agg(F.sum(kernel).alias("k"))
    )
    return (
        sums.join(F.broadcast(stats), "column")
        .select(
            "column",
            F.col("point").cast("int").alias("point"),
            grid_x.alias("x"),
            (F.col("k") / (F.col("n") * F.col("h"))).alias("density"),
        )
        .join(F.broadcast(stats.select("column", "n", "lo", "hi")), "column")
        .select(
            "column",
            "point",
            "x",
            "density",
            (F.col("density") * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(bins)).alias("scaled"),
        )
    )


def box_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest observed values within 1.5 IQR, outlier and value counts."""
    quart = column_quantiles(df, names, QUARTILES)
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(names):
        q1, med, q3 = quart[c]
        x = col(c)
        if q1 is None:
            aggs += [F.lit(None).alias(f"lw{i}"), F.lit(None).alias(f"uw{i}"), F.lit(0).alias(f"n{i}")]
            continue
        iqr = q3 - q1
        aggs += [
            F.min(F.when(x >= F.lit(q1 - WHISKER * iqr), x)).alias(f"lw{i}"),
            F.max(F.when(x <= F.lit(q3 + WHISKER * iqr), x)).alias(f"uw{i}"),
            F.count(x).alias(f"n{i}"),
        ]
    whiskers = df.agg(*aggs).first()
    out_aggs = []
    for i, c in enumerate(names):
        lw, uw = whiskers[f"lw{i}"], whiskers[f"uw{i}"]
        if lw is None:
            out_aggs.append(F.lit(0).alias(f"o{i}"))
        else:
            out_aggs.append(F.count_if((col(c) < F.lit(lw)) | (col(c) > F.lit(uw))).alias(f"o{i}"))
    outliers = df.agg(*out_aggs).first()
    rows = []
    for i, c in enumerate(names):
        q1, med, q3 = quart[c]
        iqr = None if q1 is None else q3 - q1
        rows.append(
            (c, q1, med, q3, iqr, whiskers[f"lw{i}"], whiskers[f"uw{i}"], int(outliers[f"o{i}"]), int(whiskers[f"n{i}"]))
        )
    return spark.createDataFrame(
        rows,
        "column string, q1 double, median double, q3 double, iqr double, lower_whisker double, "
        "upper_whisker double, outliers bigint, rows bigint",
    )


def box_outliers(df: DataFrame, stats: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows beyond a column's whiskers: key, column, value and side ('low' or 'high')."""
    names = [r["column"] for r in stats.select("column").collect()]
    long = stack_columns(df, names, keep=[key])
    bounds = F.broadcast(stats.select("column", "lower_whisker", "upper_whisker"))
    return (
        long.join(bounds, "column")
        .where((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker")))
        .select(
            key,
            "column",
            "value",
            F.when(F.col("value") < F.col("lower_whisker"), "low").otherwise("high").alias("side"),
        )
    )


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows, diagonal included (NULL when undefined)."""
    names = list(names)
    r = pair_moments(df, names).correlation()
    rows = [
        (a, b, None if np.isnan(r[i, j]) else float(r[i, j]))
        for i, a in enumerate(names)
        for j, b in enumerate(names)
    ]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def target_correlations(df: DataFrame, targets: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Pearson r of each feature with each target (pairwise-complete rows)."""
    names = list(targets) + list(features)
    r = pair_moments(df, names).correlation()
    t = len(targets)
    rows = [
        (tg, f, None if np.isnan(r[i, t + j]) else float(r[i, t + j]))
        for i, tg in enumerate(targets)
        for j, f in enumerate(features)
    ]
    return df.sparkSession.createDataFrame(rows, "target string, feature string, r double")


def top_correlated(correlations: DataFrame, features: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` features with the largest |r| per target; ties go to the feature earlier in table order."""
    spark = correlations.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")
    w = Window.partitionBy("target").orderBy(F.desc("abs_r"), F.asc("position"))
    return (
        correlations.where(F.col("r").isNotNull())
        .join(F.broadcast(order), "feature")
        .withColumn("abs_r", F.abs("r"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("target", F.col("rank").cast("int"), "feature", "r", "abs_r")
    )
