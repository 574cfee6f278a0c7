"""Low-dimensional maps of each classifier's scored hold-out rows.

Per (task, model): the scored rows' 210 descriptors are imputed with that group's medians, robust-scaled with
the group's quartiles, centred and projected on the group's first three principal components. A linear map keeps
every coordinate a distributed projection; the quantiles of all groups come from one grouped exact-quantile pass
each, and the components from one moments pass per group (the number of groups is the number of models).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.functions.columns import col, stack_columns
from assaykit.functions.moments import grouped_pair_moments
from assaykit.functions.quantiles import exact_quantiles
from assaykit.operators import evaluation
from assaykit.plans.selection import materialize
from assaykit.sources.tables import KEY, descriptor_columns, read_compounds, read_predictions

DIMS = 3


def _grouped_quantiles(df: DataFrame, names: list[str], probs: list[float]) -> dict[tuple, list[float]]:
    long = stack_columns(df, names, keep=["task", "model"])
    return exact_quantiles(long.where(F.col("value").isNotNull()), ["task", "model", "column"], "value", probs)


def class_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """task, model, prediction_id, row_id, predicted and coordinates x1, x2, x3 per scored classification row."""
    raw = read_compounds(spark, data_dir)
    names = descriptor_columns(raw)
    descriptors = raw.select(KEY, *names).dropDuplicates([KEY])
    scored = evaluation.unique_predictions(read_predictions(spark, data_dir)).where(
        F.col("task").isin(list(evaluation.CLASSIFICATION_TASKS))
        & F.col("predicted").isNotNull()
        & ~F.isnan("predicted")
    )
    rows = materialize(
        scored.select("task", "model", "prediction_id", KEY, F.col("predicted").cast("int").alias("predicted")).join(descriptors, KEY)
    )
    medians = _grouped_quantiles(rows, names, [0.5])
    groups = sorted({(k[0], k[1]) for k in medians})
    fills = spark.createDataFrame(
        [(t, m, c, v[0]) for (t, m, c), v in medians.items()], "task string, model string, column string, fill double"
    )
    long = stack_columns(rows, names, keep=["task", "model"])
    imputed_long = long.join(F.broadcast(fills), ["task", "model", "column"]).select(
        "task", "model", "column", F.coalesce("value", "fill").alias("value")
    )
    quart = exact_quantiles(imputed_long, ["task", "model", "column"], "value", [0.25, 0.5, 0.75])
    gid = {g: i for i, g in enumerate(groups)}
    gid_col = F.lit(None).cast("int")
    for (t, m), i in gid.items():
        gid_col = F.when((F.col("task") == t) & (F.col("model") == m), F.lit(i)).otherwise(gid_col)
    params = spark.createDataFrame(
        [
            (t, m, c, medians[(t, m, c)][0], quart[(t, m, c)][1], (quart[(t, m, c)][2] - quart[(t, m, c)][0]) or 1.0)
            for (t, m) in groups
            for c in names
            if (t, m, c) in quart
        ],
        "task string, model string, column string, fill double, center double, scale double",
    )
    scaled_long = (
        stack_columns(rows, names, keep=["task", "model", "prediction_id"])
        .join(F.broadcast(params), ["task", "model", "column"])
        .select("task", "model", "prediction_id", "column", ((F.coalesce("value", "fill") - F.col("center")) / F.col("scale")).alias("v"))
    )
    scaled = materialize(
        scaled_long.groupBy("task", "model", "prediction_id").pivot("column", names).agg(F.first("v"))
    ).join(rows.select("task", "model", "prediction_id", KEY, "predicted"), ["task", "model", "prediction_id"])
    scaled = scaled.withColumn("__g", gid_col)
    moments = grouped_pair_moments(scaled, "__g", names)
    loadings = []
    for (t, m), i in gid.items():
        mo = moments[i]
        cov = np.nan_to_num(mo.covariance(ddof=1))
        values, vectors = np.linalg.eigh(cov)
        axes = vectors[:, np.argsort(values)[::-1][:DIMS]].T
        for k in range(axes.shape[0]):
            if axes[k, np.argmax(np.abs(axes[k]))] < 0:
                axes[k] = -axes[k]
        means = np.nan_to_num(mo.means())
        for k in range(axes.shape[0]):
            for j, c in enumerate(names):
                loadings.append((t, m, c, k + 1, float(means[j]), float(axes[k, j])))
    load = spark.createDataFrame(loadings, "task string, model string, column string, comp int, mean double, w double")
    coords = (
        scaled_long.join(F.broadcast(load), ["task", "model", "column"])
        .groupBy("task", "model", "prediction_id")
        .pivot("comp", list(range(1, DIMS + 1)))
        .agg(F.sum((F.col("v") - F.col("mean")) * F.col("w")))
    )
    for k in range(1, DIMS + 1):
        coords = coords.withColumnRenamed(str(k), f"x{k}")
    return rows.select("task", "model", "prediction_id", KEY, "predicted").join(coords, ["task", "model", "prediction_id"])
