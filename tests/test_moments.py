"""Per-column moments merged from many batches equal those of the whole columns."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assaykit.functions.columns import row_sum_and_std
from assaykit.functions.moments import column_moments
from assaykit.functions.quantiles import exact_quantiles


def test_column_moments_match_numpy(spark):
    random = np.random.default_rng(3)
    table = pd.DataFrame({"a": random.normal(1e6, 1, 5000), "b": np.full(5000, 0.1), "y": random.normal(size=5000)})
    table.loc[::7, "a"] = np.nan
    found = column_moments(spark.createDataFrame(table).repartition(5), ["a", "b"], "y")
    known = table.dropna()
    assert found["a"]["n"] == len(known) and found["b"]["n"] == 5000
    assert found["a"]["m2"] / len(known) == pytest.approx(known["a"].var(ddof=0), rel=1e-9)
    r = found["a"]["m2_xy"] / math.sqrt(found["a"]["m2"] * found["a"]["m2_y"])
    assert r == pytest.approx(known["a"].corr(known["y"]), rel=1e-9)
    assert found["b"]["m2"] == 0 and found["b"]["mean"] == 0.1


def test_quantiles_shuffle_counts_not_values(spark):
    """Whatever the rows, a pass leaves few counts per column and task: here 3,000 values of 40 columns are never spread out."""
    random = np.random.default_rng(4)
    table = pd.DataFrame(random.normal(size=(3000, 40)) * 10.0 ** np.arange(40), columns=[f"c{k}" for k in range(40)])
    table["g"] = np.arange(3000) % 3
    found = exact_quantiles(spark.createDataFrame(table), ["g"], [f"c{k}" for k in range(40)], [0.25, 0.5, 1.0], max_group_rows=20)
    for g, rows in table.groupby("g"):
        for k in range(40):
            assert found[(g, f"c{k}")] == np.quantile(rows[f"c{k}"], [0.25, 0.5, 1.0]).tolist() or found[(g, f"c{k}")] == pytest.approx(np.quantile(rows[f"c{k}"], [0.25, 0.5, 1.0]), rel=1e-12)


def test_row_sum_and_std_skip_gaps(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 6.0), (None, 2.0, 4.0), (None, None, 3.0), (None, None, None)], "a double, b double, c double")
    total, std = row_sum_and_std(["a", "b", "c"])
    found = rows.select(total.alias("total"), F.round(std, 9).alias("std")).collect()
    assert [tuple(r) for r in found] == [(9.0, 2.645751311), (6.0, 1.414213562), (3.0, None), (0.0, None)]
