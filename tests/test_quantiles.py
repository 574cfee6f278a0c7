"""Exact quantiles when one value fills most of a column."""

import math

import numpy as np
import pytest

from assaykit.functions.quantiles import exact_quantiles

SHAPES = {
    "zeros": np.r_[np.zeros(9500), np.arange(1, 501)],
    "ceiling": np.r_[np.full(9990, 7.0), np.arange(10) / 10],
    "constant": np.full(3000, 2.5),
    "spread": np.random.default_rng(0).normal(size=4000),
}


def test_ties_beyond_the_window_limit(spark):
    rows = [(name, float(v)) for name, values in SHAPES.items() for v in values]
    probs = [0.0, 0.0005, 0.25, 0.5, 0.951, 0.97, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "name string, v double"), ["name"], "v", probs, max_group_rows=100)
    for name, values in SHAPES.items():
        assert found[(name,)] == pytest.approx(np.quantile(values, probs).tolist()), name
