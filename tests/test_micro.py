"""Hand-checkable cases for the operators' easy-to-get-wrong semantics."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assaykit.functions.quantiles import column_quantiles, exact_quantiles, long_values
from assaykit.operators import cleaning, features, profiling


def frame(spark, **cols):
    return spark.createDataFrame(pd.DataFrame(cols))


def test_quartiles_interpolate_linearly(spark):
    df = frame(spark, x=[1.0, 2.0, 3.0, 4.0])
    assert column_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == pytest.approx([1.75, 2.5, 3.25])


def test_exact_quantiles_with_narrowing_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(0, 3, 3000), np.zeros(1500), np.full(500, 7.0)])
    df = frame(spark, x=values)
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = exact_quantiles(long_values(df, ["x"]), ["column"], "value", probs, max_group_rows=100)[("x",)]
    assert got == pytest.approx(np.quantile(values, probs), rel=1e-12)


def test_upper_trim_drops_the_extreme(spark):
    df = frame(spark, x=[1.0, 2.0, 3.0, 4.0, 100.0])
    assert column_quantiles(df, ["x"], [0.99])["x"][0] == pytest.approx(96.16)
    assert cleaning.trim_upper_quantile(df, ["x"]).count() == 4


def test_histogram_last_bin_holds_max(spark):
    df = frame(spark, x=[0.0, 1.0, 2.0, 3.0, 4.0])
    rows = profiling.histogram(df, ["x"], bins=4).orderBy("bin").toPandas()
    assert rows["rows"].tolist() == [1, 1, 1, 2]


def test_box_stats_whiskers_are_observed_values(spark):
    df = frame(spark, x=[1.0, 2.0, 3.0, 4.0, 100.0])
    r = profiling.box_stats(df, ["x"]).first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (2, 3, 4, 1, 4, 1)


def test_median_label_is_strict(spark):
    df = frame(spark, v=[1.0, 2.0, 2.0, 2.0, 3.0])
    out = cleaning.label_above_median(df, "v", "lab").toPandas()
    assert out["lab"].tolist() == [0, 0, 0, 0, 1]


def test_log1p_is_null_at_and_below_minus_one(spark):
    df = frame(spark, MolLogP=[-2.0, -1.0, 0.0])
    out = features.add_logs(df, ["MolLogP"]).toPandas()["log_MolLogP"].tolist()
    assert out[0] is None or math.isnan(out[0])
    assert out[1] is None or math.isnan(out[1])
    assert out[2] == 0.0


def test_fragment_totals_count_derived_columns(spark):
    df = frame(spark, fr_nitro=[1], fr_nitro_arom=[1], fr_nitro_arom_nonortho=[0], fr_NH0=[2], fr_NH1=[1], fr_NH2=[0], fr_halogen=[3])
    first = features.add_group_totals(df).first()
    assert first["fr_total"] == 13
    again = features.add_fragment_totals(features.add_group_totals(df)).first()
    assert (again["fr_total"], again["fr_nitro_total"], again["fr_amine_total"]) == (26, 2, 3)
    assert (again["fr_aromatic_total"], again["fr_halogen_total"]) == (1, 3)


def test_block_stats_skip_gaps(spark):
    df = spark.createDataFrame([(1.0, 3.0, None), (1.0, None, None)], "P_1 double, P_2 double, P_3 double")
    rows = features.add_block_stats(df, "P_").collect()
    assert rows[0]["P__sum"] == 4 and rows[0]["P__std"] == pytest.approx(math.sqrt(2))
    assert rows[1]["P__sum"] == 1 and rows[1]["P__std"] is None


def _cls(spark, actual, predicted, score):
    rows = [(i, "si_above_8", "M", "{}", i, float(a), float(p), float(s)) for i, (a, p, s) in enumerate(zip(actual, predicted, score))]
    return spark.createDataFrame(rows, "prediction_id long, task string, model string, params string, row_id long, actual double, predicted double, score double")
