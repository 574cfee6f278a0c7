import numpy as np
import pytest

from assaykit.operators.extra_trees import extra_trees_scores
from assaykit.plans.models import DESCRIPTORS, extra_trees_classification, model_rows


def table(spark, n=900):
    random = np.random.default_rng(3)
    x = random.normal(size=(n, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    rows = [(k, *map(float, row), int(label)) for k, (row, label) in enumerate(zip(x, y))]
    # Many equal rows of both classes, which no cut can part.
    rows += [(n + k, 0.5, 0.5, 7.0, int(k % 4 > 0)) for k in range(200)]
    return spark.createDataFrame(rows, "row_id long, a double, b double, c double, label int")


@pytest.mark.parametrize("task_rows", [50_000, 60])
def test_trees_grow_until_leaves_are_pure(spark, task_rows):
    """With distinct features, each training row ends in a leaf of its own class, whether tasks or passes split it off."""
    rows = table(spark)
    found = extra_trees_scores(rows, rows, ["a", "b", "c"], "label", n_trees=7, task_rows=task_rows).join(rows, "row_id").collect()
    assert len(found) == 1100
    assert all(r["probability"] == pytest.approx(r["label"] if r["row_id"] < 900 else 0.75) for r in found)


@pytest.mark.parametrize("task_rows", [50_000, 60])
def test_unseen_rows(spark, task_rows):
    rows = table(spark).where("row_id < 900")
    train, test = rows.where("row_id % 10 >= 3"), rows.where("row_id % 10 < 3")
    options = {"features": ["a", "b", "c"], "label": "label", "n_trees": 30, "task_rows": task_rows}
    found = {r["row_id"]: r["probability"] for r in extra_trees_scores(train, test, **options).collect()}
    again = {r["row_id"]: r["probability"] for r in extra_trees_scores(train.repartition(5), test, **options).collect()}
    assert found == pytest.approx(again)
    assert np.mean([(found[r["row_id"]] > 0.5) == r["label"] for r in test.collect()]) > 0.85


def test_gaps_repeated_rows_and_empty_tables(spark):
    schema = "row_id long, a double, label int"
    train = spark.createDataFrame([(1, 1.0, 0), (2, 2.0, 1), (3, None, 1), (4, 3.0, None)], schema)
    asked = spark.createDataFrame([(5, 1.0, None), (5, 1.0, None), (6, None, None), (7, 2.0, None)], schema)
    found = sorted(map(tuple, extra_trees_scores(train, asked, ["a"], "label", n_trees=3).collect()))
    assert found == [(5, 0.0), (5, 0.0), (6, None), (7, 1.0)]
    assert {r["probability"] for r in extra_trees_scores(train.limit(0), asked, ["a"], "label", n_trees=3).collect()} == {None}
    assert extra_trees_scores(train, asked.limit(0), ["a"], "label", n_trees=3).count() == 0


def test_job_beats_the_larger_class(spark, small_dir):
    rows = model_rows(spark, small_dir)
    labels = {r["row_id"]: r["label"] for r in rows.collect()}
    train = [y for k, y in labels.items() if k % 10 >= 3]
    found = extra_trees_classification(spark, small_dir).collect()
    assert len(found) == rows.where("row_id % 10 < 3").count() and len(DESCRIPTORS) == 6
    assert np.mean([r["predicted"] == labels[r["row_id"]] for r in found]) > max(np.mean(train), 1 - np.mean(train))
