import numpy as np
import pytest

from assaykit.operators.random_forest import grow_and_score, random_forest_scores
from assaykit.plans.models import model_rows, random_forest_classification


def table(spark, n=900):
    random = np.random.default_rng(3)
    x = random.normal(size=(n, 3))
    rows = [(k, *map(float, row), int(row[0] * row[1] > 0)) for k, row in enumerate(x)]
    return spark.createDataFrame(rows, "row_id long, a double, b double, c double, label int")


def test_cuts_are_the_best_and_leaves_are_pure():
    """One feature: the first cut parts 1 … 4 from 5 … 9, and copies that no cut can part share a leaf."""
    x, y = np.array([[1.0], [2.0], [4.0], [5.0], [9.0], [9.0]]), np.array([0, 0, 0, 1, 1, 0])
    found = grow_and_score(x, y, np.array([1, 1, 5, 2, 3, 1]), np.array([[0.0], [4.4], [4.6], [6.9], [7.1]]), 1, 42)
    assert found == pytest.approx([0, 0, 1, 1, 0.75])


def test_lopsided_trees_grow_until_leaves_are_pure():
    """Classes that alternate, with weights that make the tree lopsided: each row still ends in a leaf of its own class."""
    x = np.arange(60.0)[:, None]
    y, weight = np.arange(60) % 2, 4 ** np.minimum(np.arange(60), 25)
    assert (grow_and_score(x, y, weight, x, 1, 42) == y).all()


@pytest.mark.parametrize("task_rows", [50_000, 60])
def test_unseen_rows(spark, task_rows):
    rows = table(spark)
    train, test = rows.where("row_id % 10 >= 3"), rows.where("row_id % 10 < 3")
    options = {"features": ["a", "b", "c"], "label": "label", "n_trees": 30, "task_rows": task_rows}
    found = {r["row_id"]: r["probability"] for r in random_forest_scores(train, test, **options).collect()}
    again = {r["row_id"]: r["probability"] for r in random_forest_scores(train.repartition(5), test, **options).collect()}
    assert found == pytest.approx(again)
    assert np.mean([(found[r["row_id"]] > 0.5) == r["label"] for r in test.collect()]) > 0.85


def test_gaps_repeated_rows_and_empty_tables(spark):
    schema = "row_id long, a double, label int"
    train = spark.createDataFrame([(1, 1.0, 0)] * 40 + [(2, 2.0, 1)] * 40 + [(3, None, 1), (4, 3.0, None)], schema)
    asked = spark.createDataFrame([(5, 1.0, None), (5, 1.0, None), (6, None, None), (7, 2.0, None)], schema)
    found = sorted(map(tuple, random_forest_scores(train, asked, ["a"], "label", n_trees=3).collect()))
    assert found == [(5, 0.0), (5, 0.0), (6, None), (7, 1.0)]
    assert {r["probability"] for r in random_forest_scores(train.limit(0), asked, ["a"], "label", n_trees=3).collect()} == {None}
    assert random_forest_scores(train, asked.limit(0), ["a"], "label", n_trees=3).count() == 0


def test_job_beats_the_larger_class(spark, small_dir):
    labels = {r["row_id"]: r["label"] for r in model_rows(spark, small_dir).collect()}
    train = [y for k, y in labels.items() if k % 10 >= 3]
    found = random_forest_classification(spark, small_dir).collect()
    assert np.mean([r["predicted"] == labels[r["row_id"]] for r in found]) > max(np.mean(train), 1 - np.mean(train))
