import numpy as np
import pytest
from assaykit.plans import models as jobs


def plain_boosting(x, y, n_trees, rate, depth, log_loss=False):
    """Brute force: every cut between two values of a feature, tree by tree."""
    score = np.full(len(y), np.log(y.mean() / (1 - y.mean())) if log_loss else y.mean())

    def grow(rows, residual, weight, left):
        best = (1e-12, None)
        for k in range(x.shape[1]) if left else ():
            for cut in np.unique(x[rows, k])[:-1]:
                low = x[rows, k] <= cut
                sides = residual[rows[low]], residual[rows[~low]]
                gain = sum(s.sum() ** 2 / len(s) for s in sides) - residual[rows].sum() ** 2 / len(rows)
                if gain > best[0] + 1e-12:
                    best = (gain, low)
        if best[1] is None:
            score[rows] += rate * residual[rows].sum() / weight[rows].sum()
        else:
            grow(rows[best[1]], residual, weight, left - 1)
            grow(rows[~best[1]], residual, weight, left - 1)

    for _ in range(n_trees):
        fit = 1 / (1 + np.exp(-score)) if log_loss else score.copy()
        grow(np.arange(len(y)), y - fit, fit * (1 - fit) if log_loss else np.ones(len(y)), depth)
    return 1 / (1 + np.exp(-score)) if log_loss else score


def test_jobs_beat_the_mean_and_the_larger_class(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = {r["row_id"]: r for r in jobs.model_rows(spark, folder).collect()}
    train = [r for k, r in rows.items() if k % 10 >= 3]
    found = jobs.gradient_boosting_regression(spark, folder).collect()
    y = np.array([rows[r["row_id"]]["y"] for r in found])
    assert np.mean((y - [r["prediction"] for r in found]) ** 2) < np.mean((y - np.mean([r["y"] for r in train])) ** 2)
    found = jobs.gradient_boosting_classification(spark, folder).collect()
    larger = np.mean([r["label"] for r in train]) > 0.5
    labels = np.array([rows[r["row_id"]]["label"] for r in found])
    assert np.mean([r["predicted"] for r in found] == labels) > np.mean(labels == larger)
