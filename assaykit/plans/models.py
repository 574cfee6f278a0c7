"""Single-model jobs on six descriptors: penalised linear fits, trees, neighbours and support vectors.

Model rows are standard-cleaned measurements with the descriptors MolWt, MolLogP, TPSA, NumHDonors,
NumHAcceptors and RingCount as unscaled doubles (repeated rows counted). The regression label is ln(1 + IC50);
the classification label is whether IC50 lies above its median. Jobs that score held-out rows train on the rows
whose key is not ``mod 10 < 3`` and score the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.operators import cleaning, linear, neighbors, svr, trees
from assaykit.operators.boosting import BoostedTrees, boosted_scores, feature_array, fit_boosted_trees
from assaykit.operators.extra_trees import extra_trees_scores
from assaykit.operators.random_forest import random_forest_scores
from assaykit.operators.splits import modulo_test_rows
from assaykit.plans.selection import materialize
from assaykit.sources.tables import KEY, read_compounds

DESCRIPTORS = ("MolWt", "MolLogP", "TPSA", "NumHDonors", "NumHAcceptors", "RingCount")
TERMS_SCHEMA = "term string, coefficient double"


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, the six descriptors, ``y`` = ln(1 + IC50) and ``label`` = IC50 above its median."""
    clean = cleaning.clean_standard(read_compounds(spark, data_dir))
    median = cleaning.median_of(clean, "IC50")
    rows = clean.select(
        KEY,
        *[F.col(f).cast("double").alias(f) for f in DESCRIPTORS],
        F.log1p("IC50").alias("y"),
        F.when(F.col("IC50") > F.lit(median), 1).otherwise(0).alias("label"),
    )
    return materialize(rows)


def _terms(rows: DataFrame, fit: Callable[[DataFrame], linear.LinearModel]) -> DataFrame:
    """The coefficients of the model that ``fit`` finds; NULL if there are no rows."""
    terms = [(name, None) for name in (*DESCRIPTORS, "intercept")] if rows.isEmpty() else fit(rows).terms()
    return rows.sparkSession.createDataFrame(terms, TERMS_SCHEMA)


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of log IC50 (alpha 1, intercept free): coefficients from the exact normal equations."""
    rows = model_rows(spark, data_dir)
    return _terms(rows, lambda r: linear.ridge(linear.fit_gram(r, DESCRIPTORS, "y"), DESCRIPTORS, 1.0))


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso regression of log IC50 (alpha 0.01) by coordinate descent on the distributed Gram matrix."""
    rows = model_rows(spark, data_dir)
    return _terms(rows, lambda r: linear.lasso(linear.fit_gram(r, DESCRIPTORS, "y"), DESCRIPTORS, 0.01))


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net regression of log IC50 (alpha 0.1, l1 ratio 0.5)."""
    rows = model_rows(spark, data_dir)
    return _terms(rows, lambda r: linear.elastic_net(linear.fit_gram(r, DESCRIPTORS, "y"), DESCRIPTORS, 0.1, 0.5))


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-penalised logistic regression (C 1, free intercept) of the IC50-above-median label, by Newton steps."""
    rows = model_rows(spark, data_dir)
    return _terms(rows, lambda r: linear.logistic_l2(r, DESCRIPTORS, "label", 1.0))


def _split(spark: SparkSession, data_dir: str):
    rows = model_rows(spark, data_dir)
    return modulo_test_rows(rows)


def _mllib_scores(model, train: DataFrame, test: DataFrame, label: str) -> tuple:
    """The fitted model and the scored test rows. Without training rows: None, and NULL for each score."""
    if train.isEmpty():
        return None, test.withColumn("prediction", F.lit(None).cast("double"))
    fitted = model.setLabelCol(label).fit(trees.assemble(train, DESCRIPTORS))
    return fitted, fitted.transform(trees.assemble(test, DESCRIPTORS))


def _boosted(train: DataFrame, test: DataFrame, label: str, **options) -> DataFrame:
    x = feature_array(DESCRIPTORS).alias("x")
    [model] = fit_boosted_trees(train.select(label, x), [BoostedTrees(**options)], label)
    return boosted_scores(test.select(KEY, x), model)


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bootstrapped regression trees of depth ≤ 10, all features per split, seed 42; held-out predictions."""
    train, test = _split(spark, data_dir)
    _, scored = _mllib_scores(trees.random_forest_regressor(100, 10), train, test, "y")
    return scored.select(KEY, "prediction")


def gradient_boosting_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-error boosting from the mean, 100 trees of depth 3, learning rate 0.1; held-out predictions."""
    train, test = _split(spark, data_dir)
    return _boosted(train, test, "y").select(KEY, "prediction")


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the random-forest regressor's six features, ranked (ties by descriptor order)."""
    train, test = _split(spark, data_dir)
    fitted, _ = _mllib_scores(trees.random_forest_regressor(100, 10), train, test, "y")
    imp = fitted.featureImportances.toArray() if fitted else []
    order = sorted(range(len(imp)), key=lambda i: (-imp[i], i))
    out = [(DESCRIPTORS[i], float(imp[i]), r + 1) for r, i in enumerate(order)]
    return spark.createDataFrame(out, "feature string, importance double, rank int")


def random_forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bootstrapped Gini trees without depth limit, sqrt(d) features per split, seed 42; held-out scores."""
    train, test = _split(spark, data_dir)
    scored = random_forest_scores(train, test, DESCRIPTORS, "label", KEY).where("probability IS NOT NULL")
    return scored.select(KEY, "probability", F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("predicted"))


def gradient_boosting_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-loss boosting from the log-odds, 100 trees of depth 3, learning rate 0.1; held-out scores."""
    train, test = _split(spark, data_dir)
    scored = _boosted(train, test, "label", log_loss=True)
    return scored.select(KEY, F.col("prediction").alias("probability"), F.when(F.col("prediction") > 0.5, 1).otherwise(0).alias("predicted"))


def extra_trees_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 extremely randomised trees, no bootstrap, no depth limit, sqrt(d) features per node; held-out scores."""
    train, test = _split(spark, data_dir)
    scored = extra_trees_scores(train, test, DESCRIPTORS, "label", KEY)
    return scored.select(KEY, "probability", F.when(F.col("probability") > 0.5, 1).otherwise(0).alias("predicted"))


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance-weighted 5-nearest-neighbour regression of log IC50 (Euclidean, ties by smaller key)."""
    train, test = _split(spark, data_dir)
    nb = neighbors.nearest(train, test, DESCRIPTORS, 5, label="y")
    return neighbors.knn_regression(nb, weights="distance").select(KEY, "prediction")


def knn_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform 5-nearest-neighbour vote for the IC50-above-median label."""
    train, test = _split(spark, data_dir)
    nb = neighbors.nearest(train, test, DESCRIPTORS, 5, label="label")
    return neighbors.knn_classification(nb, weights="uniform").select(KEY, "probability", "predicted")


def svr_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epsilon-insensitive SVR of log IC50 (C 10, epsilon 0.1, RBF kernel via random Fourier features)."""
    train, test = _split(spark, data_dir)
    model = svr.fit_svr(train, DESCRIPTORS, "y", c=10.0, epsilon=0.1, kernel="rbf")
    return model.predict(test)
