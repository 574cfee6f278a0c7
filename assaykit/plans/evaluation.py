"""Evaluation jobs over the scored hold-out rows (``holdout_predictions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaykit.operators import evaluation
from assaykit.sources.tables import read_predictions


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R² per regression task and model, on the log scale."""
    return evaluation.regression_metrics(read_predictions(spark, data_dir))


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual per hold-out regression row, with each model's joint value range."""
    return evaluation.residuals(read_predictions(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin residual histogram per regression task and model."""
    return evaluation.residual_histogram(evaluation.residuals(read_predictions(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per classification task and model, all four cells."""
    return evaluation.confusion_matrix(read_predictions(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return evaluation.classification_report(evaluation.confusion_matrix(read_predictions(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per classification task and model."""
    return evaluation.roc_curve(evaluation.score_points(read_predictions(spark, data_dir)))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under the ROC curve per classification task and model."""
    return evaluation.roc_auc(evaluation.score_points(read_predictions(spark, data_dir)))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per classification task and model."""
    return evaluation.pr_curve(evaluation.score_points(read_predictions(spark, data_dir)))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per classification task and model."""
    return evaluation.average_precision(evaluation.score_points(read_predictions(spark, data_dir)))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per task and model with the hold-out metrics of its task kind."""
    return evaluation.leaderboard(read_predictions(spark, data_dir))
