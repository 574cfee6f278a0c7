"""Split jobs: the 70/30 hold-out split and the (stratified) cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.operators import cleaning, features
from assaykit.operators.splits import holdout_split as split_rows
from assaykit.operators.splits import kfold, stratified_kfold
from assaykit.plans.selection import labelled_classification_rows
from assaykit.sources.tables import KEY, read_compounds


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70% training and 30% test rows of standard-cleaned measurements, by a seeded key hash."""
    return split_rows(cleaning.clean_standard(read_compounds(spark, data_dir)).select(KEY))


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near-equal folds of the regression training rows."""
    split = holdout_split(spark, data_dir)
    return kfold(split.where(F.col("split") == "train"))


def stratified_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 split of the labelled IC50 classification rows, then five folds keeping class shares."""
    clean = cleaning.clean_standard(read_compounds(spark, data_dir))
    rows = labelled_classification_rows(clean, features.recipe_ic50_classification, "IC50")
    split = split_rows(rows.select(KEY))
    train = rows.select(KEY, "label").join(split.where(F.col("split") == "train"), KEY, "left_semi")
    return stratified_kfold(train, "label")
