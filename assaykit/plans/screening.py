"""Jobs for the people who run the screen: what became of the measurements, and which compounds are worth a look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assaykit.operators import activity, cleaning
from assaykit.sources.tables import read_compounds


def compound_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity record per compound from its repeated measurements, with the selective compounds flagged."""
    return activity.compound_activity(read_compounds(spark, data_dir))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many measurements each rule of the three cleanings removes."""
    return cleaning.cleaning_report(read_compounds(spark, data_dir))
