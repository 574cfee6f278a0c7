"""Measurements of one compound combined into a record of its activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaykit.functions.medians import grouped_medians
from assaykit.operators.cleaning import SI_THRESHOLD, STANDARD_BOUNDS
from assaykit.sources.tables import COMPOUND_ID, KEY


def compound_activity(measurements: DataFrame) -> DataFrame:
    """One row per compound: how often it was measured, its medians, and whether it is selective.

    Expects normalised compound ids; rows without one are left out. Copies of a measurement count once. The medians of
    IC50, CC50 and their ratio are those of usable measurements, which have both concentrations and pass the bounds of the
    standard cleaning. A compound without any has nulls there.
    """
    ratio = F.try_divide("CC50", "IC50")
    usable = (F.col("IC50") < STANDARD_BOUNDS["IC50"]) & (ratio < STANDARD_BOUNDS["SI"])
    named = measurements.where(F.col(COMPOUND_ID) != "").select(COMPOUND_ID, KEY, "IC50", "CC50").distinct()
    rows = named.select(COMPOUND_ID, *[F.when(usable, value).alias(name) for name, value in (("ic50", F.col("IC50")), ("cc50", F.col("CC50")), ("si", ratio))])
    counts = rows.groupBy(COMPOUND_ID).agg(
        F.count("*").alias("measurements"), F.count("si").alias("usable"), F.avg((F.col("si") > SI_THRESHOLD).cast("double")).alias("selective_share")
    )
    medians = grouped_medians(rows, COMPOUND_ID, ["ic50", "cc50", "si"])
    selective = (F.col("si") > SI_THRESHOLD).cast("int").alias("selective")
    return counts.join(medians, COMPOUND_ID, "left").select(COMPOUND_ID, "measurements", "usable", "ic50", "cc50", "si", "selective_share", selective)
