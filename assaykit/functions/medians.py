"""Exact medians of many groups at once, however unequal their sizes.

A window over whole groups would put the largest one into a single task. Here equal values are counted first. Running
totals over value ranges then tell which range of each group holds its middle, and only that range is ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaykit.functions.columns import stack_columns


def _value_range(value: Column) -> Column:
    """A number that never falls as ``value`` grows, with about a thousand ranges for each factor of 2.7.

    Every step of the computation is monotonic, rounding included.
    """
    return (F.signum(value) * F.floor(F.log1p(F.abs(value) * F.lit(float(2**20))) * 1000)).cast("long")


def grouped_medians(rows: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """One row per ``key`` with the median of each of ``names``, the mean of the two middle values if their number is even.

    Nulls don't count; a group without values has no row, or a null. ``key`` must not be null.
    """
    values = stack_columns(rows, names, keep=[key]).where("value IS NOT NULL")
    counts = values.groupBy(key, "column", "value").agg(F.count("*").alias("n")).withColumn("range", _value_range(F.col("value")))
    group, in_range = [key, "column"], [key, "column", "range"]
    ranges = counts.groupBy(*in_range).agg(F.sum("n").alias("in_range"))
    upto = F.sum("in_range").over(Window.partitionBy(*group).orderBy("range"))
    ranges = ranges.withColumn("upto", upto).withColumn("total", F.sum("in_range").over(Window.partitionBy(*group)))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    before = F.col("upto") - F.col("in_range")
    middle = ranges.where((F.col("upto") >= low) & (before < high)).select(*in_range, before.alias("before"), low.alias("low"), high.alias("high"))
    place = F.col("before") + F.sum("n").over(Window.partitionBy(*in_range).orderBy("value"))
    ordered = counts.join(middle, in_range).withColumn("place", place)

    def value_at(rank: str) -> Column:
        return F.max(F.when((F.col("place") - F.col("n") < F.col(rank)) & (F.col("place") >= F.col(rank)), F.col("value")))

    found = ordered.groupBy(*group).agg(((value_at("low") + value_at("high")) / 2).alias("median"))
    return found.groupBy(key).agg(*[F.max(F.when(F.col("column") == name, F.col("median"))).alias(name) for name in names])
