"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaykit.llm.corpus import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """From edges ``(a, b)``, one row ``(node, component)`` per node that isn't the smallest of its component.

    Large-star links each node's larger neighbours to its smallest one, small-star its smaller neighbours. Every step
    keeps the components and never adds edges, so a node with very many neighbours costs no more than its edges. They
    alternate until nothing changes, when each node hangs on the smallest of its component. Loops, repeated and
    reversed edges don't matter.
    """
    a, b = F.col("a"), F.col("b")
    stars = saved(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    print_of = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    state = stars.agg(*print_of).first()
    while True:
        both = stars.union(stars.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b"))
        large = larger.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a").select(F.explode(F.array(a, b)).alias("a"), F.col("least").alias("b"))
        stars = saved(smaller.where(a != b).distinct(), "components")
        before, state = state, stars.agg(*print_of).first()
        if state == before:
            return stars.select(a.alias("node"), b.alias("component"))
