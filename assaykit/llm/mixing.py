"""Mix the sources of a corpus to target weights by repeating and thinning documents.

Sizes are words. Each source's share of all words follows its weight, but no source is repeated more than
``max_repeats`` times; what it can't take goes to the others by weight. A document is emitted floor(rate) times, and
once more if a number drawn from a hash of its id lies below a bound, so that reruns agree. In a large source the bound
is the rate's fraction. Where a few long documents make up a source, chance would miss the target by far, so each
source gets the one of several draws, and the bound, whose documents have most nearly the words that are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaykit.llm.corpus import SPACES, read_table, saved

WEIGHTS = (5.0, 2.0, 1.0)
_MAX_BROADCAST_SOURCES = 100_000
#: Steps between 0 and 1 at which the bound of a source's draws may lie.
_STEPS = 4096
#: Draws of which each source uses one.
_DRAWS = 8


def source_rates(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """From ``(source, size)`` rows, per source its ``source_size``, ``target`` and ``rate``.

    Sources sorted by code point, null last, take the weights in turn. A target is the smaller of the cap and the
    source's weight times a common level. Sources reach their caps in the order of cap / weight, so the level is found
    with running sums over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth + 1).cast("int")))
    weighed = weighed.withColumn("cap", max_repeats * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everywhere = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = (F.sum("source_size").over(everywhere) - capped) / left
    reached = weighed.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("cap"))
    common = F.min(F.when(F.col("fits"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everywhere)["level"]
    target = F.least(F.col("cap"), F.coalesce(common, F.lit(0.0)) * F.col("weight"))
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_repeats)), F.col("target") / F.col("source_size")))
    return reached.select("source", "source_size", target.alias("target")).withColumn("rate", F.coalesce(rate, F.lit(0.0)))


def _draw(seed: int, nth: Column, key: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), nth, key), F.lit(1 << 53)) / float(1 << 53)


def draw_bounds(drawn: DataFrame, rates: DataFrame) -> DataFrame:
    """``rates`` with the ``draw`` that each source uses and its ``bound``.

    ``drawn`` has the words ``size`` of each source at each ``step`` of each ``draw``. The words below the bound come as
    near as any step of any draw to the fraction of the source's rate.
    """
    upto = Window.partitionBy("source", "draw").orderBy("step")
    extra = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    steps = drawn.withColumn("upto", F.sum("size").over(upto)).withColumnRenamed("source", "of")
    steps = steps.join(rates, F.col("of").eqNullSafe(F.col("source")))
    miss = F.abs(F.col("upto") - extra)
    nearest = steps.groupBy(*rates.columns).agg(F.min(F.struct(miss.alias("miss"), "draw", "step")).alias("nearest"))
    bound = F.when(F.col("nearest.miss") < extra, (F.col("nearest.step") + 1) / _STEPS).otherwise(0.0)
    return nearest.select(*rates.columns, "nearest.draw", bound.alias("bound"))


def with_copies(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = 3.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``documents`` with a struct column ``__mix``: size, source_size, target and copies of each row.

    A null or empty text has size 0. Null sources form one source. Rows that share an id are repeated alike. A source
    without words has target 0 and no copies.
    """
    size = F.regexp_count(F.coalesce(documents[text_col], F.lit("")), F.lit(f"[^{SPACES}]+")).cast("long")
    key = F.coalesce(documents[id_col].cast("string"), F.lit(""))
    sizes = documents.select(documents[source_col].alias("source"), key.alias("key"), size.alias("size"))
    draws = sizes.select("*", F.explode(F.sequence(F.lit(0), F.lit(_DRAWS - 1))).alias("draw"))
    step = F.floor(_draw(seed, F.col("draw"), F.col("key")) * _STEPS).alias("step")
    drawn = saved(draws.groupBy("source", "draw", step).agg(F.sum("size").alias("size")), "source-draws")
    rates = draw_bounds(drawn, source_rates(drawn.where("draw = 0"), weights, max_repeats))
    rates = saved(rates.select([F.col(c).alias(f"__{c}") for c in rates.columns]), "source-rates")
    if rates.count() <= _MAX_BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    copies = F.floor("__rate") + F.when(_draw(seed, F.col("__draw"), key) < F.col("__bound"), 1).otherwise(0)
    mix = F.struct(size.alias("size"), F.col("__source_size").alias("source_size"), F.col("__target").alias("target"), copies.cast("long").alias("copies"))
    joined = documents.join(rates, documents[source_col].eqNullSafe(F.col("__source")))
    return joined.select(*[documents[c] for c in documents.columns], mix.alias("__mix"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each row of ``documents`` as often as the mix takes it, with its own columns."""
    mixed = with_copies(documents, **options).where("__mix.copies > 0")
    repeated = mixed.withColumn("__mix", F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies").cast("int"))))
    return repeated.drop("__mix")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = with_copies(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    taken = F.col("__mix.copies") * F.col("__mix.size")
    return mixed.select("doc_id", "__mix.size", "__mix.source_size", "__mix.target", taken.alias("taken"))
