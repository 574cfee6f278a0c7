"""Row cleaning and target labels.

Gaps are NULL (see ``sources.tables``). Ratios use ``try_divide``: a zero IC50 gives a NULL selectivity index,
which then fails the ``SI < bound`` filter just as an infinite ratio would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaykit.functions.columns import balanced_sum, col
from assaykit.functions.quantiles import approx_column_quantiles, column_quantiles
from assaykit.operators.features import base_features, log1p_or_null
from assaykit.session import checkpoint_dir
from assaykit.sources.tables import KEY, TARGETS, numeric_table

# Upper bounds of the standard cleaning: an IC50 of 1001 mM or more is an inactive compound, and a selectivity
# index of 1001 or more is an artefact of a tiny IC50.
STANDARD_BOUNDS = {"IC50": 1001.0, "SI": 1001.0}
# Stricter bounds of the outlier-averse variant.
STRICT_BOUNDS = {"IC50": 400.0, "CC50": 1500.0, "SI": 60.0}
# Bounds used by the exploratory profile after its quantile trim.
PROFILE_BOUNDS = {"IC50": 1000.0, "SI": 1000.0}
PROFILE_TRIM_QUANTILE = 0.99
# Columns whose square root is a feature: a negative value leaves a gap there.
ROOT_COLUMNS = ("MolWt", "LabuteASA", "TPSA", "NumRotatableBonds")
LABELS = ("ic50_above_median", "cc50_above_median", "si_above_median", "si_above_8")
# Selectivity threshold of the fixed-threshold classification task.
SI_THRESHOLD = 8.0


def drop_missing(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Remove rows with a NULL (or NaN) in any of ``names`` (default: every column)."""
    return df.na.drop("any", subset=list(names) if names else None)


def filter_below(df: DataFrame, name: str, bound: float) -> DataFrame:
    """Keep rows strictly below ``bound`` in column ``name`` (NULL fails)."""
    return df.where(col(name) < F.lit(bound))


def ratio_target(df: DataFrame, num: str = "CC50", den: str = "IC50", out: str = "SI", eps: float = 0.0) -> DataFrame:
    """Overwrite ``out`` with ``num / (den + eps)``; NULL where the divisor is 0."""
    divisor = col(den).cast("double") + F.lit(eps) if eps else col(den).cast("double")
    return df.withColumn(out, F.try_divide(col(num).cast("double"), divisor))


def log_target(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """``log1p`` of a target, in place or as a new column."""
    return df.withColumn(out or name, log1p_or_null(col(name)))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """The numeric table (key, targets, descriptors) without rows that have a gap in any column."""
    return drop_missing(numeric_table(df))


def _standard_chain(df: DataFrame, bounds: dict[str, float]) -> DataFrame:
    df = drop_missing(base_features(numeric_table(df)))
    for name in ("IC50", "CC50"):
        if name in bounds:
            df = filter_below(df, name, bounds[name])
    df = ratio_target(df)
    return filter_below(df, "SI", bounds["SI"])


def clean_standard(df: DataFrame) -> DataFrame:
    """Standard cleaning run before every model.

    Base features (fitted on all rows) → drop rows with any gap → ``IC50 < 1001`` → recompute
    ``SI = CC50 / IC50`` → ``SI < 1001``. The key ``row_id`` is kept but is never a feature.
    """
    return _standard_chain(df, STANDARD_BOUNDS)


def clean_strict(df: DataFrame) -> DataFrame:
    """As ``clean_standard`` with ``IC50 < 400``, ``CC50 < 1500`` and ``SI < 60``."""
    return _standard_chain(df, STRICT_BOUNDS)


def trim_upper_quantile(df: DataFrame, names: Sequence[str], q: float = PROFILE_TRIM_QUANTILE) -> DataFrame:
    """For each column in turn, keep rows whose value is at most its ``q`` quantile over the surviving rows.

    The passes are sequential on purpose: each quantile is taken after the previous column's trim.
    """
    for name in names:
        bound = column_quantiles(df, [name], [q])[name][0]
        if bound is None:
            continue
        df = df.where(col(name) <= F.lit(bound))
    return df


def clean_for_profile(df: DataFrame) -> DataFrame:
    """Cleaning of the exploratory profile, with log targets added.

    Drop incomplete rows → trim IC50, CC50 and SI at their 0.99 quantiles in turn → ``IC50 < 1000`` →
    recompute SI → ``SI < 1000`` → ``log_IC50``, ``log_CC50``, ``log_SI``. No base features are derived.
    """
    df = trim_upper_quantile(drop_incomplete_rows(df), TARGETS)
    df = filter_below(df, "IC50", PROFILE_BOUNDS["IC50"])
    df = filter_below(ratio_target(df), "SI", PROFILE_BOUNDS["SI"])
    return df.withColumns({f"log_{t}": log1p_or_null(col(t)) for t in TARGETS})


def label_above(df: DataFrame, name: str, threshold: float, out: str) -> DataFrame:
    """``out`` = 1 when ``name`` is strictly above ``threshold``, else 0."""
    return df.withColumn(out, F.when(col(name) > F.lit(threshold), 1).otherwise(0))


def label_above_median(df: DataFrame, name: str, out: str, approximate: bool = False) -> DataFrame:
    """``out`` = 1 when ``name`` is strictly above its median over all rows of ``df``, else 0."""
    median = median_of(df, name, approximate)
    return label_above(df, name, median, out)


def median_of(df: DataFrame, name: str, approximate: bool = False) -> float:
    if approximate:
        return approx_column_quantiles(df, [name], [0.5], accuracy=1_000_000)[name][0]
    return column_quantiles(df, [name], [0.5])[name][0]


def target_labels(clean: DataFrame, approximate: bool = False) -> DataFrame:
    """The four classification labels of standard-cleaned rows, one output row per input row."""
    probs = [0.5]
    if approximate:
        medians = approx_column_quantiles(clean, list(TARGETS), probs, accuracy=1_000_000)
    else:
        medians = column_quantiles(clean, list(TARGETS), probs)
    out = clean.select(KEY, *TARGETS)
    for name, label in zip(TARGETS, LABELS[:3]):
        out = label_above(out, name, medians[name][0], label)
    return label_above(out, "SI", SI_THRESHOLD, "si_above_8")


def class_balance(labelled: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Row count per (label, class), both classes present for every label (0 when empty)."""
    long = labelled.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("int").alias("class")) for c in labels])).alias("kv")
    ).select("kv.label", "kv.class")
    counts = long.groupBy("label", "class").agg(F.count(F.lit(1)).alias("rows"))
    grid = labelled.sparkSession.createDataFrame(
        [(c, k) for c in labels for k in (0, 1)], "label string, class int"
    )
    return (
        grid.join(counts, ["label", "class"], "left")
        .select("label", "class", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
    )


def _rule_counts(rows: DataFrame, rules: dict[str, Column]) -> list[tuple[str, int, int]]:
    """Each rule with the rows that it meets and those that it leaves, when the rules apply one after the other."""
    passed, kept = F.lit(True), []
    for rule in rules.values():
        passed = passed & F.coalesce(rule, F.lit(False))
        kept.append(F.count_if(passed))
    left = rows.agg(F.count("*"), *kept).first()
    return [(rule, left[k], left[k + 1]) for k, rule in enumerate(rules)]


def cleaning_report(df: DataFrame) -> DataFrame:
    """How many rows each rule of the standard, strict and profile cleaning removes, in the order of the rules.

    Only the few columns that the rules need are kept from the wide table; a gap anywhere in it makes a row incomplete.
    """
    table = numeric_table(df)
    whole = balanced_sum([col(c).cast("double") for c in table.columns]).isNotNull()
    rooted = F.least(*[col(c).cast("double") for c in ROOT_COLUMNS]) >= 0
    ratio = F.try_divide(col("CC50"), col("IC50"))
    checkpoint_dir(df.sparkSession)
    rows = table.select(*TARGETS, ratio.alias("ratio"), whole.alias("whole"), (whole & rooted).alias("complete")).checkpoint(eager=True)

    def bounded(bounds: dict[str, float]) -> dict[str, Column]:
        return {f"{name} < {bound:.0f}": F.col("ratio" if name == "SI" else name) < bound for name, bound in bounds.items()}

    trims, trimmed = {"complete": F.col("whole")}, rows.where("whole")
    for name in TARGETS:
        bound = column_quantiles(trimmed, [name], [PROFILE_TRIM_QUANTILE])[name][0]
        trims[f"{name} <= q99"] = F.col(name) <= F.lit(bound).cast("double")
        trimmed = trimmed.where(trims[f"{name} <= q99"])
    cleanings = {
        "standard": {"complete": F.col("complete"), **bounded(STANDARD_BOUNDS)},
        "strict": {"complete": F.col("complete"), **bounded(STRICT_BOUNDS)},
        "profile": {**trims, **bounded(PROFILE_BOUNDS)},
    }
    report = [
        (cleaning, step, rule, before, before - left, left)
        for cleaning, rules in cleanings.items()
        for step, (rule, before, left) in enumerate(_rule_counts(rows, rules), 1)
    ]
    return df.sparkSession.createDataFrame(report, "cleaning string, step int, rule string, rows_in long, removed long, rows_left long")
