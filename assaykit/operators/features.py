"""Feature derivation for the descriptor table.

Each operator takes a DataFrame and returns one with columns added or replaced in place (``withColumns`` keeps a
replaced column at its position, and column order matters to order-dependent feature selection). Operators only
touch columns that exist, and name matching is case-sensitive and done in Python.

The recipes at the bottom chain the operators for the seven prediction tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaykit.functions.columns import (
    balanced_sum,
    col,
    containing,
    null_as_zero_sum,
    present,
    row_sum_and_std,
    with_prefix,
)
from assaykit.functions.moments import pair_moments

# Descriptors that get log1p and square-root companions in the base feature set.
LOG_SQRT_COLUMNS = ("MolWt", "LabuteASA", "TPSA", "NumRotatableBonds")
# Fragment groups of the totals: nitro and amine counts.
NITRO_FRAGMENTS = ("fr_nitro", "fr_nitro_arom", "fr_nitro_arom_nonortho")
AMINE_FRAGMENTS = ("fr_NH0", "fr_NH1", "fr_NH2")
FRAGMENT_PREFIX = "fr_"
# Offset added to the molecular weight before dividing by it in the interaction features.
WEIGHT_EPSILON = 1e-6


def log1p_or_null(c):
    """log(1 + x); NULL at or below −1, where the logarithm is undefined."""
    return F.log1p(c.cast("double"))


def add_log_sqrt(df: DataFrame, names: Sequence[str] = LOG_SQRT_COLUMNS) -> DataFrame:
    """``log_c = log1p(c)`` and ``sqrt_c = sqrt(c)`` for each present column (sqrt is NULL below 0)."""
    new = {}
    for c in names:
        if c in df.columns:
            x = col(c).cast("double")
            new[f"log_{c}"] = log1p_or_null(x)
            new[f"sqrt_{c}"] = F.when(x >= 0, F.sqrt(x))
    return df.withColumns(new) if new else df


def add_logs(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``log_c = log1p(c)`` for each present column."""
    new = {f"log_{c}": log1p_or_null(col(c)) for c in names if c in df.columns}
    return df.withColumns(new) if new else df


def _ratio(num: str, den: str, offset: float):
    return F.try_divide(col(num).cast("double"), col(den).cast("double") + F.lit(offset))


def add_ratios(df: DataFrame, offset: float = 1.0) -> DataFrame:
    """Lipophilicity per weight, donor/acceptor ratio and ring density, each when both inputs exist."""
    specs = [
        ("LogP_per_weight", "MolLogP", "MolWt"),
        ("H_don_acc_ratio", "NumHDonors", "NumHAcceptors"),
        ("Ring_density", "RingCount", "HeavyAtomCount"),
    ]
    new = {out: _ratio(a, b, offset) for out, a, b in specs if a in df.columns and b in df.columns}
    return df.withColumns(new) if new else df


def add_group_totals(df: DataFrame) -> DataFrame:
    """Nitro, amine and overall fragment totals, in that order; missing counts as 0, empty groups skipped.

    The overall total sums every ``fr_*`` column present when it is computed, so it includes the nitro and
    amine totals added just before it.
    """
    nitro = present(df.columns, NITRO_FRAGMENTS)
    if nitro:
        df = df.withColumn("fr_nitro_total", null_as_zero_sum(nitro))
    amine = present(df.columns, AMINE_FRAGMENTS)
    if amine:
        df = df.withColumn("fr_amine_total", null_as_zero_sum(amine))
    fragments = with_prefix(df.columns, FRAGMENT_PREFIX)
    if fragments:
        df = df.withColumn("fr_total", null_as_zero_sum(fragments))
    return df


def fit_block_components(df: DataFrame, names: Sequence[str], k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Mean and the top-``k`` principal axes of a block whose gaps count as 0.

    Axes are unit eigenvectors of the sample covariance in descending eigenvalue order, each signed so that its
    largest-magnitude loading is positive.
    """
    filled = df.select([F.coalesce(col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
    moments = pair_moments(filled, names)
    cov = moments.covariance(ddof=1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    axes = vectors[:, order].T
    for i in range(axes.shape[0]):
        if axes[i, np.argmax(np.abs(axes[i]))] < 0:
            axes[i] = -axes[i]
    return moments.means(), axes


def project(names: Sequence[str], mean: np.ndarray, axes: np.ndarray, fill_zero: bool = True):
    """Column expressions of the scores ``(x − mean) · axis`` for each axis."""
    out = []
    for axis in axes:
        terms = []
        for c, m, w in zip(names, mean, axis):
            x = col(c).cast("double")
            if fill_zero:
                x = F.coalesce(x, F.lit(0.0))
            terms.append((x - F.lit(float(m))) * F.lit(float(w)))
        out.append(balanced_sum(terms))
    return out


def add_block_pca(df: DataFrame, prefix: str = "PEOE_VSA", k: int = 2, min_columns: int = 3) -> DataFrame:
    """Append ``{prefix}_PC1 … _PC{k}``: scores on the block's principal axes, fitted on all rows of ``df``."""
    names = with_prefix(df.columns, prefix)
    if len(names) < min_columns:
        return df
    mean, axes = fit_block_components(df, names, k)
    scores = project(names, mean, axes)
    return df.withColumns({f"{prefix}_PC{i + 1}": s for i, s in enumerate(scores)})


def add_interactions(df: DataFrame) -> DataFrame:
    """Weight × polar surface, and lipophilicity per weight with a tiny offset (replacing the +1 version)."""
    new = {}
    if "MolWt" in df.columns and "TPSA" in df.columns:
        new["MolWt_x_TPSA"] = col("MolWt").cast("double") * col("TPSA").cast("double")
    if "MolLogP" in df.columns and "MolWt" in df.columns:
        new["LogP_per_weight"] = _ratio("MolLogP", "MolWt", WEIGHT_EPSILON)
    return df.withColumns(new) if new else df


def add_normalized(df: DataFrame) -> DataFrame:
    """Ring and acceptor counts per unit of molecular weight; only the weight's presence is checked."""
    if "MolWt" not in df.columns:
        return df
    return df.withColumns(
        {
            "NumRings_per_weight": _ratio("RingCount", "MolWt", WEIGHT_EPSILON),
            "NumHAcceptors_per_weight": _ratio("NumHAcceptors", "MolWt", WEIGHT_EPSILON),
        }
    )


def add_fragment_totals(df: DataFrame) -> DataFrame:
    """Overall, nitro, amine, aromatic and halogen fragment totals, in that order (empty groups give 0).

    Each total sums the matching columns present at the moment it is computed; the aromatic group is every name
    containing lower-case ``arom`` and the halogen group every name containing ``halogen``.
    """
    df = df.withColumn("fr_total", null_as_zero_sum(with_prefix(df.columns, FRAGMENT_PREFIX)))
    df = df.withColumn("fr_nitro_total", null_as_zero_sum(present(df.columns, NITRO_FRAGMENTS)))
    df = df.withColumn("fr_amine_total", null_as_zero_sum(present(df.columns, AMINE_FRAGMENTS)))
    df = df.withColumn("fr_aromatic_total", null_as_zero_sum(containing(df.columns, "arom")))
    df = df.withColumn("fr_halogen_total", null_as_zero_sum(containing(df.columns, "halogen")))
    return df


def add_block_stats(df: DataFrame, prefix: str) -> DataFrame:
    """Row-wise ``{prefix}_sum`` and sample ``{prefix}_std`` over the block, skipping gaps."""
    names = with_prefix(df.columns, prefix)
    if not names:
        return df
    total, std = row_sum_and_std(names)
    return df.withColumns({f"{prefix}_sum": total, f"{prefix}_std": std})


def add_presence_flags(df: DataFrame) -> DataFrame:
    """``{c}_bin`` = 1 when fragment count ``c`` is above 0, else 0 (missing gives 0), for every ``fr_*``."""
    names = with_prefix(df.columns, FRAGMENT_PREFIX)
    return df.withColumns({f"{c}_bin": F.when(col(c) > 0, 1).otherwise(0) for c in names})


def base_features(df: DataFrame) -> DataFrame:
    """The shared feature set: logs and roots, ratios, fragment totals and the partial-charge block's components."""
    df = add_log_sqrt(df)
    df = add_ratios(df)
    df = add_group_totals(df)
    return add_block_pca(df)


# Task recipes: applied to standard-cleaned rows. The regression recipes also put the label on the log scale.
REGRESSION_LOGS = ("MolWt", "TPSA", "LabuteASA", "MolLogP")
SI_REGRESSION_LOGS = ("MolWt", "TPSA", "MolLogP", "NumRotatableBonds")
CLASSIFICATION_LOGS = ("MolWt", "TPSA", "MolLogP")
# Offset that keeps the selectivity ratio finite when IC50 is 0.
SI_EPSILON = 1e-8


def recipe_ic50_regression(df: DataFrame) -> DataFrame:
    df = df.withColumn("IC50", log1p_or_null(col("IC50")))
    df = add_normalized(add_interactions(add_logs(df, REGRESSION_LOGS)))
    return add_block_stats(add_fragment_totals(df), "PEOE_VSA")


def recipe_cc50_regression(df: DataFrame) -> DataFrame:
    df = df.withColumn("CC50", log1p_or_null(col("CC50")))
    df = add_normalized(add_interactions(add_logs(df, REGRESSION_LOGS)))
    return add_block_stats(add_fragment_totals(df), "SlogP_VSA")


def recipe_si_regression(df: DataFrame) -> DataFrame:
    ratio = F.try_divide(col("CC50").cast("double"), col("IC50").cast("double") + F.lit(SI_EPSILON))
    df = df.withColumn("SI", log1p_or_null(ratio))
    df = add_fragment_totals(add_interactions(add_logs(df, SI_REGRESSION_LOGS)))
    return add_normalized(add_block_stats(df, "EState_VSA"))


def recipe_ic50_classification(df: DataFrame) -> DataFrame:
    df = add_fragment_totals(add_interactions(add_logs(df, CLASSIFICATION_LOGS)))
    return add_presence_flags(df)


def recipe_cc50_classification(df: DataFrame) -> DataFrame:
    return recipe_ic50_classification(df)


def recipe_si_median_classification(df: DataFrame) -> DataFrame:
    df = add_fragment_totals(add_interactions(add_logs(df, CLASSIFICATION_LOGS)))
    return add_block_stats(df, "PEOE_VSA")


def recipe_si_above_8_classification(df: DataFrame) -> DataFrame:
    df = add_fragment_totals(add_interactions(add_logs(df, CLASSIFICATION_LOGS)))
    return add_block_stats(df, "SlogP_VSA")


def identity_recipe(df: DataFrame) -> DataFrame:
    return df
