"""Reproducible hold-out splits and cross-validation folds.

Every assignment is a fixed function of a seed and the row key: rows are ordered by a key hash (ties by key), so
the split does not depend on partitioning, file order or cluster size, and copies of a row share its side. Exact
sizes need exact ranks; ranks are computed in hash-range buckets (counts per bucket are small, their offsets are
broadcast, and each window sorts one bucket), so no task ever sorts a whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaykit.functions.hashing import key_hash

SEED = 42
TEST_SIZE = 0.3
FOLDS = 5
# Target number of keys per hash bucket of the bucketed rank.
BUCKET_TARGET = 50_000


def hash_rank(keys: DataFrame, key: str, seed, partition_cols: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Add ``out``: the 0-based rank of each distinct key by ``(hash(seed, key), key)`` within its partition."""
    parts = list(partition_cols)
    n = keys.count()
    bits = min(20, max(0, math.ceil(math.log2(max(n, 1) / BUCKET_TARGET)))) if n else 0
    hashed = keys.withColumn("__h", key_hash(key, seed)).withColumn(
        "__b", F.shiftright(F.col("__h"), 32 - bits).cast("int") if bits else F.lit(0)
    )
    counts = hashed.groupBy(*parts, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*parts).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    inner = Window.partitionBy(*parts, "__b").orderBy("__h", key)
    return (
        hashed.join(F.broadcast(offsets), [*parts, "__b"])
        .withColumn(out, (F.row_number().over(inner) - 1 + F.col("__off")).cast("long"))
        .drop("__h", "__b", "__off")
    )


def holdout_split(rows: DataFrame, key: str = "row_id", test_size: float = TEST_SIZE, seed=SEED) -> DataFrame:
    """One row per distinct key: ``split`` is 'test' for exactly ``ceil(test_size · n)`` keys, else 'train'."""
    keys = rows.select(key).distinct()
    n = keys.count()
    n_test = math.ceil(test_size * n)
    ranked = hash_rank(keys, key, seed)
    return ranked.select(key, F.when(F.col("rank") < n_test, "test").otherwise("train").alias("split"))


def kfold(train_keys: DataFrame, key: str = "row_id", k: int = FOLDS, seed=SEED) -> DataFrame:
    """``fold`` in 0..k-1 for each distinct key; fold sizes differ by at most one."""
    keys = train_keys.select(key).distinct()
    ranked = hash_rank(keys, key, f"{seed}:fold")
    return ranked.select(key, (F.col("rank") % k).cast("int").alias("fold"))


def stratified_kfold(train_keys: DataFrame, label: str, key: str = "row_id", k: int = FOLDS, seed=SEED) -> DataFrame:
    """``fold`` in 0..k-1 per distinct key, ranked within its label, so each fold keeps the class shares."""
    keys = train_keys.select(key, label).distinct()
    ranked = hash_rank(keys, key, f"{seed}:fold", [label])
    return ranked.select(key, F.col(label).alias("label"), (F.col("rank") % k).cast("int").alias("fold"))


def modulo_test_rows(rows: DataFrame, key: str = "row_id", modulus: int = 10, below: int = 3) -> tuple[DataFrame, DataFrame]:
    """A fixed split for single-model jobs: test rows are those with ``key mod modulus < below``."""
    test = F.pmod(F.col(key), F.lit(modulus)) < below
    return rows.where(~test), rows.where(test)
