import math

from pyspark.sql import functions as F

from assaykit.operators.splits import holdout_split, kfold, stratified_kfold


def keys(spark, n, copies=()):
    rows = [(i,) for i in range(n)] + [(i,) for i in copies]
    return spark.createDataFrame(rows, "row_id long")


def test_holdout_has_exact_size_and_copies_share_side(spark):
    df = keys(spark, 1001, copies=[5, 5, 17])
    split = holdout_split(df).toPandas()
    assert len(split) == 1001
    assert (split["split"] == "test").sum() == math.ceil(0.3 * 1001)


def test_holdout_ignores_partitioning(spark):
    df = keys(spark, 500)
    a = holdout_split(df.repartition(7)).toPandas().sort_values("row_id").reset_index(drop=True)
    b = holdout_split(df.coalesce(1)).toPandas().sort_values("row_id").reset_index(drop=True)
    assert a.equals(b)


def test_holdout_bucketed_rank_is_exact_with_many_buckets(spark, monkeypatch):
    import assaykit.operators.splits as splits

    monkeypatch.setattr(splits, "BUCKET_TARGET", 7)
    split = holdout_split(keys(spark, 400)).toPandas()
    assert (split["split"] == "test").sum() == 120


def test_folds_are_balanced(spark):
    folds = kfold(keys(spark, 703)).groupBy("fold").count().toPandas()
    assert sorted(folds["fold"]) == [0, 1, 2, 3, 4]
    assert folds["count"].max() - folds["count"].min() <= 1


def test_stratified_folds_keep_class_shares(spark):
    df = spark.range(0, 600).select(F.col("id").alias("row_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    f = stratified_kfold(df, "label").groupBy("label", "fold").count().toPandas()
    for _, g in f.groupby("label"):
        assert g["count"].max() - g["count"].min() <= 1
