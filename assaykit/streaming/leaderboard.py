"""A model leaderboard kept current while scored rows stream in.

The stream deduplicates on ``prediction_id`` with Spark's stateful ``dropDuplicates`` (seen ids live in the
checkpointed state store, so a copy that arrives much later is still dropped, and no watermark drops late rows).
Each micro-batch is reduced to small mergeable increments, written idempotently under its batch id:

- per (task, model): used and skipped rows, absolute and squared error sums, the label's count, mean and centred
  sum of squares (merged with Chan's formula), and correct classifications;
- per (task, model, score): positive and negative counts, from which ROC area and average precision follow.

A restart resumes from the checkpoint: batches already committed are not replayed, and a replayed batch writes a
new attempt of which only one is read, so no row is counted twice or lost. The leaderboard is an aggregate over the increments, whose
size is bounded by the number of models and distinct scores, not by the number of rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.operators import evaluation
from assaykit.session import state_dir
from assaykit.sources.tables import table_path

GROUP = ["task", "model"]
#: Bytes of files that a batch takes together.
BATCH_SIZE = 256 << 20


def _increments(batch: DataFrame, batch_id: int, folder: str) -> None:
    used = evaluation.is_used()
    err = F.when(used, F.col("actual") - F.col("predicted"))
    y = F.when(used, F.col("actual"))
    groups = batch.groupBy(*GROUP).agg(
        F.max("params").alias("params"),
        F.count_if(used).cast("bigint").alias("used"),
        F.count_if(~used).cast("bigint").alias("skipped"),
        F.sum(F.abs(err)).alias("sae"),
        F.sum(err * err).alias("sse"),
        F.avg(y).alias("mean_y"),
        (F.var_pop(y) * F.count(y)).alias("m2_y"),
        F.sum(F.when(used, (F.col("predicted") == F.col("actual")).cast("int"))).cast("bigint").alias("correct"),
    )
    scores = (
        batch.where(used & F.col("task").isin(list(evaluation.CLASSIFICATION_TASKS)) & F.col("score").isNotNull() & ~F.isnan("score"))
        .groupBy(*GROUP, "score")
        .agg(
            F.sum(F.when(F.col("actual") == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col("actual") == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
        )
    )
    # Each attempt at a batch writes a new folder and, once complete, a marker; readers use one marked attempt
    # per batch, so a replayed batch never counts twice and nothing already written is ever removed.
    attempt = uuid.uuid4().hex
    for name, df in (("groups", groups), ("scores", scores)):
        df.write.mode("errorifexists").parquet(f"{folder}/{name}/batch_id={batch_id}/attempt={attempt}")
    spark = batch.sparkSession
    spark.createDataFrame([(True,)], "complete boolean").write.mode("errorifexists").parquet(
        f"{folder}/done/batch_id={batch_id}/attempt={attempt}"
    )


def _committed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Rows of ``name`` from exactly one completed attempt per batch."""
    done = spark.read.parquet(f"{folder}/done").select("batch_id", "attempt")
    chosen = done.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(f"{folder}/{name}").join(F.broadcast(chosen), ["batch_id", "attempt"])


def leaderboard_from_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the increments into one leaderboard row per (task, model)."""
    g = _committed(spark, folder, "groups")
    totals = g.groupBy(*GROUP).agg(
        F.max("params").alias("params"),
        F.sum("used").alias("rows"),
        F.sum("skipped").alias("skipped"),
        F.sum("sse").alias("sse"),
        (F.sum(F.col("used") * F.col("mean_y")) / F.sum("used")).alias("mean_all"),
        F.sum("correct").alias("correct"),
    )
    sst = g.join(totals.select(*GROUP, "mean_all"), GROUP).groupBy(*GROUP).agg(
        F.sum(F.coalesce(F.col("m2_y"), F.lit(0.0)) + F.col("used") * (F.col("mean_y") - F.col("mean_all")) ** 2).alias("sst")
    )
    merged = totals.join(sst, GROUP, "left")
    r2 = F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).when(F.col("sse") == 0, 1.0).otherwise(0.0)
    per_score = _committed(spark, folder, "scores").groupBy(*GROUP, "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    points = evaluation.points_from_counts(per_score)
    cls = evaluation.roc_auc(points).select(*GROUP, "roc_auc").join(evaluation.average_precision(points), GROUP, "full")
    is_reg = F.col("task").isin(list(evaluation.REGRESSION_TASKS))
    is_cls = F.col("task").isin(list(evaluation.CLASSIFICATION_TASKS))
    return merged.join(cls, GROUP, "left").select(
        *GROUP,
        "params",
        F.col("rows").cast("bigint"),
        F.col("skipped").cast("bigint"),
        F.when(is_reg & (F.col("rows") > 0), r2).alias("r2"),
        F.when(is_reg & (F.col("rows") > 0), F.sqrt(F.col("sse") / F.col("rows"))).alias("rmse"),
        F.when(is_cls & (F.col("rows") > 0), F.col("correct") / F.col("rows")).alias("accuracy"),
        F.when(is_cls, F.col("roc_auc")).alias("roc_auc"),
        F.when(is_cls, F.col("average_precision")).alias("average_precision"),
    )


def run_stream(spark: SparkSession, source: str, state: str, files_per_trigger: int | None = 1) -> None:
    """Process the files of the table at ``source``, a file or a folder, that ``state`` doesn't know yet, and stop.

    Each batch adds its increments and publishes the leaderboard so far under ``<state>/leaderboard/batch_id=…``. A batch
    has a fixed cost, so without ``files_per_trigger`` files are taken together up to ``BATCH_SIZE``.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _increments(batch, batch_id, f"{state}/increments")
        finally:
            batch.unpersist()
        board = leaderboard_from_increments(batch.sparkSession, f"{state}/increments")
        board.write.mode("errorifexists").parquet(f"{state}/leaderboard/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    table = spark.read.parquet(source)
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(table.schema).option(*limit)
    folder, _, name = source.rstrip("/").rpartition("/")
    row = table.select("_metadata.file_name").first()
    if row is not None and row["file_name"] == name:
        # Streams watch folders; a table in one file is the only file of that name in its folder.
        rows = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        rows = reader.parquet(source)
    query = (
        rows.dropDuplicates(["prediction_id"])
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_model_leaderboard(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Leaderboard of the scored rows read as a stream.

    ``state`` defaults to a folder that belongs to the source, so a later application resumes where this one stopped.
    """
    source = table_path(data_dir, "holdout_predictions")
    state = state or state_dir(spark, f"stream_model_leaderboard/{hashlib.sha1(source.encode()).hexdigest()[:16]}")
    run_stream(spark, source, state, files_per_trigger=None)
    return leaderboard_from_increments(spark, f"{state}/increments")
