"""A quality classifier: boosted trees over counts that describe a whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from assaykit.llm.corpus import ids_and_texts, read_table
from assaykit.llm.text_stats import STATS, text_stats

_FOLDS, _HELD_OUT = 4, 2


def features(texts: list[str]) -> np.ndarray:
    """Shares of words, lines and letters rather than counts, so that a text's length is one feature among others."""
    s = np.array([text_stats(t) for t in texts], float).reshape(-1, len(STATS))
    c = dict(zip(STATS, s.T))
    words, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    letters = np.maximum(c["n_upper"] + c["n_lower"], 1)
    per_word = ("word_chars", "n_symbols", "n_repeat_words", "n_distinct_words", "n_digits", "n_marks", "n_sentence_ends", "n_bars", "n_common_words", "n_adjacent_repeats")
    shares = [c[name] / words for name in per_word]
    others = [np.log1p(c["n_words"]), c["n_dup_lines"] / lines, c["n_words"] / lines, c["n_upper"] / letters, c["n_distinct_words"] / np.sqrt(words), np.log1p(c["max_word_bytes"])]
    return np.column_stack([*shares, *others])


def held_out(doc_id: Column) -> Column:
    """Whether the id's CRC-32 puts a document into the fold that is kept for evaluation. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % _FOLDS == _HELD_OUT, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> BoostedTrees:
    """Learn ``label`` from at most ``max_rows`` labelled documents outside the held-out fold.

    The rows with the smallest hashes of their ids are taken, so the sample is the same in each run. Null labels are
    ignored. With no labelled rows, the model scores everything 0.5.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = usable.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    rows = ids_and_texts(documents, "doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "label", "x"])

    found = rows.select("doc_id", "label", "text").mapInArrow(measure, "doc_id long, label int, x array<double>").toPandas()
    found = found.sort_values(["doc_id", "label"])
    width = features([]).shape[1]
    return fit_boosted_trees(np.array(found["x"].tolist(), float).reshape(-1, width), found["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: BoostedTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` for every row. A null text scores as the empty one; other columns are ignored."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(features(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "score"])

    return ids_and_texts(documents, id_col, text_col).mapInArrow(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of the labelled ones, 70% sure to call it good."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_quality(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
