"""Quality filtering by weak supervision.

Simple rules look at a text's counts; each votes to keep or to reject it, or abstains. Nobody labels anything: the
votes of the whole corpus tell, by expectation-maximisation, how often each rule rejects a good text and how often it
catches a bad one. A text's verdict is the posterior probability that it is good, so one reliable rule can outvote
several that had nothing to object to.

Texts with equal votes are alike to the model. There are at most ``3 ** len(RULES)`` different votes, so Spark counts
these and the estimation works on that table, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.llm.corpus import read_table, saved
from assaykit.llm.text_stats import STATS, document_stats, text_stats

_COUNT = {name: k for k, name in enumerate(STATS)}


def _share(part: str, whole: str):
    return lambda s: s[:, _COUNT[part]] / np.maximum(s[:, _COUNT[whole]], 1)


def _upper_share(s: np.ndarray) -> np.ndarray:
    upper = s[:, _COUNT["n_upper"]]
    return upper / np.maximum(upper + s[:, _COUNT["n_lower"]], 1)


def _variety(s: np.ndarray) -> np.ndarray:
    """Distinct words over the root of all words, which stays level as a text grows."""
    return s[:, _COUNT["n_distinct_words"]] / np.sqrt(np.maximum(s[:, _COUNT["n_words"]], 1))


#: Rule: what it measures, the range in which it votes to keep, the range outside which it rejects, and the least words.
RULES = {
    "symbols": (_share("n_symbols", "n_words"), (0.0, 0.01), (0.0, 0.1), 1),
    "repeats": (_share("n_repeat_words", "n_words"), (0.0, 0.05), (0.0, 0.25), 1),
    "duplicate lines": (_share("n_dup_lines", "n_lines"), (0.0, 0.1), (0.0, 0.4), 1),
    "capitals": (_upper_share, (0.0, 0.1), (0.0, 0.3), 1),
    "sentence ends": (_share("n_sentence_ends", "n_words"), (0.02, 0.3), (0.002, 0.6), 50),
    "variety": (_variety, (4.5, np.inf), (2.5, np.inf), 50),
    "common words": (_share("n_common_words", "n_words"), (0.08, 0.7), (0.01, 0.9), 50),
    "stutter": (_share("n_adjacent_repeats", "n_words"), (0.0, 0.05), (0.0, 0.15), 1),
}


def votes(stats: np.ndarray) -> np.ndarray:
    """Per row of ``STATS`` counts and rule: 1 keeps, -1 rejects, 0 abstains."""
    found = np.zeros((len(stats), len(RULES)), np.int8)
    for k, (measure, good, fair, least) in enumerate(RULES.values()):
        value, enough = measure(stats), stats[:, _COUNT["n_words"]] >= least
        found[enough & (value >= good[0]) & (value <= good[1]), k] = 1
        found[enough & ((value < fair[0]) | (value > fair[1])), k] = -1
    return found


def vote_codes(stats: np.ndarray) -> np.ndarray:
    """The votes of a row as one number in base 3."""
    return (votes(stats).astype(np.int64) + 1) @ 3 ** np.arange(len(RULES))


def estimate_quality(counts: dict[int, int], rounds: int = 200) -> np.ndarray:
    """The posterior probability of a good text by vote code, from how many texts have each code.

    The class share and each rule's rejection rate among good and among bad texts start from, and are smoothed by, the
    belief that good texts are seldom rejected; this also names the classes. Abstentions carry no weight.
    """
    codes = np.arange(3 ** len(RULES))
    vote = codes[:, None] // 3 ** np.arange(len(RULES)) % 3 - 1
    rejects, keeps = (vote == -1).astype(float), (vote == 1).astype(float)
    n = np.zeros(len(codes))
    n[list(counts)] = list(counts.values())
    good_share, from_good, from_bad = 0.8, np.full(len(RULES), 0.01), np.full(len(RULES), 0.3)
    for _ in range(rounds):
        odds = np.log(good_share / (1 - good_share)) + rejects @ np.log(from_good / from_bad) + keeps @ np.log((1 - from_good) / (1 - from_bad))
        good = 1 / (1 + np.exp(-odds))
        before = good_share
        good_share = (n @ good + 8) / (n.sum() + 10)
        from_good = ((n * good) @ rejects + 0.2) / ((n * good) @ (rejects + keeps) + 20)
        from_bad = ((n * (1 - good)) @ rejects + 6) / ((n * (1 - good)) @ (rejects + keeps) + 20)
        if abs(before - good_share) < 1e-9:
            break
    return good


def base_failed(stats: np.ndarray) -> np.ndarray:
    """Too short, or more than 30% of the words in repeated runs."""
    n = stats[:, _COUNT["n_words"]]
    return (n < 20) | (100 * stats[:, _COUNT["n_repeat_words"]] > 30 * n)


def _judge(stats: np.ndarray, good: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    failed, quality = base_failed(stats), good[vote_codes(stats)]
    return failed, quality, ~failed & (quality >= threshold)


def fit_quality(stats: DataFrame) -> np.ndarray:
    """``estimate_quality`` over the counts that ``document_stats`` returns."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(vote_codes(_matrix(batch)))], names=["code"])

    counted = stats.select(*STATS).mapInArrow(code, "code long").groupBy("code").count()
    return estimate_quality({r["code"]: r["count"] for r in counted.collect()})


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in STATS])


def quality_verdicts(documents: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id``, the counts of ``STATS``, ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    A null text counts as empty and is not kept. Equal texts get equal verdicts. Other columns are ignored.
    """
    stats = saved(document_stats(documents, id_col, text_col), "text-stats")
    good = fit_quality(stats)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _judge(_matrix(batch), good, threshold)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=[*batch.schema.names, "base_failed", "quality", "kept"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in STATS) + ", base_failed boolean, quality double, kept boolean"
    return stats.mapInArrow(judge, schema)


def keep_good(documents: DataFrame, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text ``quality_verdicts`` keeps, with all their columns.

    Texts are counted again where they lie instead of being shuffled to their verdicts. Only texts go through Python, and
    only a verdict comes back; a null text counts as empty.
    """
    good = fit_quality(document_stats(documents.withColumn("__id", F.lit(None)), "__id", text_col))

    @F.arrow_udf("boolean")
    def is_good(texts: pa.Array) -> pa.Array:
        stats = np.array([text_stats(t.as_py()) for t in texts], np.int64).reshape(-1, len(STATS))
        return pa.array(_judge(stats, good, threshold)[2])

    return documents.where(is_good(F.coalesce(documents[text_col].cast("string"), F.lit(""))))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts, the base rule and the verdict for every document."""
    verdicts = quality_verdicts(read_table(spark, data_dir, "documents"))
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *base, "base_failed", "kept", "quality")
