"""Exact deduplication with DataFrame functions alone.

Texts count as equal when they are the same after each run of white space became one space. They are grouped by a
128-bit hash together with their bytes, so texts that merely share a hash stay apart. Spark combines copies inside
each task before the shuffle, so a text with very many copies costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.llm.corpus import ids_and_texts, read_table

#: Runs that aren't a single space already.
_RUNS = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, _RUNS, " ")


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the smallest id stays. Null counts as the empty text, and all empty texts are copies of each
    other. A null id never stays if its text has another id; rows that share id and text share their row here.
    Other columns are ignored.
    """
    texts = ids_and_texts(documents, id_col, text_col).withColumn("text", normalised(F.col("text")))
    groups = texts.groupBy(F.md5("text").alias("hash"), "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Rows find their group by both digests; texts that share the first differ in the second.
    groups = groups.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    rows = texts.select("doc_id", F.md5("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(groups, ["hash", "text_sha256"]).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``documents`` for each distinct text, with all its columns.

    It is a row with the id that ``exact_copies`` keeps. Rows are judged one by one, so ids may be null or shared by
    different texts; of rows that share id and text one stays.
    """
    text = normalised(F.coalesce(documents[text_col].cast("string"), F.lit("")))
    doc_id = documents[id_col].cast("long")
    first = F.min_by(F.struct("*"), F.struct(doc_id.isNull(), doc_id))
    return documents.groupBy(F.sha2(text, 256).alias("__text_sha256")).agg(first.alias("__row")).select("__row.*")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return exact_copies(read_table(spark, data_dir, "documents"))
