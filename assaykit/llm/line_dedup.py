"""Deduplication of lines across documents, with DataFrame functions alone.

Lines are compared by a 128-bit hash of their key: the line without white space at its ends, A-Z in lower case. A key of
some length stays in the first document that holds it and is dropped from all others.

The hashes are range-partitioned and sorted by document and position, so each partition streams past its keys and the
first holder of each comes first. A key that very many documents hold is dealt out in shares; a second, much smaller pass
finds the first of the shares' first holders. What comes back for a document is not its text but the runs of lines that
stay, which are short however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaykit.llm.corpus import read_table, saved

_SPACES = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASHES = ("hash_a", "hash_b")
#: Parts into which the holders of one key are dealt.
_SHARES = 256


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hashes(texts: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_lines``, ``line`` (its position) and hashes of every line whose key is long enough."""
    named = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines"))
    each = named.select("doc_id", "text_hash", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line", "content"))
    each = each.withColumn("content", F.btrim("content", F.lit(_SPACES)))
    ascii_only = F.octet_length("content") == F.char_length("content")
    key = F.when(ascii_only, F.lower("content")).otherwise(F.translate("content", _UPPER, _LOWER))
    long_enough = each.where(F.col("doc_id").isNotNull() & (F.char_length("content") >= min_chars))
    return long_enough.select("doc_id", "text_hash", "n_lines", "line", F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b"))


def _with_first_holder(lines: DataFrame, *within: str) -> DataFrame:
    in_order = Window.partitionBy(*_HASHES, *within).orderBy("doc_id", "line")
    return lines.withColumn("holder", F.first("doc_id").over(in_order))


def keep_maps(texts: DataFrame, min_chars: int = 10) -> DataFrame:
    """From ``(doc_id, text)``, one row per document that loses lines.

    ``doc_id`` and ``text_hash`` name the document, ``n_dropped`` counts its dropped lines, and ``keep_runs`` lists the
    lines that stay as runs of ``first`` (from 0) and ``count``.
    """
    lines = saved(_line_hashes(texts, min_chars), "line-hashes").withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(_SHARES)))
    dealt = _with_first_holder(lines.repartitionByRange(*_HASHES, "share"), "share")
    first = F.col("doc_id") == F.col("holder")
    merged = _with_first_holder(dealt.where(first))
    repeats = dealt.where(~first).union(merged.where(~first))
    dropped = repeats.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("dropped"), F.first("n_lines").alias("n_lines"))
    before, after = F.concat(F.array(F.lit(-1)), "dropped"), F.concat("dropped", F.array("n_lines"))
    gaps = F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("count")))
    return dropped.select("doc_id", "text_hash", F.size("dropped").alias("n_dropped"), F.filter(gaps, lambda gap: gap["count"] > 0).alias("keep_runs"))


def kept_text(text: Column, keep_runs: Column) -> Column:
    """The lines of ``text`` that ``keep_runs`` lists, joined again; all of them where it is null."""

    def chosen(lines: Column) -> Column:
        return F.flatten(F.transform(keep_runs, lambda run: F.slice(lines, run["first"] + 1, run["count"])))

    # The one-element array binds the lines, so that they are split once and not for each run.
    return F.when(keep_runs.isNull(), text).otherwise(F.array_join(F.transform(F.array(_lines(text)), chosen)[0], "\n"))


def with_keep_runs(documents: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with a struct column ``__lines``: ``n_dropped`` and ``keep_runs``, which is null if all lines stay.

    A null text counts as empty. A row without an id keeps all lines and takes none from others. Rows that share an id are
    one document to each other: they keep the same keys, repeats included.
    """
    text = F.coalesce(documents[text_col].cast("string"), F.lit(""))
    maps = keep_maps(documents.select(documents[id_col].cast("long").alias("doc_id"), text.alias("text")), min_chars)
    maps = maps.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.struct("n_dropped", "keep_runs").alias("__lines"))
    found = (documents[id_col].cast("long") == F.col("__id")) & (F.xxhash64(text) == F.col("__hash"))
    return documents.join(maps, found, "left").drop("__id", "__hash")


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without the lines that an earlier document has; see ``with_keep_runs``."""
    joined = with_keep_runs(documents, min_chars, id_col, text_col)
    return joined.withColumn(text_col, kept_text(F.col(text_col), F.col("__lines.keep_runs"))).drop("__lines")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of lines, how many of them an earlier document has, and a digest of the text that stays."""
    found = with_keep_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return found.select(
        "doc_id",
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce("__lines.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(kept_text(text, F.col("__lines.keep_runs")), 256).alias("kept_sha256"),
    )
