"""Fill-in-the-middle training texts: a text is cut in three, and the middle moves to the end.

Texts are cut between units, such as lines. One match of the repeated unit against the whole text captures every
repetition, which gives their number and all places to cut. The cuts and the form depend on a hash of the document's id,
so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.llm.corpus import ids_and_texts, read_table

#: A line with the end that it has.
LINE = r"[^\n]*\n|[^\n]+"
#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"


def unit_ends(units: regex.Pattern, text: str) -> list[int]:
    """Where each unit of ``text`` ends; ``units`` captures one unit, repeated."""
    found = units.fullmatch(text)
    if found is None:
        raise ValueError("the text is not made of whole units")
    return found.ends(1)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4)]


def fill_in_middle(
    documents: DataFrame,
    unit: str = LINE,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    marks: tuple[str, str, str] = MARKS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the new ``text``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, the text as it was.
    Plain are empty and null texts, texts that hold a mark already, and those beyond ``percent``; their lengths are null.
    Rows that share an id draw alike, rows without one too. Other columns are ignored.
    """
    before_prefix, before_suffix, before_middle = marks

    def rearranged(units: regex.Pattern, doc_id: int | None, text: str) -> tuple:
        ends = [0, *unit_ends(units, text)]
        n = len(ends) - 1
        one, two, whether, which = _draws(seed, doc_id)
        if not text or any(mark in text for mark in marks) or whether % 100 >= percent:
            return doc_id, n, "plain", None, None, text
        start, end = sorted((ends[one % (n + 1)], ends[two % (n + 1)]))
        prefix, middle, suffix = before_prefix + text[:start], before_middle + text[start:end], before_suffix + text[end:]
        if which % 100 < suffix_first_percent:
            return doc_id, n, "spm", start, end - start, suffix + prefix + middle
        return doc_id, n, "psm", start, end - start, prefix + suffix + middle

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Possessive: a unit that matched is final, so nothing is kept for a second try.
        units = regex.compile(f"({unit})*+")
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
        for batch in batches:
            rows = [rearranged(units, d, t.as_py()) for d, t in zip(batch["doc_id"].to_pylist(), batch["text"])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return ids_and_texts(documents, id_col, text_col).mapInArrow(rearrange, _SCHEMA)


def original_text(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text before ``fill_in_middle``, from its ``text`` and ``form``."""
    parts = F.split(text, "|".join(regex.escape(mark, special_only=True) for mark in marks))
    suffix_first = F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", suffix_first).otherwise(text)


def middle_filled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged by lines, with digests of the new text and of the original rebuilt from it."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    digests = [F.sha2("text", 256).alias("output_sha256"), F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
