import hashlib
import re

import pytest
import regex
from pyspark.sql import functions as F

from assaykit.llm.fill_in_middle import LINE, fill_in_middle, original_text, unit_ends


def plain_version(doc_id, text, percent):
    units = re.findall(LINE, text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    start, end = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:start], units[start:end], units[end:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 60])
def test_rearranged_texts(spark, odd, percent):
    texts = ["a\nb\nc", "\n\n", "no end", "é\n日本\n", "has a <S> mark\nb", "<P\nS>\n<", "a\r\nb" * 50, "x\n" * 100_000]
    rows = [(k, texts[k % len(texts)]) for k in range(80)] + [(r["doc_id"], r["text"]) for r in odd.collect()]
    found = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), percent=percent)
    found = found.withColumn("restored", original_text(F.col("text"), F.col("form"))).collect()
    for (doc_id, text), r in zip(rows, found, strict=True):
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) == plain_version(doc_id, text or "", percent)
        assert (r["doc_id"], r["restored"]) == (doc_id, text or "")


def test_empty_table(empty):
    assert fill_in_middle(empty).count() == 0


def test_other_units():
    words = regex.compile(r"(\s*\S+\s*)*+")
    assert unit_ends(words, "one two  three ") == [4, 9, 15]
    with pytest.raises(ValueError):
        unit_ends(words, "   ")
