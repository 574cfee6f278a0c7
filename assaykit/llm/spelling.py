"""Groups of words that are spelling variants: one letter added, left out or replaced.

Similar words are found by pivotal grams. The letter pairs of a word are ordered by how rare they are among all words;
its three rarest are its prefix. One edit spoils only one of two disjoint pairs, so of two pivots chosen from the prefix
one survives in any variant, and of two variants at least one finds its pivot in the other's prefix.

An edit also leaves everything on one side of it as it was. So a pivot isn't looked up by its two letters alone: the first
one is looked up with all letters before it, the second with all letters after it. At least one of the two lookups
finds a variant, since no edit is both before the first pivot's end and after the second one's start. Dynamic programming
chooses the two pivots whose lookups meet the fewest words. What is found is verified by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from itertools import accumulate
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaykit.llm.corpus import ids_and_texts, saved

#: Latin letters; A-Z are in lower case when words are counted.
LETTERS = "a-zÀ-ÿ"
_WORDS_HELD = 200_000


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and nothing else, in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(documents: DataFrame, min_letters: int = 6, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for runs of letters that are long enough. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(f"[{LETTERS}]{{{min_letters},}}")
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update(words.findall(lower_ascii(text.as_py())))
                if len(found) >= _WORDS_HELD:
                    yield counted()
                    found.clear()
        yield counted()

    texts = ids_and_texts(documents.withColumn("__id", F.lit(None)), "__id", text_col).select("text")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(words: DataFrame) -> dict[str, tuple[int, float]]:
    """For each pair of letters that words have, at most 90 * 90, its rank from the rarest on and its share of all places."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = words.select(F.explode(F.transform(places, lambda at: F.substring("word", at, 2))).alias("pair"))
    found = sorted((r["count"], r["pair"]) for r in pairs.groupBy("pair").count().collect())
    total = sum(count for count, _ in found)
    return {pair: (rank, count / total) for rank, (count, pair) in enumerate(found)}


def _outer(places: list[int], each: int) -> list[int]:
    """The first and the last ``each`` places."""
    return places if len(places) <= 2 * each else places[:each] + places[-each:]


def prefix_and_pivots(word: str, pairs: dict[str, tuple[int, float]]) -> tuple[int, list[int], tuple[int, int]]:
    """The rank of the prefix's last pair, where the pairs of the prefix start, and where the two pivots start.

    ``pairs`` gives the rank and share of each pair. Of a pair that the word repeats, pivots are among the first and last
    two places. An edit adds or removes two at most, so four from either end are enough to be found by.
    """
    n = len(word) - 1
    order, shares = zip(*(pairs[word[k : k + 2]] for k in range(n)))
    last = sorted(order)[2]
    places: dict[int, list[int]] = {}
    for k, rank in enumerate(order):
        if rank <= last:
            places.setdefault(rank, []).append(k)
    # The share of words that a lookup meets falls with each pair that has to agree.
    before, after = list(accumulate(shares, mul, initial=1.0)), list(accumulate(reversed(shares), mul, initial=1.0))
    best, first, waiting = (3.0, 0, 0), (2.0, 0), deque()
    for k in sorted(k for found in places.values() for k in _outer(found, 2)):
        while waiting and waiting[0] <= k - 2:
            at = waiting.popleft()
            first = min(first, (before[at + 1], at))
        best = min(best, (first[0] + after[n - k], first[1], k))
        waiting.append(k)
    return last, [k for found in places.values() for k in _outer(found, 4)], best[1:]


def _lookups(words: DataFrame) -> DataFrame:
    """Keys under which each word is listed and those under which it looks for others (``asks``)."""
    pairs = _pairs(words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                last, prefix, (one, two) = prefix_and_pivots(word, pairs)
                for k in prefix:
                    rows += [(word[: k + 2] + "-", False, word, n, last), ("-" + word[k:], False, word, n, last)]
                rows += [(word[: one + 2] + "-", True, word, n, last), ("-" + word[two:], True, word, n, last)]
            if rows:
                types = (pa.string(), pa.bool_(), pa.string(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["key", "asks", "word", "n", "last"])

    return words.mapInArrow(keys, "key string, asks boolean, word string, n long, last long")


def near_words(words: DataFrame) -> DataFrame:
    """From ``(word, n)`` with words of four letters or more, ``word`` and each ``near`` word, one edit away, with its ``near_n``."""
    lookups = saved(_lookups(words), "word-lookups")
    asking, listed = lookups.where("asks").alias("x"), lookups.where("NOT asks").alias("y")
    possible = (F.col("x.word") != F.col("y.word")) & (F.col("x.last") <= F.col("y.last")) & (F.abs(F.length("x.word") - F.length("y.word")) <= 1)
    near = possible & (F.levenshtein("x.word", "y.word", 1) == 1)
    pairs = asking.join(listed, (F.col("x.key") == F.col("y.key")) & near)
    ways = [F.struct(F.col(f"{a}.word").alias("word"), F.col(f"{b}.word").alias("near"), F.col(f"{b}.n").alias("near_n")) for a, b in ("xy", "yx")]
    return pairs.select(F.explode(F.array(*ways)).alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """From ``(word, form)``, the last word that each leads to. Every step doubles the way that is known."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if roots.where("next IS NOT NULL").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("next")


def spelling_variants(documents: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5, text_col: str = "text") -> DataFrame:
    """One row per word that the texts hold at least ``min_count`` times.

    Columns: ``word``, its ``form`` (the most frequent near word, ties by code point, if it occurs at least ``times`` as
    often; else null), ``root`` (where the forms lead; the word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    Words have at least ``min_letters`` (4 or more) letters. Null and empty texts have no words; repeated rows count each
    time. Other columns are ignored.
    """
    words = saved(word_counts(documents, min_letters, text_col).where(F.col("n") >= min_count), "word-counts")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    accepted = -F.col("best.minus_n") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(accepted, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(accepted, -F.col("best.minus_n")).alias("form_n"),
    )
    found = saved(found, "word-forms")
    rooted = found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
