"""Near-duplicate documents by MinHash, banding and exact verification.

A text is the set of its word shingles. Two texts are linked when the sets' Jaccard similarity reaches a threshold,
and documents that links connect form a component.

1. Texts with equal sets are one from here on, so exact copies never meet each other.
2. Each set gets ``BANDS * ROWS`` minima of universal hashes. Sets that agree on all rows of a band share a bucket. At
   a similarity of 0.85, one pair in two million shares none.
3. Each bucket links its members to two of them, not to each other. Links are checked on the signatures, then on the
   full sets, and give first components.
4. Two members of a bucket that are linked with each other, but not both with its centre, differ from the centre in the
   same way: at least half of what sets one apart from the centre, the other has too. So where a bucket still holds
   several components, members are looked up by their differences from the centre, and only those that share one are
   compared. Copies with edits of their own never meet, however many they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from assaykit.llm.components import connected_components
from assaykit.llm.corpus import ids_and_texts, in_slices, read_table, saved
from assaykit.llm.words import run_hashes, word_hashes

BANDS, ROWS = 25, 5
_BLOCK = 8192
#: Standard deviations by which a signature may fall short of the threshold before the full sets are compared.
_SLACK = 5
#: Columns of 64 bits that tell, for each of as many parts of the hash range, whether a member has an odd number of differences.
_ODD = [f"odd{k}" for k in range(8)]


def shingle_set(text: str, words_each: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words_each`` words, A-Z in lower case; of all words if they are fewer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < words_each:
        # The length keeps a short text apart from a run of the same words.
        return run_hashes(word_hashes([*words, b" %d" % len(words)]), len(words) + 1)
    return np.unique(run_hashes(word_hashes(words), words_each))


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(1)
    n = BANDS * ROWS
    return random.integers(0, 1 << 32, (n, 1), np.uint32) | np.uint32(1), random.integers(0, 1 << 32, (n, 1), np.uint32)


def signature(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The minimum of each hash function over the set, taken block by block."""
    factor, term = functions
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factor), np.uint32(0xFFFFFFFF))
    for k in range(0, len(keys), _BLOCK):
        hashed = factor * keys[None, k : k + _BLOCK]
        hashed += term
        np.minimum(least, hashed.min(1), out=least)
    return least


def _sketches(texts: DataFrame, words_each: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = _hash_functions()
        for batch in in_slices(batches):
            sets = [shingle_set(t.as_py(), words_each) for t in batch["text"]]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            keys = pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())
            found = pa.array([signature(s, functions).tobytes() if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, keys, found], names=["doc_id", "n_shingles", "set_key", "signature"])

    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, signature binary")


def _buckets(sets: DataFrame) -> DataFrame:
    width = 4 * ROWS
    bands = [F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)]
    return sets.select("doc_id", F.explode(F.array(*bands)).alias("bucket"))


def _centres(buckets: DataFrame) -> DataFrame:
    """Members of shared buckets with two of them: the one that shares buckets with the most others, and a random one.

    Copies of one text share more buckets with the original than with each other, so the first is close to most of them.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(buckets.join(sizes, "bucket"), "shared-buckets")
    company = shared.groupBy("doc_id").agg(F.sum("n").alias("company"))
    centre = F.max(F.struct("company", -F.col("doc_id"), "doc_id"))["doc_id"].alias("centre")
    other = F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("other")
    found = shared.join(company, "doc_id").groupBy("bucket").agg(centre, other)
    return saved(shared.select("bucket", "doc_id").join(found, "bucket"), "bucket-centres")


def _ordered_pairs(pairs: DataFrame, one: str, two: str) -> DataFrame:
    return pairs.where(F.col(one) != F.col(two)).select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def _mixed(members: DataFrame, *keys: str) -> DataFrame:
    """The rows whose keys several components share."""
    mixed = members.groupBy(*keys).agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
    return members.join(mixed.select(*keys), list(keys))


def _open_members(centred: DataFrame, components: DataFrame) -> DataFrame:
    """``centre``, ``doc_id`` and ``component`` of the members of buckets that hold more than one component."""
    placed = centred.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.select("bucket", "centre", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    return saved(_mixed(placed, "bucket").select("centre", "doc_id", "component").distinct(), "open-members")


def _differences(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The shingles that only one of a member and its centre has, with the member's size and its number of differences.

    Sets x and y are linked if their differences are at most (100 - percent) / (100 + percent) of their sizes together. If
    x isn't linked with the centre c (``far``), it follows that x and y differ from c in more than half of what y does, give
    or take the sizes. Then any choice of the other differences of y, and one more, holds one of x: these are ``sought``.

    Two members differ from each other in at least as many shingles as they have unequal bits in the columns ``_ODD``.
    """
    most, whole = 100 - percent, 100 + percent
    types = {"centre": pa.int64(), "shingle": pa.int64(), "doc_id": pa.int64(), "component": pa.int64(), "size": pa.int64(), "apart": pa.int64(), "far": pa.bool_(), "sought": pa.bool_()} | dict.fromkeys(_ODD, pa.int64())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for doc_id, centre, component, a, b in zip(*(batch[c].to_pylist() for c in ("a", "b", "component", "a_shingles", "b_shingles"))):
                x, c = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
                at = np.minimum(np.searchsorted(c, x), len(c) - 1)
                common = c[at] == x
                missing = np.ones(len(c), bool)
                missing[at[common]] = False
                # What a member has added is rarer among the others than what it left out, so it is sought first.
                apart = np.concatenate([x[~common], c[missing]]).view("<i8")
                n = len(apart)
                far = whole * n > most * (len(x) + len(c))
                shared = (whole * n + most * (len(c) - len(x))) // (2 * whole) + 1
                sought = np.arange(n) <= n - shared
                kept = apart if far else apart[sought]
                odd = np.bincount(apart & 511, minlength=512) & 1
                facts, bits = ([np.full(len(kept), v) for v in values] for values in ((doc_id, component, len(x), n), np.packbits(odd).view("<i8")))
                columns = [np.full(len(kept), centre), kept, *facts, np.full(len(kept), far), sought[: len(kept)], *bits]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, types.values())], names=list(types))

    pairs = members.where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"), "component")
    schema = "centre long, shingle long, doc_id long, component long, size long, apart long, far boolean, sought boolean, " + ", ".join(f"{c} long" for c in _ODD)
    return _with_both(pairs, full).mapInArrow(compare, schema)


def _later_pairs(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs of different components around a centre that may be linked."""
    apart = saved(_mixed(saved(_differences(members, full, percent), "differences"), "centre", "shingle"), "shared-differences")
    x, y = apart.where("far").alias("x"), apart.where("sought").alias("y")
    same = (F.col("x.centre") == F.col("y.centre")) & (F.col("x.shingle") == F.col("y.shingle"))
    unequal = sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in _ODD)
    least = F.greatest(F.abs(F.col("x.apart") - F.col("y.apart")), unequal)
    near = (100 + percent) * least <= (100 - percent) * (F.col("x.size") + F.col("y.size"))
    pairs = x.join(y, same & near & (F.col("x.component") != F.col("y.component")))
    return _ordered_pairs(pairs.select(F.col("x.doc_id").alias("one"), F.col("y.doc_id").alias("two")), "one", "two")


def _with_both(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """``pairs`` with the other columns of ``facts`` for each side, as ``a_…`` and ``b_…``."""
    for side in ("a", "b"):
        named = facts.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in facts.columns if c != "doc_id"])
        pairs = pairs.join(named, side)
    return pairs


def _where(pairs: DataFrame, column: str, test: Callable[[bytes, bytes], bool]) -> DataFrame:
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            passed = [test(a.as_py(), b.as_py()) for a, b in zip(batch[f"a_{column}"], batch[f"b_{column}"])]
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return pairs.select("a", "b", f"a_{column}", f"b_{column}").mapInArrow(check, "a long, b long")


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and signatures allow the similarity."""
    share, n = percent / 100, BANDS * ROWS
    least_equal = n * (share - _SLACK * (share * (1 - share) / n) ** 0.5)

    def alike(a: bytes, b: bytes) -> bool:
        return np.count_nonzero(np.frombuffer(a, "<u4") == np.frombuffer(b, "<u4")) >= least_equal

    sized = _with_both(pairs, sets.select("doc_id", "n_shingles", "signature"))
    sized = sized.where(100 * F.least("a_n_shingles", "b_n_shingles") >= percent * F.greatest("a_n_shingles", "b_n_shingles"))
    return saved(_where(sized, "signature", alike), "likely-pairs")


def _full_sets(texts: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """The shingle sets of the documents that ``wanted`` lists."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [shingle_set(t.as_py(), words_each).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    chosen = texts.join(wanted.distinct().hint("shuffle_hash"), "doc_id", "left_semi")
    return saved(chosen.mapInArrow(shingles, "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")


def _similar(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def similar(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, "<u8"), np.frombuffer(b, "<u8")
        both = np.sort(np.concatenate([x, y]))
        common = np.count_nonzero(both[1:] == both[:-1])
        return 100 * common >= percent * (len(both) - common)

    return saved(_where(_with_both(pairs, full), "shingles", similar), "links")


def near_copies(documents: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id it is linked with) and ``kept``.

    Texts without words, null ones among them, have no shingles and no links. A null id makes a row stand alone.
    Rows that share an id are one document and should share the text. Other columns are ignored.
    """
    texts = ids_and_texts(documents, id_col, text_col)
    sketches = saved(_sketches(texts, words_each), "sketches")
    usable = sketches.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    firsts = saved(usable.groupBy("set_key").agg(F.min("doc_id").alias("first")), "distinct-sets")
    sets = usable.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = saved(sets.drop("set_key"), "sets")
    centred = _centres(_buckets(sets))
    first = centred.select("doc_id", F.explode(F.array("centre", "other")).alias("centre"))
    likely = _likely(_ordered_pairs(first, "doc_id", "centre"), sets, percent)
    full = _full_sets(texts, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), words_each)
    links = _similar(likely, full, percent)
    members = _open_members(centred, connected_components(links))
    full = _full_sets(texts, members.select(F.explode(F.array("doc_id", "centre")).alias("doc_id")), words_each)
    later = _similar(_likely(_later_pairs(members, full, percent), sets, percent), full, percent)
    components = connected_components(links.union(later)).withColumnRenamed("node", "first")
    placed = sketches.select("doc_id", "n_shingles", "set_key").join(firsts, "set_key", "left").join(components, "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(documents: DataFrame, words_each: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component that ``near_copies`` finds, with all its columns."""
    dropped = near_copies(documents, words_each, percent, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("__dropped"))
    return documents.join(dropped.hint("shuffle_hash"), documents[id_col] == F.col("__dropped"), "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document, by three-word shingles and a similarity of at least 0.85."""
    return near_copies(read_table(spark, data_dir, "documents"), words_each=3, percent=85)
