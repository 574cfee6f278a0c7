"""Pack documents into training sequences with their lexical neighbours.

Related documents may lie anywhere in the corpus, so they are brought together first. Document frequencies of all token
ids are counted over the whole corpus; there are no more of them than the vocabulary has entries. Each document then gets
a few weighted minima over its ids, in which rare ids count most: two documents agree on one with a probability equal to
the share of weight they have in common. Sorted by these minima, the corpus falls into shards of related documents,
however its files were cut.

A shard is an inverted BM25 index over the token ids of its documents. A seed document asks the index, with all terms of its whole text, for its nearest unused neighbours, which fill the
window one after the other; the last is cut where the window ends, and its rest seeds the next. So every window but a
shard's last is full. What is left at the end goes into sequences whose lengths are powers of two, which need no padding
either.

Rows have one order, so a task that runs again packs alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaykit.llm.corpus import ids_and_texts, in_slices, read_table, saved
from assaykit.llm.tokens import default_tokenizer, encoder

_K1, _B = 1.2, 0.75
#: Weighted minima by which documents are sorted.
_MINIMA = 4
#: Steps of a term's weight between two whole numbers.
_WEIGHT_UNITS = 1 << 20


@dataclass(frozen=True)
class TermStatistics:
    """Documents of a corpus, the ids in them, and for each token id the number of documents that have it."""

    documents: int
    ids: int
    spread: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        return np.log1p((self.documents - self.spread + 0.5) / (self.spread + 0.5))

    def draws(self) -> np.ndarray:
        """Random numbers by token id, smaller for rare ids, whose minima sort documents; those of one document don't count."""
        random = np.random.default_rng(0).exponential(size=(_MINIMA, len(self.spread)))
        return np.where(self.spread > 1, random / self.weights, np.inf)


def _shared_weights(owner: np.ndarray, term: np.ndarray, weight: np.ndarray, documents: int, at_once: int = 512) -> np.ndarray:
    """For each document (row), the weight that its terms have in each other one, from matrices of a few terms at once."""
    total = np.zeros((documents, documents))
    for first in range(0, int(term.max(initial=-1)) + 1, at_once):
        here = (term >= first) & (term < first + at_once)
        known = np.zeros((documents, at_once))
        known[owner[here], term[here] - first] = weight[here]
        for row in range(0, documents, at_once):
            total[row : row + at_once] += (known[row : row + at_once] > 0).astype(float) @ known.T
    return total


class NeighbourIndex:
    """BM25 over documents given as arrays of token ids; forgets documents once they are used.

    Terms weigh as in the corpus that ``statistics`` describes, or as in ``documents`` without them.
    """

    def __init__(self, documents: list[np.ndarray], statistics: TermStatistics | None = None):
        found = [np.unique(ids, return_counts=True) for ids in documents]
        sizes = np.array([len(terms) for terms, _ in found])
        terms = np.concatenate([t for t, _ in found])
        owner, counts = np.repeat(np.arange(len(documents)), sizes), np.concatenate([c for _, c in found])
        lengths = np.array([len(ids) for ids in documents], float)
        here = np.bincount(terms)
        corpus = statistics or TermStatistics(len(documents), int(lengths.sum()), here)
        norm = _K1 * (1 - _B + _B * lengths / max(corpus.ids / corpus.documents, 1))
        weight = corpus.weights[terms] * counts * (_K1 + 1) / (counts + norm[owner])
        # Whole numbers add up exactly, so scores don't depend on the order in which terms are added.
        weight = np.maximum(np.rint(weight * _WEIGHT_UNITS), 1)
        # Terms of many documents are scored for all pairs by matrix products, rare terms by their lists of documents.
        common = here > len(documents) / 16
        dense = common[terms]
        self._common = _shared_weights(owner[dense], (np.cumsum(common) - 1)[terms[dense]], weight[dense], len(documents))
        rare = ~dense & (here[terms] > 1)
        terms, owner, weight = terms[rare], owner[rare], weight[rare]
        self._queries = np.split(terms, np.searchsorted(owner, np.arange(1, len(documents))))
        order = np.argsort(terms, kind="stable")
        self._owner, self._weight = owner[order], weight[order]
        listed = np.bincount(terms, minlength=len(here))
        self._ends = np.cumsum(listed)
        self._starts = self._ends - listed
        self._unused = np.ones(len(documents), bool)

    def use(self, document: int) -> None:
        self._unused[document] = False

    def neighbours(self, document: int) -> Iterator[int]:
        """Unused documents from the nearest on; those without a common term come last, in their own order."""
        starts = self._starts[self._queries[document]]
        sizes = self._ends[self._queries[document]] - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        scores = self._common[document] + np.bincount(self._owner[at], self._weight[at], len(self._unused))
        scores[~self._unused] = -1
        while (best := int(scores.argmax())) >= 0 and scores[best] >= 0:
            yield best
            scores[best] = -1


def pack(documents: list[bytes], window: int, statistics: TermStatistics | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that hold each id of ``documents`` (uint32 bytes) once."""
    sizes = [len(ids) // 4 for ids in documents]
    starts = [0] * len(documents)
    for k, size in enumerate(sizes):
        while size - starts[k] >= window:
            yield [(k, starts[k], window)]
            starts[k] += window
    short = [k for k, size in enumerate(sizes) if starts[k] < size]
    if not short:
        return
    # What is left of a long text is related to the same documents as the whole.
    narrow = statistics is not None and len(statistics.spread) <= 1 << 16
    index = NeighbourIndex([np.frombuffer(documents[k], "<u4").astype("<u2" if narrow else "<u4") for k in short], statistics)
    sequence, room, near = [], window, iter([0])
    for _ in short:
        found = next(near)
        index.use(found)
        if not sequence:
            near = index.neighbours(found)
        document = short[found]
        rest = sizes[document] - starts[document]
        take = min(room, rest)
        sequence.append((document, starts[document], take))
        room -= take
        if not room:
            yield sequence
            # The document that was cut opens the next window; if none was, a neighbour of the last seed does.
            sequence = [(document, starts[document] + take, rest - take)] if rest > take else []
            room = window - (rest - take)
            if sequence:
                near = index.neighbours(found)
    yield from _powers_of_two(sequence)


def _powers_of_two(sequence: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The pieces of one unfinished sequence, cut into sequences of falling powers of two."""
    left = sum(length for _, _, length in sequence)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            document, start, length = sequence.pop(0)
            take = min(room, length)
            part.append((document, start, take))
            room -= take
            if take < length:
                sequence.insert(0, (document, start + take, length - take))
        yield part


def _encoded(texts: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id``, ``ids`` (bytes of numpy type ``kind``, with ``end_id``) and the position ``row`` of each text, written down."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        row = TaskContext.get().partitionId() << 33
        for batch in in_slices(batches):
            found = (np.frombuffer(ids_of(text.as_py()) + end, "<u4") for text in batch["text"])
            ids = pa.array([f.astype(kind).tobytes() for f in found], pa.binary())
            rows = pa.array(range(row, row + len(ids)), pa.int64())
            row += len(ids)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, rows], names=["doc_id", "ids", "row"])

    return saved(texts.mapInArrow(encode, "doc_id long, ids binary, row long"), "token-ids")


def term_statistics(encoded: DataFrame, kind: str = "<u4") -> TermStatistics:
    """Count in how many documents each token id occurs. One number per id of the vocabulary reaches Spark's driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Terms -1 and -2 stand for the number of documents and of their ids.
        spread, documents, total = np.zeros(0, np.int64), 0, 0
        for batch in in_slices(batches):
            found = [np.frombuffer(ids.as_buffer(), kind) for ids in batch["ids"]]
            documents, total = documents + len(found), total + sum(map(len, found))
            more = np.bincount(np.concatenate([np.unique(ids) for ids in found]))
            spread, more = (spread, more) if len(spread) >= len(more) else (more, spread)
            spread[: len(more)] += more
        terms = np.flatnonzero(spread)
        names = np.concatenate([[-2, -1], terms]).astype(np.int64)
        numbers = np.concatenate([[total, documents], spread[terms]]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(numbers)], names=["term", "n"])

    counted = encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    numbers = {r["term"]: r["n"] for r in counted.collect()}
    total, documents = numbers.pop(-2, 0), numbers.pop(-1, 0)
    spread = np.zeros(max(numbers, default=-1) + 1, np.int64)
    spread[list(numbers)] = list(numbers.values())
    return TermStatistics(documents, total, spread)


def _related_together(encoded: DataFrame, statistics: TermStatistics, kind: str) -> DataFrame:
    """``encoded`` sorted by weighted minima. ``row`` ends the order, so copies of one text can fill many partitions."""
    keys = [f"minimum{k}" for k in range(_MINIMA)]

    def add_minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = statistics.draws()
        for batch in in_slices(batches):
            found = batch["ids"].to_pylist()
            ends = np.cumsum([len(ids) for ids in found]) // np.dtype(kind).itemsize
            ids, starts = np.frombuffer(b"".join(found), kind), np.concatenate([[0], ends[:-1]])
            minima = [np.minimum.reduceat(draw[ids], starts) for draw in draws]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, minima)], names=[*batch.schema.names, *keys])

    schema = "doc_id long, ids binary, row long, " + ", ".join(f"{k} double" for k in keys)
    routed = encoded.mapInArrow(add_minima, schema)
    return routed.repartitionByRange(*keys, "row").sortWithinPartitions(*keys, "row").select("doc_id", "ids")


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    shard_documents: int = 2048,
    shard_tokens: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, with every token id of the table in exactly one piece.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``ids`` (uint32 bytes),
    ``doc_tokens`` (with ``end_id``), ``sequence_id`` and ``offset`` in the sequence. A null text counts as empty and
    leaves ``end_id`` alone. Repeated rows are packed as often as they occur. Other columns are ignored. A document of
    any length is packed; a shard ends with the first one that takes it to either limit.
    """

    # Most vocabularies fit two bytes, which halves what is written and shuffled.
    kind = "<u2" if encoder(tokenizer).vocabulary_size <= 1 << 16 and end_id < 1 << 16 else "<u4"
    encoded = _encoded(ids_and_texts(documents, id_col, text_col), tokenizer, end_id, kind)
    statistics = term_statistics(encoded, kind)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
        ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids.append(doc_id)
                tokens.append(np.frombuffer(found.as_buffer(), kind).astype("<u4").tobytes())
                size += len(tokens[-1]) // 4
                if len(ids) >= shard_documents or size >= shard_tokens:
                    yield ids, tokens
                    ids, tokens, size = [], [], 0
        if ids:
            yield ids, tokens

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() << 33
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        for ids, tokens in shards(batches):
            rows = []
            for sequence in pack(tokens, window, statistics):
                offset = 0
                for k, start, length in sequence:
                    piece = tokens[k][4 * start : 4 * (start + length)]
                    rows.append((ids[k], start, length, piece, len(tokens[k]) // 4, sequence_id, offset))
                    offset += length
                sequence_id += 1
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return _related_together(encoded, statistics, kind).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 2048 token ids and report each piece with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
