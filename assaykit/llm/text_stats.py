"""Counts that describe a text, taken over the whole of it in one pass per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from assaykit.llm.corpus import ids_and_texts
from assaykit.llm.words import run_hashes, word_hashes

#: Words are runs of other characters than the space and tab to carriage return; a repeat is an 8-word run found twice.
STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper",
    "n_lower",
    "n_digits",
    "n_marks",
    "n_sentence_ends",
    "n_bars",
    "n_common_words",
    "n_adjacent_repeats",
    "max_word_bytes",
)
_REPEAT_WORDS = 8


def _bytes_in(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), np.uint8)


_SYMBOLS = _bytes_in("#*$%&|<>")
_SPACES = _bytes_in(" \t\n\v\f\r")
_MARKS = _bytes_in("!\"'(),-./:;?[\\]^_`{}~+=@")
_ENDS = _bytes_in(".!?")
#: Frequent function words of English, French, German and Spanish.
_COMMON = frozenset(
    b"the of and to in a is that for it as was with be by on not are this from "
    b"de la le et les des en un une du est que dans qui par pour au "
    b"der die und den von zu das mit sich des auf ist im dem nicht ein eine "
    b"el los y del se las por con no para su al lo como".split()
)


def text_stats(text: str) -> tuple[int, ...]:
    """The counts named in ``STATS``; all are 0 for the empty text."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    hashes = word_hashes(words)
    n = len(words)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    runs = run_hashes(hashes, _REPEAT_WORDS)
    ordered = np.sort(runs)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    n_repeat = 0
    if len(repeated):
        starts = np.flatnonzero(np.isin(runs, repeated))
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + _REPEAT_WORDS, -1)
        n_repeat = int(np.count_nonzero(np.cumsum(edges[:-1])))
    return (
        n,
        len(data) - int(counts[0x80:0xC0].sum()) - int(counts[_SPACES].sum()),
        int(counts[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        n_repeat,
        len(lines),
        len(set(words)),
        int(counts[65:91].sum()),
        int(counts[97:123].sum()),
        int(counts[48:58].sum()),
        int(counts[_MARKS].sum()),
        int(counts[_ENDS].sum()),
        int(counts[124]),
        sum(map(_COMMON.__contains__, words)),
        int(np.count_nonzero(hashes[1:] == hashes[:-1])),
        max(map(len, words), default=0),
    )


def document_stats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the counts of ``STATS`` for every row; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_stats(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, len(STATS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, table.T)], names=["doc_id", *STATS])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in STATS)
    return ids_and_texts(documents, id_col, text_col).mapInArrow(measure, schema)
