import random
import re
from collections import defaultdict

from assaykit.llm import line_dedup

SPACES = " \t\n\v\f\r"


def plain_line_dedup(rows, min_chars=10):
    """The text that stays of each ``(doc_id, text)``, in order."""

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key(line)].add(doc_id)

    def stays(doc_id, line):
        return doc_id is None or len(key(line)) < min_chars or min(holders[key(line)]) == doc_id

    return [(d, "\n".join(line for line in (text or "").split("\n") if stays(d, line))) for d, text in rows]


def texts_left(documents):
    return sorted(((r["doc_id"], r["text"] or "") for r in line_dedup.drop_repeated_lines(documents).collect()), key=repr)


def test_lines_stay_in_their_first_document(spark):
    random_ = random.Random(4)
    lines = [f"{'Line' if k % 2 else 'line'} number {k // 2} É{'x' * (k % 5)}" for k in range(60)] + ["short", "", " \t", "ten chars!", "  TEN chars!\r"]
    rows = [(k, "\n".join(random_.choices(lines, k=random_.randrange(12)))) for k in range(150)]
    rows += [(150, "a line that all have\n" * 40), (151, "a line that all have\n\na line that all have"), (152, None), (None, lines[0]), (None, lines[0])]
    random_.shuffle(rows)
    assert texts_left(spark.createDataFrame(rows, "doc_id long, text string")) == sorted(plain_line_dedup(rows), key=repr)


def test_a_line_that_most_documents_have(spark):
    rows = [(k, f"a line that is everywhere\nonly here: {k:09d}") for k in range(3000)]
    left = texts_left(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert left == sorted([(0, rows[0][1]), *((k, text.split("\n")[1]) for k, text in rows[1:])], key=repr)


def test_odd_and_empty_tables(odd, empty):
    rows = [(r["doc_id"], r["text"]) for r in odd.collect()]
    assert texts_left(odd) == sorted(plain_line_dedup(rows), key=repr)
    assert line_dedup.drop_repeated_lines(odd).columns == odd.columns
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(2, "what the first one has\nsecond"), (2, "third\nwhat the first one has\nfourth"), (1, "what the first one has")]
    expected = [(1, "what the first one has"), (2, "second"), (2, "third\nfourth")]
    assert texts_left(spark.createDataFrame(rows, "doc_id long, text string")) == expected


def test_keep_runs_are_short(spark):
    text = "\n".join(f"line number {k:06d}" for k in range(5000))
    maps = line_dedup.keep_maps(spark.createDataFrame([(1, text), (2, f"first\n{text}\nlast")], "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["n_dropped"], [tuple(run) for run in r["keep_runs"]]) for r in maps] == [(2, 5000, [(0, 1), (5001, 1)])]
