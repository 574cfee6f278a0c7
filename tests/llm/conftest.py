import pytest

from assaykit.session import local_session


@pytest.fixture(scope="session")
def spark():
    yield local_session("*", shuffle_partitions=4, app_name="corpus-tests")


#: Made up for the tests: nulls, blanks, repeated rows, ties, a text without spaces, and columns whose names the operators use.
ODD_ROWS = [
    (0, "The cat sat on the mat.", "a"),
    (1, None, None),
    (2, "", "a"),
    (3, "The  cat sat\ton the\nmat.", "b"),
    (4, " \n\t ", "b"),
    (5, "x" * 50_000, "b"),
    (5, "x" * 50_000, "b"),
    (6, "é  日本 \xa0 don't\r\n\r\nstop <|endoftext|>", None),
    (None, "The cat sat on the mat.", "c"),
    (7, "word " * 30_000, "c"),
]


@pytest.fixture(scope="session")
def odd(spark):
    rows = [(*row, k, "kept", 0.5) for k, row in enumerate(ODD_ROWS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, keep_id long, size string, ids double")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
