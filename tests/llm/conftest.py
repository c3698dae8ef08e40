import pytest

# Made-up rows: nulls, empty and blank texts, repeated rows, ties, a long text, and columns
# whose names the operators also use inside.
SCHEMA = "doc_id long, text string, lang string, source string, hash string, size int, component string"
BASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
ROWS = [
    (1, BASE, "en", "a"),
    (2, BASE.upper(), "en", "a"),
    (3, BASE + " seventeen", "en", "b"),
    (4, BASE + " seventeen", None, None),
    (5, None, "en", "b"),
    (6, "", "en", "c"),
    (7, " \n\t ", None, "c"),
    (8, "Été É é", "fr", "c"),
    (9, "été É é", "fr", None),
    (10, "short", "en", "a"),
    (10, "short", "en", "a"),
    (11, "word " * 30000, "en", "a"),
    (None, "no id here", "en", "b"),
    (12, "x<|endoftext|>  y\r\n 12½ ", "en", "b"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(*row, "h", 1, "c") for row in ROWS], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
