import pytest


@pytest.fixture
def odd_docs(spark):
    """Made up for the tests: null, empty and blank texts, repeated rows, a null source and a column that clashes."""
    text = "the cat sat on the mat and looked at the moon " * 8
    rows = [(1, text, "en", "a", 1), (1, text, "en", "a", 1), (2, None, None, None, 2), (3, "", "en", "b", 3), (4, " \n\t", None, "b", 4), (5, "12 34 !!", "en", None, 5), (6, "cat", "en", "a", 6)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")
