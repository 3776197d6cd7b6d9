import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The documents that hold NULLs and repeated texts."""
    return spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))


@pytest.fixture
def odd_rows(spark):
    """Made-up documents: NULLs in every column, empty, blank and repeated rows, rows without
    an id, and columns named like helpers of the operators."""
    rows = [(1, "one two three four five six", "en", "a", 0, "x"), (1, "one two three four five six", "en", "a", 0, "x"),
            (2, "one two three four five six", None, None, 1, "y"), (3, None, "en", "a", 2, "z"), (4, "", None, "b", 3, None),
            (5, " \n\t ", "fr", "b", 4, None), (None, "no id here", "en", None, 5, None), (None, "no id here", "en", None, 5, None),
            (7, "12 34", "en", "c", 6, None), (8, "word " * 5000, "en", "c", 7, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row int, size string")
