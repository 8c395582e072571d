"""Rows made up for these tests: odd texts that every operator has to take."""

import pytest

from corpus_rows import prose


@pytest.fixture
def odd_docs(spark):
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (2, None), (3, ""), (4, " \n\t "), (5, "é"), (None, prose(2, 30)),
            (6, prose(3, 20_000)), (7, "x" * 50_000), (8, "one two"), (9, "ONE two")]
    return spark.createDataFrame([(i, t, "en", "clash", 0) for i, t in rows],
                                 "doc_id long, text string, lang string, component string, score int")
