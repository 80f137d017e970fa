"""Small made-up documents for the text operators, odd rows included."""

from __future__ import annotations

import pytest

from llm_prose import prose

COLUMNS = "doc_id long, text string, lang string, key string, keep int, score double, lang_pred string, token_ids string, found string, version int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and columns named like the operators' own."""
    texts = [(1, prose(1), "en"), (1, prose(1), "en"), (2, None, "en"), (3, "", None), (4, "?!  ...", "de"), (None, prose(2), "en"),
             (None, None, None), (5, "hey " * 60_000, "en"), (6, "x" * 70_000, "de"), (7, " \n\t ", "de"), (8, "é漢😀\x00  ß", None)]
    return spark.createDataFrame([(*row, "k", 1, 0.5, "p", "t", "f", 1) for row in texts], COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
