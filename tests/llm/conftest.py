"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

KINDS = "doc_id long, text string, lang string, source string, n_chars long, n int, key string, hash_a long, probability string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, lang, source) rows.

    Its further columns have names that operations use for their own steps.
    """

    def make(rows):
        full = [(*row, *(None,) * (4 - len(row)), len(row[1] or ""), 1, "k", 2, "p") for row in rows]
        return spark.createDataFrame(full, KINDS)

    return make


ODD_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, "one"),
    (5, "one"),
    (None, "one two three four five six"),
    (7, "word " * 3000),
    (8, "a b c\n\n\na b c"),
    (9, "é ü \x0b ñ   x\x00y"),
]
