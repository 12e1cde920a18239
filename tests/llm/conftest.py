"""Rows that every corpus operator must take: nulls, blanks, repeats and columns with unlucky names."""

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "id long, key string, fingerprint string, n_lines long, n_words long, language string, finish double, row string"
)


@pytest.fixture(scope="session")
def make_docs(spark):
    """A function that turns (doc_id, text[, lang[, source]]) rows into documents with extra columns."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, r[3] if len(r) > 3 else None, None, 7, "k", None, 1, 2, "x", 0.5, None) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs([
        (None, None), (None, "a text without an id, long enough to be a line"), (1, None), (2, ""), (3, " \t\n "), (4, "one"),
        (5, "same text in two rows"), (5, "same text in two rows"), (6, "same text in two rows"), (7, "word " * 30_000), (8, "\n\n\n"), (9, "é漢🙂 \x00 ß"),
    ])
