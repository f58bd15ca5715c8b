"""Small document tables with odd rows."""

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int, size int, others string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source); extra columns carry names that operators use themselves."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), 1, 1, "x") for r in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """NULLs in any column, empty and blank texts, a long text, repeated rows and a repeated id."""
    return make_docs([(1, "one two three four"), (1, "one two three four"), (1, "another text"), (None, "one two three four"),
                      (2, None), (3, ""), (4, " \n\t "), (5, "word " * 50_000, None), (None, None, None), (6, "é漢字 \U0001f600 x", "t")])
