import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tables(spark):
    """Folder of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def documents(spark):
    """Make a document table of (doc_id, text) rows."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], DOCS)

    return make
