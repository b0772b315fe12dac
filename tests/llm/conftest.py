import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table from (doc_id, text) rows."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "site", len(t or "")) for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long")
    return make
