import pytest

KINDS = "doc_id long, text string, lang string, label string, quality_rules string, words string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of made-up documents from texts; other columns clash with names that the
    operators use."""

    def make(texts, ids=None):
        rows = [(i, t, None, "x", "y", None) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, KINDS)

    return make
