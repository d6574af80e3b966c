import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from (doc_id, text) pairs."""

    def make(rows):
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    return make
