import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a documents table, spread over partitions, from (text, lang, source) rows numbered from 0."""
    def make(rows, start=0):
        rows = [(i, *(row if isinstance(row, tuple) else (row, "en", "a"))) for i, row in enumerate(rows, start)]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], COLUMNS).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/documents.parquet")
