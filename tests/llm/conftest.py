import pytest
from pyspark.sql import types as T

from spinrate.llm.tables import Workspace

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
    # Names that the operators use for columns of their own.
    T.StructField("hash", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("count", T.StringType()),
])


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of documents from (doc_id, text) or (doc_id, text, source) tuples."""

    def make(*rows):
        return spark.createDataFrame([(row[0], row[1], None, row[2] if len(row) > 2 else None, None, None, None, None) for row in rows], DOCUMENTS)

    return make


@pytest.fixture()
def space(spark):
    return Workspace(spark, "tests")
