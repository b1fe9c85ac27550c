import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                          T.StructField("size", T.StringType())])


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text, lang, source) rows, with an extra column that clashes."""
    def build(rows):
        return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "extra") for r in rows], DOCUMENTS)
    return build
