from hypothesis import given, settings
from hypothesis import strategies as st

from flowscope.functions.indexing import dense_index


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abcdef", min_size=0, max_size=4)), max_size=60),
       st.booleans(), st.integers(min_value=1, max_value=5))
def test_dense_index_is_dense_and_ordered(spark, values, descending, buckets):
    df = spark.createDataFrame([(v,) for v in values], "k string")
    got = sorted((r.idx, r.k) for r in dense_index(df, "k", descending, buckets=buckets).collect())
    expected = sorted({v for v in values if v is not None}, reverse=descending)
    assert [k for _, k in got] == expected
    assert [i for i, _ in got] == list(range(len(expected)))
