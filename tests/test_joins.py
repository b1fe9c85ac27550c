from pyspark.sql import functions as F

from flowscope.functions.joins import hot_keys, lookup_join


def _fact(spark):
    # One key holds a third of the rows, plus NULL keys and keys missing from the lookup.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 40}", i) for i in range(580)] + \
           [(None, i) for i in range(20)] + [("absent", 1)]
    return spark.createDataFrame(rows, "key string, n int")


def test_hot_key_split_matches_plain_join(spark):
    fact = _fact(spark)
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(40)],
                                   "address string, label string")
    for how in ("left", "inner", "left_semi"):
        plain = fact.join(lookup.withColumnRenamed("address", "key"), "key", how)
        split = lookup_join(fact, lookup, "key", "address", how, hot=hot_keys(fact, "key", sample_fraction=0.5)["key"])
        assert sorted(map(tuple, split.select(*plain.columns).collect()), key=str) == \
            sorted(map(tuple, plain.collect()), key=str), how


def test_hot_rows_never_meet_the_shuffled_lookup(spark):
    fact = _fact(spark)
    lookup = spark.createDataFrame([("hot", "H"), ("k1", "v1")], "address string, label string")
    split = lookup_join(fact, lookup, "key", "address", "left", hot=hot_keys(fact, "key", sample_fraction=0.5)["key"])
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert split.where(F.col("label") == "H").count() == 300


def test_hot_keys_are_the_frequent_values_of_each_column(spark):
    pairs = _fact(spark).selectExpr("key", "if(n < 250, 'big', concat('s', n)) as other")
    found = hot_keys(pairs, "key", "other", hot_share=0.2, sample_fraction=1.0)
    assert found == {"key": ["hot"], "other": ["big"]}
