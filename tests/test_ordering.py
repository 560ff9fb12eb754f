from pyspark.sql import functions as F

from flowmetrics.operators.ordering import first_k, running_total_before, with_position


def test_with_position_is_gap_free_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    got = with_position(df, [F.desc("v")], partitions=5).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 1001))
    assert [r["v"] for r in got] == sorted(range(1000), reverse=True)


def test_running_total_before(spark):
    df = spark.createDataFrame([(v, w) for v, w in [(3, 2), (1, 5), (2, 1), (10, 4)]], "v int, w bigint")
    got = {r["v"]: r["before"] for r in running_total_before(df, [F.asc("v")], "w", "before", 3).collect()}
    assert got == {1: 0, 2: 5, 3: 6, 10: 8}


def test_first_k_keeps_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (0, None), (2, "b")], "t int, v string")
    got = [(r["position"], r["t"]) for r in first_k(df, [F.asc("t"), F.asc_nulls_last("v")], 3).collect()]
    assert got == [(1, 0), (2, 1), (3, 1)]


def test_sort_rows_null_placement(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "k int")
    from flowmetrics.operators.ordering import sort_rows

    assert [r["k"] for r in sort_rows(df, ["k"]).collect()] == [1, 2, None]
    assert [r["k"] for r in sort_rows(df, ["k"], nulls_last=False).collect()] == [None, 1, 2]
    assert [r["k"] for r in sort_rows(df, ["k"], descending=True).collect()] == [2, 1, None]


def test_positions_of_many_rows_with_other_columns(spark):
    rows = spark.range(50_000).select(
        F.xxhash64("id").alias("k"), F.col("id").alias("x"), F.repeat(F.lit("y"), F.lit(20)).alias("y"))
    found = with_position(rows, [F.asc("k")]).select("position", "k").orderBy("k").collect()
    assert [r["position"] for r in found] == list(range(1, 50_001))


def test_running_total_with_other_columns(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("k"), F.lit(2).alias("w"), F.col("id").alias("x"))
    found = running_total_before(rows, [F.asc("k")], "w", "before").orderBy("k").collect()
    assert [r["before"] for r in found] == list(range(0, 40_000, 2))
