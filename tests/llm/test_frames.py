from pyspark.sql import functions as F

from yearling.llm.frames import skew_join_aggregate, salt_keys


def make_skewed_df(spark):
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_skew_join_aggregate_splits_hot_key(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    df = make_skewed_df(spark)
    joined = skew_join_aggregate(df, df.groupBy("key").count(), "key")
    assert (
        sorted(row["count"] for row in joined.collect())
        == [1] * 20_000 + [10_000] * 10_000
    )
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_salting_splits_only_large_groups(spark):
    salted = salt_keys(make_skewed_df(spark), ["key"], "id", lane_rows=500)
    sizes = salted.groupBy("key", "lane").count().collect()
    assert sum(row["count"] for row in sizes) == 30_000
    assert max(row["count"] for row in sizes) < 600
    assert {row.lane for row in sizes if row.key} == {0}


def test_salting_splits_group_with_null_key(spark):
    df = spark.range(10_000).selectExpr("id", "1 AS home", "nullif(id % 2, 0) AS crowd")
    salted = salt_keys(df, ["home", "crowd"], "id", lane_rows=500)
    sizes = [row["count"] for row in salted.groupBy("crowd", "lane").count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 600
