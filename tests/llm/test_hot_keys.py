import pytest
from pyspark.sql import functions as F

from dewline.llm.hot_keys import salted_join
from tests.llm.corpus import sort_rows

ROWS, TASKS = 60_000, 16


def count_by_group(df):
    return df.groupBy("group").agg(F.count("*").alias("copies"))


def test_salted_join_balances_skewed_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    skewed_df = session.range(ROWS).withColumn("group", F.expr("if(id % 3 = 0, 0, id)"))
    key_counts_df = count_by_group(skewed_df)

    joined_df = salted_join(skewed_df, key_counts_df, "group", key_counts_df)
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    counts = [row[1] for row in partition_counts_df.collect()]
    assert sum(counts) == ROWS
    assert max(counts) < 2 * ROWS / TASKS


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, tiny_slices, how):
    join_keys = [[0.0, 1.0], [-0.0, 1.0], [0.0, 1.0], [2.0], [3.0], None]
    rows = [(i % 50, join_keys[i % len(join_keys)]) for i in range(300)]
    df = spark.createDataFrame(
        [*rows, (None, join_keys[0])], "id long, group array<double>"
    )
    lookup_rows = [
        (join_keys[0], "hot"),
        ([2.0], "warm"),
        ([4.0], "unused"),
        (None, "null"),
    ]
    lookup_df = spark.createDataFrame(lookup_rows, "group array<double>, name string")

    joined_df = salted_join(df, lookup_df, "group", count_by_group(df), how)
    assert sort_rows(joined_df.collect()) == sort_rows(
        df.join(lookup_df, "group", how).collect()
    )
