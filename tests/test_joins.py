import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from shelfspark.operators import joins
from tests.support.plans import get_physical_plan
from tests.support.rows import make_df, values


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "a int, b int", [(1, 1), (1, None), (2, 2)])
    lookup_df = make_df(
        spark, "a int, b int, found string", [(1, 1, "full"), (1, None, "half")]
    )
    assert values(joins.lookup(df, lookup_df, ["a", "b"])) == [
        (1, None, None),
        (1, 1, "full"),
        (2, 2, None),
    ]
    matched_df = joins.lookup(df, lookup_df, ["a", "b"], "inner", match_nulls=True)
    assert values(matched_df, "found") == [("full",), ("half",)]


def test_key_membership_joins_do_not_duplicate_rows(spark):
    df = make_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    keys_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert values(joins.with_keys_in(df, keys_df, ["key"])) == [(1,), (1,)]
    assert values(joins.without_keys_in(df, keys_df, ["key"])) == [(None,), (2,)]
    flagged_df = joins.flag_keys_in(df, keys_df, ["key"], "known")
    assert values(flagged_df) == [(None, False), (1, True), (1, True), (2, False)]


def test_lookup_splits_skewed_partition_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        join_key.alias("key"), xxhash64("id").alias("value")
    )
    lookup_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        aggregated_df = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        aggregated_df.collect()
        return "skew=true" in get_physical_plan(aggregated_df)

    assert uses_skew_join(joins.lookup(skewed_df, lookup_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("tile_rows", [7, 1000])
def test_tiled_join_matches_plain_join(spark, tile_rows):
    rng = random.Random(1)
    left_df, right_df = (
        make_df(
            spark,
            f"key int, {name} int",
            [(rng.choice(keys), n % 50) for n in range(80)],
        )
        for name, keys in (("x", [None, 1, 1, 2, 3]), ("y", [None, 1, 1, 2, 4]))
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_rows)
    assert values(joined_df) == values(left_df.join(right_df, "key"))


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    df = make_df(spark, "id int, key int", [(row_id, 1) for row_id in range(200)])
    joined_df = joins.tiled_join(df, df.toDF("other", "key"), ["key"], tile_rows=20)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 200
    assert max(partition_sizes) < sum(partition_sizes) / 4
