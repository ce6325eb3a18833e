"""Table operators on small rows built here: a hot key, NULL keys, repeated
rows and repeated dimension keys."""

import pytest

from blotter.operators import extreme_distinct, latest_per_key, lookup_join, top_n_per_group
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark


@pytest.fixture()
def fact(spark):
    rows = [(i, 1, f"r{i}") for i in range(300)]          # one hot key
    rows += [(1000 + i, i % 5, f"s{i}") for i in range(40)]
    rows += [(2000, None, "no key"), (2001, None, "no key"), (5, 1, "r5")]  # NULL keys, a repeated row
    return spark.createDataFrame(rows, "id long, k int, v string")


@pytest.fixture()
def dim(spark):
    rows = [(1, "one"), (2, "two"), (2, "two again"), (3, "three"), (None, "null key"), (9, "unused")]
    return spark.createDataFrame(rows, "k int, label string")


@pytest.fixture()
def settings(spark):
    saved = {}

    def put(values):
        for key, value in values.items():
            saved.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield put
    for key, value in saved.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_the_same_broadcast_or_shuffled(settings, fact, dim, how):
    columns = lookup_join(fact, dim, "k", how).columns
    broadcast = rows_of_spark(lookup_join(fact, dim, "k", how), columns)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert rows_of_spark(lookup_join(fact, dim, "k", how), columns) == broadcast
    assert sum(broadcast.values()) == (309 + 2 * 8 + 8) + (8 + 8 + 2) * (how == "left")


def test_a_hot_block_is_split_over_tasks(spark, settings):
    """Rows of one busy block hold nothing that tells them apart."""
    settings({
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    })
    busy = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 10 < 9, 1, cast(id % 500 as int)) as area", "34.05D as lat", "-118.25D as lon"
    )
    areas = spark.range(500).selectExpr("cast(id as int) as area", "concat('area ', id) as name")
    joined = lookup_join(busy, areas, "area").withColumn("task", F.spark_partition_id())
    assert joined.where("area = 1").select("task").distinct().count() > 1
    assert joined.count() == 200_000


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, "x")], "k int, line long, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "line").collect())
    assert got == [(1, 30, "c"), (2, 5, "x")]


def test_ranking_keeps_ties(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 2, 10), ("a", 3, 9), ("a", 4, 8), ("a", 5, 7), ("b", 1, 1)], "g string, m int, n int"
    )
    dense = top_n_per_group(df, ["g"], F.col("n").desc(), n=3, method="dense")
    assert sorted((r.g, r.m, r.ranking) for r in dense.collect()) == [
        ("a", 1, 1), ("a", 2, 1), ("a", 3, 2), ("a", 4, 3), ("b", 1, 1),
    ]
    gapped = top_n_per_group(df, ["g"], F.col("n").desc(), n=3, method="rank")
    assert sorted((r.g, r.m, r.ranking) for r in gapped.collect()) == [("a", 1, 1), ("a", 2, 1), ("a", 3, 3), ("b", 1, 1)]


def test_extreme_distinct_values(spark):
    df = spark.createDataFrame([(v,) for v in [5, 5, 3, None, 9, 1, 9, 7]], "income int")
    top = [(r.income, r.value_rank) for r in extreme_distinct(df, "income", 3, highest=True).collect()]
    low = [(r.income, r.value_rank) for r in extreme_distinct(df, "income", 3, highest=False).collect()]
    assert sorted(top) == [(5, 3), (7, 2), (9, 1)]
    assert sorted(low) == [(1, 1), (3, 2), (5, 3)]
