"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.support import collect_sorted_tuples
from tillguard.operators import skew
from tillguard.operators.graph import connected_components
from tillguard.sources import scratch


@pytest.fixture
def unaided(spark, monkeypatch):
    """Return a session with broadcast joins and AQE disabled, using 100 rows per salt."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("count", [None, "if(key = 0, 2000, 1)"])
def test_join_staged_distributes_hot_key_and_matches_unsalted_join(unaided, how, count):
    skewed_df = unaided.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id END AS key", "id"
    )
    lookup_df = scratch.stage(
        unaided.range(5000).selectExpr("id AS key", "-id AS value")
    )
    joined_df = skew.join_staged(skewed_df, lookup_df, "key", how, count)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", how)
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == 0).alias("hot")
    )
    assert max(row.hot for row in partition_counts_df.collect()) < 700


def test_salted_join_includes_keys_beyond_hot_key_limit(unaided, monkeypatch):
    monkeypatch.setattr(skew, "_MAX_HOT_KEYS", 1)
    skewed_df = unaided.range(900).selectExpr("id % 3 AS key", "id")
    lookup_df = unaided.range(3).toDF("key")
    assert collect_sorted_tuples(
        skew.salted_join(skewed_df, lookup_df, "key")
    ) == collect_sorted_tuples(skewed_df)
    assert skew.salted_join(skewed_df.limit(0), lookup_df, "key").isEmpty()


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="inner and left"):
        skew.salted_join(spark.range(1), spark.range(1), "id", "full")


def test_connected_components_handles_star_graphs_with_salted_hubs(unaided):
    edges_df = unaided.range(2, 1000).selectExpr("array(id % 2, id) AS members")
    component_stats_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.count("*"), F.min("node"), F.max("node"))
    )
    assert collect_sorted_tuples(component_stats_df.drop("component")) == [
        (500, 0, 998),
        (500, 1, 999),
    ]
