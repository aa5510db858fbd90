"""Test that lookup joins match a plain join while spreading hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from ringledger.operators import joins
from ringledger.operators.joins import lookup, salted_lookup
from tests.comparison import assert_same_rows

ROWS = 24_000


@pytest.fixture
def sides(spark, configure):
    """Return a DataFrame with a skewed join key and a lookup table aggregated by that key."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(0, ROWS, 1, 8).selectExpr(
        "CASE WHEN id % 4 > 0 THEN 0 WHEN id % 100 > 0 THEN id END AS key",
        "xxhash64(id) AS value",
    )
    lookup_df = (
        spark.range(ROWS)
        .selectExpr("nullif(id DIV 2, 1) AS key")
        .groupBy("key")
        .count()
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookup_matches_plain_join(sides, join, how):
    skewed_df, lookup_df = sides
    expected = skewed_df.join(lookup_df, "key", how).collect()
    assert_same_rows(join(skewed_df, lookup_df, ["key"], how).collect(), expected)


def get_max_partition_size(df):
    # Spark splits partitions by byte size, so use "value" to stop it being pruned from the shuffle.
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("value")).collect()
    )
    return max(size for _, size, _ in partition_stats)


def test_aqe_splits_skewed_lookup_partitions(sides, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df, lookup_df = sides
    assert get_max_partition_size(skewed_df.join(lookup_df, "key")) >= 0.75 * ROWS
    assert get_max_partition_size(lookup(skewed_df, lookup_df, ["key"])) < 0.25 * ROWS


def test_salting_spreads_hot_key_without_aqe(sides, configure):
    configure("spark.sql.adaptive.enabled", "false")
    assert get_max_partition_size(salted_lookup(*sides, ["key"])) < 0.5 * ROWS


def test_salting_spreads_hot_key_from_single_input_partition(sides, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df, lookup_df = sides
    assert (
        get_max_partition_size(
            salted_lookup(skewed_df.coalesce(1), lookup_df, ["key"], row_id="value")
        )
        < ROWS / 2
    )


def test_only_small_file_backed_tables_get_broadcast_hint(
    spark, sides, tmp_path, monkeypatch
):
    skewed_df, computed_df = sides
    path = str(tmp_path / "100% é")
    computed_df.write.parquet(path)

    def is_broadcast(lookup_df):
        joined_df = skewed_df.join(joins.broadcast_if_small(lookup_df), "key")
        return (
            "Broadcast"
            in spark.sql("EXPLAIN SELECT * FROM {t}", t=joined_df).first()[0]
        )

    assert is_broadcast(spark.read.parquet(path)) and not is_broadcast(computed_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert not is_broadcast(spark.read.parquet(path))
