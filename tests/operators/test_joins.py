import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, xxhash64

from quarterwatt.operators.joins import (
    BLOOM_FILTER_BYTES_PER_KEY,
    Recipients,
    look_up,
    bloom_filter_rows,
)
from quarterwatt.settings import MAX_BROADCAST_BYTES
from tests.comparison import assert_same_rows, collect_sorted_rows


def make_skewed_df(spark, row_count: int, id_column: str):
    """Build a DataFrame with key 1 in a third of the rows, some null keys, and at most two rows for any other key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 10 <> 1 THEN id div 2 END AS key"
    return spark.range(0, row_count, 1, 8).selectExpr(key_expr, f"id AS {id_column}")


def test_lookup_against_aggregate_uses_skew_join_for_hot_key(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = make_skewed_df(spark, 30_000, "id")
    counts_df = skewed_df.groupBy("key").count()

    joined_df = look_up(skewed_df, counts_df, "key")
    assert_same_rows(joined_df, skewed_df.join(counts_df, "key", "left"))
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_hot_key_fan_out_is_distributed_across_tasks(spark, setting, max_bytes):
    setting("spark.sql.shuffle.partitions", 8)
    setting(MAX_BROADCAST_BYTES.name, max_bytes)
    blocks_df = make_skewed_df(spark, 600, "block")
    recipients_df = make_skewed_df(spark, 900, "recipient")
    recipients = Recipients.measure(recipients_df, ["recipient", "key"])
    assert recipients.is_small == bool(max_bytes)
    assert {key: len(values) for key, values in recipients.crowded.items()} == {
        "recipient": 0,
        "key": 1,
    }

    joined_df = recipients.receive(blocks_df, "key")
    assert_same_rows(joined_df, blocks_df.join(recipients_df, "key"))
    rows_per_task = [
        count
        for _, count in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert max(rows_per_task) < sum(rows_per_task) / 4


@pytest.mark.parametrize(
    ("bytes_per_key", "most_others"),
    [(100, 0.001), (BLOOM_FILTER_BYTES_PER_KEY, 0.01), (0, 1)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, setting, bytes_per_key, most_others
):
    n_keys = 2_000_000
    setting(MAX_BROADCAST_BYTES.name, bytes_per_key * n_keys)
    filtered_df = bloom_filter_rows(
        spark.range(2 * n_keys), spark.range(n_keys), xxhash64("id")
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") < n_keys), count_if(col("id") >= n_keys)
    ).first()
    assert true_positives == n_keys and false_positives <= most_others * n_keys
