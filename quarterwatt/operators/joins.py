"""Equi-joins that stay parallel when the join key is skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from quarterwatt.session import checkpoint
from quarterwatt.settings import (
    MAX_BROADCAST_BYTES,
    MAX_FAN_OUT,
    get_hot_key_task_count,
)

# The Bloom filter is broadcast as rows of 32 64-bit words. The row size includes the key and header overhead.
FILTER_ROW_WORDS, FILTER_ROW_BYTES = 32, 320
# Allowing this many bytes of the broadcast limit per key keeps the false positive rate below 1%.
BLOOM_FILTER_BYTES_PER_KEY = 4


def look_up(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup ``table`` with few rows per key.

    AQE splits a skewed partition only if both sides are shuffled for the join itself, which is not the case for
    a table just aggregated by the join key. Wrapping the key in a struct forces that shuffle.
    """
    lookup_df = (
        table.where(col(key).isNotNull()).withColumn("_key", struct(key)).drop(key)
    )
    return rows.join(lookup_df, struct(key) == col("_key"), how).drop("_key")


def fits_broadcast(table: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether the table's total size is within the broadcast limit. Triggers a Spark job."""
    return (table.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= MAX_BROADCAST_BYTES.of(
        table.sparkSession
    )


def broadcast_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within the limit. Larger tables use a shuffle join."""
    return broadcast(table) if fits_broadcast(table, row_bytes) else table


def bloom_filter_rows(rows: DataFrame, table: DataFrame, key_hash: Column) -> DataFrame:
    """Filter ``rows`` to the keys in a ``table`` of any size without shuffling ``rows``. Allows false positives.

    Uses a blocked Bloom filter that sets three bits in one word per key. ``table`` is counted eagerly to size the
    filter at one word per key (a false positive rate of about 1 in 2,000), capped at the broadcast limit.
    """
    max_filter_rows = MAX_BROADCAST_BYTES.of(table.sparkSession) // FILTER_ROW_BYTES
    row_index = pmod(
        key_hash,
        lit(max(1, min(-(-table.count() // FILTER_ROW_WORDS), max_filter_rows))),
    )
    word_index = shiftright(key_hash, 58).bitwiseAND(FILTER_ROW_WORDS - 1).cast("int")
    # No masking is needed: shiftleft uses only the low six bits of the shift amount.
    bit_offsets = [shiftright(key_hash, shift).cast("int") for shift in (40, 46, 52)]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)

    words = [
        bit_or(when(col("place") == i, col("bits")).otherwise(0))
        for i in range(FILTER_ROW_WORDS)
    ]
    bloom_df = (
        table.select(
            row_index.alias("_row"), word_index.alias("place"), mask.alias("bits")
        )
        .groupBy("_row")
        .agg(array(*words).alias("_words"))
    )
    might_contain = col("_words")[word_index].bitwiseAND(mask) == mask
    return rows.join(
        broadcast(bloom_df), (row_index == col("_row")) & might_contain, "semi"
    )


@dataclass(frozen=True)
class Recipients:
    """The target table of fan-out joins on one or more keys, with its size and skew statistics.

    Spark plans a join from its input sizes, but the cost of a fan-out join depends on its output: a few thousand
    blocks for one serial become billions of rows if a third of all chargers share that serial. Spark also estimates
    the size of a many-to-many join result as the product of its inputs, so it would not broadcast even a tiny one.
    """

    table: DataFrame
    is_small: bool = False
    # Maps each join key column to the hashes of its hot keys (values with a high fan-out).
    crowded: Mapping[str, list[int]] = field(default_factory=dict)

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str]) -> "Recipients":
        """Compute the size and hot keys of a table with a flat schema. Triggers one Spark job."""
        spark = table.sparkSession
        string_sizes = [
            coalesce(octet_length(c), lit(0)) + 8
            for c, dtype in table.dtypes
            if dtype == "string"
        ]
        row_bytes = sum(string_sizes, lit(8 + 8 * len(table.columns)))
        # Count each row once per key column, and once more for the table total.
        groups = posexplode(
            array(*(when(isnotnull(key), xxhash64(key)) for key in keys), lit(0))
        )
        total_index = len(keys)
        top_groups = (
            table.select(row_bytes.alias("bytes"), groups.alias("key_no", "value"))
            .where(col("value").isNotNull())
            .groupBy("key_no", "value")
            .agg(count("*").alias("recipients"), F.sum("bytes").alias("bytes"))
            .where(
                (col("recipients") > MAX_FAN_OUT.of(spark))
                | (col("key_no") == total_index)
            )
            .orderBy(desc("recipients"), desc("key_no"))
            .take(get_hot_key_task_count(spark))
        )
        total_bytes = top_groups[0].bytes if top_groups else 0
        hot_keys = {
            key: [row.value for row in top_groups if row.key_no == key_no]
            for key_no, key in enumerate(keys)
        }
        return cls(table, total_bytes <= MAX_BROADCAST_BYTES.of(spark), hot_keys)

    def receive(
        self, rows: DataFrame, key: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Inner join ``rows`` to the table on ``key``, adding only the table's ``columns`` if specified."""
        table = (
            self.table
            if columns is None
            else self.table.select(*dict.fromkeys([key, *columns]))
        )
        hot_keys = self.crowded.get(key)
        if self.is_small:
            probe_df = (
                rows.repartition(
                    get_hot_key_task_count(rows.sparkSession), *rows.columns
                )
                if hot_keys
                else rows
            )
            return probe_df.join(broadcast(table), key)
        if not hot_keys:
            return rows.join(table, key)

        rows = checkpoint(rows)
        is_hot_key = xxhash64(key).isin(hot_keys)
        hot_joined_df = _salted_join(
            rows.where(is_hot_key), table.where(is_hot_key), key
        )
        return rows.where(~is_hot_key).join(table, key).unionByName(hot_joined_df)


def _salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join with both sides salted over a square grid of partitions.

    Each left record is replicated across one grid row and each right record across one grid column, so every
    matching pair is joined exactly once.
    """
    grid_size = isqrt(get_hot_key_task_count(left.sparkSession))

    def add_salt(rows: DataFrame, salt_stride: int, replica_stride: int) -> DataFrame:
        first_cell = pmod(F.hash(*rows.columns), lit(grid_size)) * salt_stride
        cells = sequence(
            first_cell,
            first_cell + (grid_size - 1) * replica_stride,
            lit(replica_stride),
        )
        # Hash partitioning would assign several cells to one task and leave other tasks idle.
        return rows.withColumn("_cell", explode(cells)).repartitionById(
            grid_size * grid_size, "_cell"
        )

    return (
        add_salt(left, grid_size, 1)
        .join(add_salt(right, 1, grid_size).hint("merge"), [key, "_cell"])
        .drop("_cell")
    )
