"""Per-connector Markov chains, fitted to each connector's block-to-block status transitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    inline,
    lead,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform_values,
    try_divide,
)

from quarterwatt.operators.blocks import block_count, to_spans
from quarterwatt.plans.statuses import CONNECTOR_KEYS, get_longest_held_status
from quarterwatt.sources.telemetry import Telemetry


def predict_status_probabilities(data: Telemetry, blocks_ahead: int = 16) -> DataFrame:
    """Predict the probability of each status for ``blocks_ahead`` blocks after a connector's last observed block.

    A chain has at most one transition per block of history, and typically a few dozen, so it fits in a single
    row and all steps are computed without a shuffle.
    """
    chains = (
        _estimate_transitions(data)
        .groupBy(*CONNECTOR_KEYS, "to_status")
        .agg(
            sort_array(collect_list(struct("from_status", "chance"))).alias("ways_in"),
            F.max(col("is_current").cast("double")).alias("chance_now"),
        )
        .groupBy(*CONNECTOR_KEYS)
        .agg(
            map_from_entries(collect_list(struct("to_status", "ways_in"))).alias(
                "ways_in"
            ),
            map_from_entries(collect_list(struct("to_status", "chance_now"))).alias(
                "now"
            ),
        )
    )
    forecast = aggregate(
        sequence(lit(1), lit(blocks_ahead)),
        array("now"),
        lambda acc, _: array_append(acc, _apply_markov_step(element_at(acc, -1))),
    )
    return (
        chains.select(
            *CONNECTOR_KEYS, posexplode(forecast).alias("blocks_ahead", "chances")
        )
        .select(
            *CONNECTOR_KEYS,
            "blocks_ahead",
            explode("chances").alias("status", "probability")
        )
        .where((col("blocks_ahead") > 0) & (col("probability") > 0))
    )


def _estimate_transitions(data: Telemetry) -> DataFrame:
    """Estimate transition probabilities (``chance``). ``is_current`` flags the latest status's self-transition."""
    next_status = lead("status").over(
        Window.partitionBy(*CONNECTOR_KEYS).orderBy("time_block")
    )
    self_transition = struct(
        col("status").alias("to_status"), (block_count() - 1).alias("moves")
    )
    exit_transition = struct(
        col("next_status").alias("to_status"), lit(1).cast("long").alias("moves")
    )
    transition_counts = (
        to_spans(get_longest_held_status(data), CONNECTOR_KEYS)
        .withColumn("next_status", next_status)
        .select("*", inline(array(self_transition, exit_transition)))
        .where(col("to_status").isNotNull())
        .groupBy(*CONNECTOR_KEYS, col("status").alias("from_status"), "to_status")
        .agg(
            F.sum("moves").alias("moves"),
            bool_or(col("next_status").isNull()).alias("is_current"),
        )
    )
    # A status seen only in the last block has no observed transitions, so treat it as an absorbing state.
    total_outgoing = F.sum("moves").over(
        Window.partitionBy(*CONNECTOR_KEYS, "from_status")
    )
    return transition_counts.withColumn(
        "chance", coalesce(try_divide("moves", total_outgoing), lit(1.0))
    )


def _apply_markov_step(probabilities: Column) -> Column:
    def add_transition(acc: Column, transition: Column) -> Column:
        return acc + probabilities[transition["from_status"]] * transition["chance"]

    return transform_values(
        "ways_in",
        lambda _, transitions: aggregate(transitions, lit(0.0), add_transition),
    )
