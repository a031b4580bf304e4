"""Forecasts for the time blocks after a cutoff, trained only on events before it.

Both models aggregate historical counts by hour of day. Sparse estimates are shrunk towards a coarser-grained
prior, weighted as a fixed number of blocks. Counts are integers, so results are exactly reproducible.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from quarterwatt.functions.clock import (
    BLOCK,
    HOUR,
    MICROSECOND,
    day_of_week,
    timestamp_literal,
    slot_of_day,
    time_steps,
)
from quarterwatt.operators.blocks import expand_spans
from quarterwatt.period import Period
from quarterwatt.plans.vehicles import build_primary_pair_spans
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry

HORIZON = timedelta(days=2)

# Features that a vehicle's per-block transition probability is conditioned on.
CONTEXT_COLUMNS = ("is_weekend", "hour", "was_plugged")

# Prior weights, as pseudo-counts of observed blocks.
FLEET_PRIOR_BLOCKS = 4
ANY_DAY_PRIOR_BLOCKS = 16
WHOLE_HOUR_PRIOR_BLOCKS = 16


def predict_plug_in_probabilities(
    data: Telemetry, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict the ``probability`` that each vehicle is plugged in during each block from ``cutoff``.

    Each vehicle is modelled as a two-state Markov chain with transition probabilities conditioned on the hour
    and weekend flag. The forecast starts from the last known state and gradually converges to the vehicle's
    daily pattern.
    """
    counts = checkpoint(
        _count_transitions(data.within(Period(end=cutoff - MICROSECOND)), cutoff)
    )
    vehicles = counts.groupBy("vehicle_id").agg(
        bool_or("plugged_at_cut").alias("plugged_at_cut")
    )
    sorted_probs = sort_array(collect_list(struct(*CONTEXT_COLUMNS, "chance")))[
        "chance"
    ]
    chains = (
        _estimate_transition_probabilities(vehicles, counts)
        .groupBy("vehicle_id", "plugged_at_cut")
        .agg(sorted_probs.alias("chances"))
    )

    def append_next_probability(acc: Column, block: Column) -> Column:
        is_weekend, hour = _calendar_features(timestamp_micros(block))
        unplugged_index = 2 * (24 * is_weekend.cast("int") + hour)
        p_plug_in = col("chances")[unplugged_index]
        p_unplug = col("chances")[unplugged_index + 1]
        p_plugged = element_at(acc, -1)
        return array_append(
            acc, p_plugged * (1 - p_unplug) + (1 - p_plugged) * p_plug_in
        )

    blocks = _forecast_blocks(cutoff, horizon)
    forecast = aggregate(
        blocks, array(col("plugged_at_cut").cast("double")), append_next_probability
    )
    return (
        chains.select("vehicle_id", posexplode(forecast).alias("step", "plugged"))
        .where(col("step") > 0)
        .select(
            "vehicle_id",
            timestamp_micros(element_at(blocks, col("step"))).alias("time_block"),
            least("plugged", lit(1.0)).alias("probability"),
        )
    )


def predict_area_charging(
    data: Telemetry, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict the number of charging vehicles (``expected_vehicles``) per price area and block from ``cutoff``.

    The estimate is the area's mean for the same time slot and day type, shrunk towards its hourly mean.
    """
    slot = slot_of_day("time_block", BLOCK).alias("slot")
    history = checkpoint(
        expand_spans(
            build_primary_pair_spans(
                data.within(Period(end=cutoff - MICROSECOND))
            ).where(col("price_area").isNotNull())
        )
        .groupBy("price_area", "time_block")
        .agg(count_if("is_charging").alias("charging"))
        .groupBy("price_area", *_calendar_features("time_block"), slot)
        .agg(F.sum("charging").alias("charging"), count("*").alias("blocks"))
    )
    hourly_means = history.groupBy("price_area", "hour").agg(
        (F.sum("charging") / F.sum("blocks")).alias("hour_mean")
    )
    expected = _shrink_to_prior(
        col("hour_mean"), WHOLE_HOUR_PRIOR_BLOCKS, col("charging"), col("blocks")
    )
    return (
        history.select("price_area")
        .distinct()
        .select(
            "price_area", explode(_forecast_blocks(cutoff, horizon)).alias("time_block")
        )
        .withColumn("time_block", timestamp_micros("time_block"))
        .select("*", *_calendar_features("time_block"), slot)
        .join(hourly_means, ["price_area", "hour"], "left")
        .join(history, ["price_area", "is_weekend", "hour", "slot"], "left")
        .fillna(0)
        .select("price_area", "time_block", expected.alias("expected_vehicles"))
    )


def _count_transitions(history: Telemetry, cutoff: datetime) -> DataFrame:
    """Count observed ``blocks`` and state ``switches`` per vehicle, day type, hour and previous state."""
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("time_block")
    is_plugged = col("is_plugged_in")
    is_latest = lead("time_block").over(vehicle_window).isNull()
    # Forward-fill each vehicle's last reported state up to the cutoff.
    last_block = greatest(
        "last_block", when(is_latest, timestamp_literal(cutoff - BLOCK))
    )
    known_state_spans = build_primary_pair_spans(history).where(is_plugged.isNotNull())
    spans = known_state_spans.select(
        "vehicle_id",
        "time_block",
        last_block.alias("last_block"),
        is_plugged,
        when(
            is_plugged != lag(is_plugged).over(vehicle_window), col("time_block")
        ).alias("switched_in"),
        (is_latest & is_plugged).alias("plugged_at_cut"),
    )
    is_transition = col("switched_in").eqNullSafe(col("time_block"))
    return (
        expand_spans(spans)
        .groupBy(
            "vehicle_id",
            *_calendar_features("time_block"),
            (is_plugged != is_transition).alias("was_plugged")
        )
        .agg(
            count("*").alias("blocks"),
            count_if(is_transition).alias("switches"),
            bool_or("plugged_at_cut").alias("plugged_at_cut"),
        )
    )


def _estimate_transition_probabilities(
    vehicles: DataFrame, counts: DataFrame
) -> DataFrame:
    """Estimate each vehicle's transition probability (``chance``) in all 96 contexts, including unobserved ones."""
    fleet_priors = counts.groupBy("hour", "was_plugged").agg(
        (F.sum("switches") / F.sum("blocks")).alias("fleet_chance")
    )
    contexts = (
        vehicles.withColumn("is_weekend", explode(lit([False, True])))
        .withColumn("hour", explode(lit(list(range(24)))))
        .withColumn("was_plugged", explode(lit([False, True])))
    )
    all_days_window = Window.partitionBy("vehicle_id", "hour", "was_plugged")
    vehicle_prior = _shrink_to_prior(
        col("fleet_chance"),
        FLEET_PRIOR_BLOCKS,
        F.sum("switches").over(all_days_window),
        F.sum("blocks").over(all_days_window),
    )
    return (
        contexts.join(
            counts.drop("plugged_at_cut"), ["vehicle_id", *CONTEXT_COLUMNS], "left"
        )
        # Safe to broadcast: two rows per hour of day.
        .join(broadcast(fleet_priors), ["hour", "was_plugged"], "left")
        .fillna(0, ["fleet_chance", "switches", "blocks"])
        .withColumn(
            "chance",
            _shrink_to_prior(
                vehicle_prior, ANY_DAY_PRIOR_BLOCKS, col("switches"), col("blocks")
            ),
        )
    )


def _shrink_to_prior(
    prior: Column, prior_blocks: int, total: Column, observed_blocks: Column
) -> Column:
    return (total + prior * prior_blocks) / (observed_blocks + prior_blocks)


def _calendar_features(time_col: Column | str) -> list[Column]:
    return [
        (day_of_week(time_col) > 5).alias("is_weekend"),
        slot_of_day(time_col, HOUR).alias("hour"),
    ]


def _forecast_blocks(cutoff: datetime, horizon: timedelta) -> Column:
    return time_steps(
        timestamp_literal(cutoff), timestamp_literal(cutoff + horizon - BLOCK), BLOCK
    )
