"""Estimate smart-charging gains by rescheduling charging within each stay (plug-in session) to flatten area load.

The objective, the sum of squared loads, is convex, and valley filling is optimal for one stay with all others fixed.
An area's stays are hash-partitioned into task-sized groups (the ``team`` column). In each pass, every group is
re-optimized assuming all groups make the same load change, which cannot increase the objective. Iteration stops
when a lower bound shows the plan is within tolerance of the optimum.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quarterwatt.functions.clock import BLOCK, shift
from quarterwatt.operators.blocks import block_count, expand_spans
from quarterwatt.operators.joins import look_up
from quarterwatt.plans.vehicles import build_primary_pair_spans
from quarterwatt.session import staged
from quarterwatt.sources.telemetry import Telemetry

STAY_KEY = ["vehicle_id", "stay_start"]
MAX_PASSES = 200
SWEEPS_PER_PASS = 30


def plan_flattened_charging(
    telemetry: Telemetry, tolerance: float = 0.008, team_blocks: int = 500_000
) -> DataFrame:
    """Compute ``planned_share``, the fraction of each plugged-in block that a vehicle should spend charging.

    A stay's shares sum to its number of ``was_charging`` blocks. In every grid area, the sum of squared loads is
    within a relative ``tolerance`` of the minimum. Each group has about ``team_blocks`` rows.
    """
    stays_df = staged(
        _build_stay_spans(telemetry).withColumn("area", struct("grid_area")), "stays"
    )
    group_counts_df = stays_df.groupBy("area").agg(
        ceil(F.sum(block_count()) / team_blocks).alias("teams")
    )
    initial_columns = {
        "team": pmod(xxhash64(*STAY_KEY), "teams"),
        "planned_share": lit(0.0),
        "load": lit(0.0),
    }
    plan_df = expand_spans(
        look_up(stays_df, group_counts_df, "area")
        .drop("area")
        .withColumns(initial_columns)
    )
    # Input timestamps carry the session time zone, but must be returned as UTC.
    arrow_schema = to_arrow_schema(plan_df.schema)

    def replan(group: pa.Table) -> pa.Table:
        return _replan_group(group, tolerance / 4).cast(arrow_schema)

    for _ in range(MAX_PASSES):
        shares_df = staged(
            plan_df.groupBy("grid_area", "team")
            .applyInArrow(replan, plan_df.schema)
            .drop("load"),
            "plan",
        )
        slots_df = shares_df.withColumn("slot", struct("grid_area", "time_block"))
        plan_df = look_up(
            slots_df,
            slots_df.groupBy("slot").agg(F.sum("planned_share").alias("load")),
            "slot",
        ).drop("slot")
        if _has_converged(plan_df, tolerance):
            return shares_df.select(
                "vehicle_id",
                "time_block",
                "grid_area",
                "stay_start",
                "was_charging",
                "planned_share",
            )
    raise RuntimeError(
        f"The plan was not within {tolerance:.1%} of the best after {MAX_PASSES} passes"
    )


def _build_stay_spans(telemetry: Telemetry) -> DataFrame:
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("time_block")
    is_contiguous = shift(lag("last_block").over(vehicle_window), BLOCK).eqNullSafe(
        col("time_block")
    )
    was_charging = col("is_charging").eqNullSafe(True).alias("was_charging")
    return (
        build_primary_pair_spans(telemetry)
        .where("is_plugged_in")
        .withColumn("stay_start", when(~is_contiguous, col("time_block")))
        .withColumn("stay_start", F.max("stay_start").over(vehicle_window))
        .select(*STAY_KEY, "grid_area", "time_block", "last_block", was_charging)
    )


def _has_converged(plan_df: DataFrame, tolerance: float) -> bool:
    """Check whether every area's sum of squared loads is within ``tolerance`` of a lower bound on the optimum.

    By convexity, the bound is twice the total cost of each stay's lowest-load blocks, minus the current sum of squares.
    """
    stay_window = Window.partitionBy(*STAY_KEY)
    is_lowest_load = row_number().over(stay_window.orderBy("load")) <= count_if(
        "was_charging"
    ).over(stay_window)
    objective = F.sum(col("planned_share") * col("load"))
    return (
        plan_df.withColumn("least_cost", when(is_lowest_load, col("load")))
        .groupBy("grid_area")
        .agg(
            (objective > (1 + tolerance) * (2 * F.sum("least_cost") - objective)).alias(
                "falls_short"
            )
        )
        .where("falls_short")
        .isEmpty()
    )


def _replan_group(group: pa.Table, tolerance: float) -> pa.Table:
    """Run block coordinate descent over the group's stays, using the group's share of the area load."""
    group = group.sort_by([("vehicle_id", "ascending"), ("time_block", "ascending")])
    times = group["time_block"].to_numpy()
    shares = group["planned_share"].to_numpy().copy()
    _, first_rows, slots = np.unique(times, return_index=True, return_inverse=True)
    load = (group["load"].to_numpy() / group["teams"].to_numpy())[first_rows]

    stay_offsets = np.flatnonzero(times == group["stay_start"].to_numpy())
    demands = np.add.reduceat(
        group["was_charging"].to_numpy().astype(int), stay_offsets
    )
    stays = [
        (shares[start:end], load[slots[start] : slots[start] + end - start], demand)
        for (start, end), demand in zip(pairwise([*stay_offsets, len(times)]), demands)
        if demand
    ]
    for _ in range(SWEEPS_PER_PASS):
        for stay_shares, stay_load, demand in stays:
            stay_load -= stay_shares
            stay_shares[:] = _fill_valleys(stay_load, demand)
            stay_load += stay_shares
        regret = sum(
            stay_shares @ stay_load - np.sort(stay_load)[:demand].sum()
            for stay_shares, stay_load, demand in stays
        )
        if 2 * regret <= tolerance * (load @ load):
            break
    return group.set_column(
        group.column_names.index("planned_share"), "planned_share", pa.array(shares)
    )


def _fill_valleys(load: np.ndarray, demand: int) -> np.ndarray:
    """Return shares in [0, 1] that sum to ``demand`` and raise the lowest loads to a common level (water-filling)."""
    breakpoints = np.concatenate([load, load + 1])
    order = np.argsort(breakpoints)
    levels = breakpoints[order]
    active_counts = np.cumsum(np.where(order < len(load), 1, -1))
    cumulative_allocation = np.concatenate(
        [[0], np.cumsum(active_counts[:-1] * np.diff(levels))]
    )
    return np.clip(np.interp(demand, cumulative_allocation, levels) - load, 0, 1)
