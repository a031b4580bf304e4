"""Periodicity of each vehicle's plug state, an indicator of how reliable its forecast is."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from quarterwatt.functions.clock import BLOCK, DAY, HOUR
from quarterwatt.operators.blocks import expand_spans
from quarterwatt.plans.vehicles import build_primary_pair_spans
from quarterwatt.sources.telemetry import Telemetry

LAGS = {"day_correlation": DAY, "week_correlation": 7 * DAY}

# Minimum number of full cycles, and of plug-in events, that a series must contain.
MIN_REPETITIONS = 3
# Minimum autocorrelation at a lag of one period, and minimum margin over the autocorrelation at half a period.
MIN_CYCLE_CORRELATION = 0.1


def detect_plug_periodicity(data: Telemetry) -> DataFrame:
    """Compute the dominant period and the one-day and one-week autocorrelations of each vehicle's plug state.

    A metric is null if the series is too short or constant. The period is also null if the series is not periodic.
    """
    known_state_spans = build_primary_pair_spans(data).where(
        col("is_plugged_in").isNotNull()
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("time_block")
    # One value per block, so the array size is bounded by the time range.
    series = sort_array(collect_list(struct("time_block", "plugged")))["plugged"]
    return (
        expand_spans(known_state_spans)
        .select(
            "vehicle_id",
            "time_block",
            col("is_plugged_in").cast("double").alias("plugged"),
        )
        .withColumns(
            {
                name: F.lag("plugged", lag // BLOCK).over(vehicle_window)
                for name, lag in LAGS.items()
            }
        )
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("block_count"),
            (arrow_udf(_dominant_periods, "double")(series) * (BLOCK / HOUR)).alias(
                "main_period_hours"
            ),
            *(_safe_corr("plugged", name).alias(name) for name in LAGS),
        )
    )


def _safe_corr(x: str, y: str) -> Column:
    """Like ``corr``, but return null instead of raising when either column has zero variance."""
    return try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))


def _dominant_periods(series: pa.Array) -> pa.Array:
    return pa.array(
        [_dominant_period(plug_states.values.to_numpy()) for plug_states in series],
        pa.float64(),
    )


def _dominant_period(plug_states: np.ndarray) -> float | None:
    """Return the period, in blocks, at the detrended series' spectral peak, or None if it fails the periodicity checks."""
    if (
        np.count_nonzero(np.diff(plug_states, prepend=0) > 0) < MIN_REPETITIONS
        or len(plug_states) < 2 * MIN_REPETITIONS
    ):
        return None
    indices = np.arange(len(plug_states))
    detrended = plug_states - np.polyval(np.polyfit(indices, plug_states, 1), indices)
    period = len(plug_states) / (
        MIN_REPETITIONS + np.abs(np.fft.rfft(detrended))[MIN_REPETITIONS:].argmax()
    )
    period_corr, half_period_corr = (
        detrended[lag:] @ detrended[:-lag] / (detrended @ detrended)
        for lag in (round(period), round(period / 2))
    )
    return (
        period
        if min(period_corr, period_corr - half_period_corr) >= MIN_CYCLE_CORRELATION
        else None
    )
