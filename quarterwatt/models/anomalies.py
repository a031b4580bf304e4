"""Rank chargers by their deviation from the fleet baseline to prioritise investigation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    greatest,
    lit,
    log,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    when,
)

from quarterwatt.functions.charging import FAULTED, UNAVAILABLE
from quarterwatt.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    in_units,
    to_micros,
    micros_between,
)
from quarterwatt.functions.reducers import max_by_weight, sum_where
from quarterwatt.operators.blocks import union_by_name
from quarterwatt.operators.intervals import duration_micros
from quarterwatt.operators.series import rank_rows
from quarterwatt.plans import fleet
from quarterwatt.plans.connectivity import build_online_sessions
from quarterwatt.plans.statuses import build_status_report_intervals, status_reports
from quarterwatt.session import checkpoint
from quarterwatt.sources.telemetry import Telemetry

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Floor on the spread: even in a near-uniform fleet, a factor of about 1.3 counts as only one standard deviation.
MIN_LOG_SPREAD = 0.25


@dataclass(frozen=True)
class Signal:
    """Scoring configuration for one behaviour metric. Values are compared by ratio, on a log scale."""

    # Offset added before the log transform; values well below it are effectively 0.
    negligible: float
    # Whether values far below the fleet baseline are also anomalous.
    two_sided: bool = False


SIGNALS = {
    "beats_per_online_minute": Signal(negligible=0.1, two_sided=True),
    "drops_per_hour": Signal(negligible=0.05),
    "offline_share": Signal(negligible=0.02),
    "reports_per_day": Signal(negligible=1.0, two_sided=True),
    "faults_per_day": Signal(negligible=0.1),
    "out_of_service_share": Signal(negligible=0.02),
}


def compute_behaviour_signals(telemetry: Telemetry) -> DataFrame:
    """Return one row per active charger and ``signal`` it has data for, with the signal's ``value``.

    Rates use an observation window of at least an hour for heartbeats or a day for statuses, so short observation
    periods cannot inflate them.
    """
    online_micros = F.sum(duration_micros())
    observed_micros = micros_between(F.min("started_at"), F.max("ended_at"))
    heartbeat_window_micros = greatest(observed_micros, lit(to_micros(HOUR)))
    connectivity_signals = _aggregate_charger_signals(
        build_online_sessions(telemetry),
        beats_per_online_minute=F.sum("signal_count") / in_units(online_micros, MINUTE),
        drops_per_hour=(count("*") - 1) / in_units(heartbeat_window_micros, HOUR),
        offline_share=(observed_micros - online_micros) / heartbeat_window_micros,
    )

    observed_days = greatest(
        in_units(micros_between(F.min("event_at"), F.max("event_at")), DAY), lit(1.0)
    )
    status_signals = _aggregate_charger_signals(
        status_reports(telemetry),
        reports_per_day=count("*") / observed_days,
        faults_per_day=count_if(col("status") == FAULTED) / observed_days,
    )

    downtime_micros = sum_where(
        col("status").isin(FAULTED, UNAVAILABLE), duration_micros()
    )
    status_window_micros = greatest(F.sum(duration_micros()), lit(to_micros(DAY)))
    downtime_signals = _aggregate_charger_signals(
        build_status_report_intervals(telemetry),
        out_of_service_share=downtime_micros / status_window_micros,
    )
    return union_by_name(connectivity_signals, status_signals, downtime_signals).join(
        fleet.live_chargers(telemetry), "charger_id", "semi"
    )


def rank_abnormal_chargers(telemetry: Telemetry) -> DataFrame:
    """Rank all active chargers that have sent telemetry by descending anomaly score.

    Each signal gets a robust z-score based on the fleet's median and interquartile range, so outliers do not shift
    the baseline. ``score`` is the L2 norm of a charger's deviations, in standard deviations. ``main_signal`` is the
    signal with the largest deviation, reported with the charger's value and the fleet median.
    """
    log_offsets = create_map(
        *(
            lit(item)
            for name, signal in SIGNALS.items()
            for item in (name, signal.negligible)
        )
    )

    def log_transform(value: Column) -> Column:
        return log(value + log_offsets[col("signal")])

    signal_values = checkpoint(compute_behaviour_signals(telemetry))
    baseline = signal_values.groupBy("signal").agg(
        percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    q1, median, q3 = (log_transform(col("quartiles")[i]) for i in range(3))
    z_score = (log_transform(col("value")) - median) / greatest(
        (q3 - q1) / NORMAL_IQR, lit(MIN_LOG_SPREAD)
    )
    is_two_sided = col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.two_sided]
    )
    deviation = when(is_two_sided, F.abs(z_score)).otherwise(
        greatest(z_score, lit(0.0))
    )

    evidence = struct(
        col("signal").alias("main_signal"),
        col("value").alias("charger_value"),
        col("quartiles")[1].alias("fleet_median"),
    )
    # Sort to make the floating-point sum deterministic, so chargers with identical signals get identical scores.
    sum_of_squares = aggregate(
        sort_array(collect_list("deviation")), lit(0.0), lambda acc, x: acc + x * x
    )
    scores = (
        # Broadcast the baseline, which has only one row per signal.
        signal_values.join(broadcast(baseline), "signal")
        .withColumn("deviation", deviation)
        .groupBy("charger_id")
        .agg(
            sqrt(sum_of_squares).alias("score"),
            max_by_weight(evidence, "deviation").alias("evidence"),
        )
    )
    ranked = rank_rows(scores, [-col("score"), col("charger_id")])
    return ranked.select("rank", "charger_id", "score", "evidence.*").orderBy("rank")


def _aggregate_charger_signals(df: DataFrame, **signals: Column) -> DataFrame:
    wide_df = df.groupBy("charger_id").agg(
        *(expr.alias(name) for name, expr in signals.items())
    )
    return wide_df.unpivot("charger_id", list(signals), "signal", "value")
