"""Tests for the models, which are evaluated on held-out days against a naive baseline."""

from datetime import datetime
from random import Random

import numpy as np
import pytest
from quarterwatt.functions.clock import DAY, MICROSECOND
from quarterwatt.models import anomalies, queries, rhythm, session_length, status_chain
from quarterwatt.models.segments import segment_profiles
from quarterwatt.plans.sql import PRIMARY_PAIR_SERIES, timestamp
from quarterwatt.utilisation.sql import PLUG_IN_SESSIONS
from tests.builders import after, at, make_df, make_telemetry
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

BLOCKS_AHEAD = 192

PROFILES_SQL = f"""
SELECT vehicle_id, list(plugged ORDER BY hour_of_day) AS profile
FROM (
    SELECT vehicle_id, hour(time_block) AS hour_of_day, avg(is_plugged_in::INT) AS plugged
    FROM ({PRIMARY_PAIR_SERIES}) GROUP BY 1, 2
)
GROUP BY 1 HAVING count(plugged) = 24 ORDER BY 1
"""


def test_predicted_duration_is_zero_without_training_data(spark):
    data = make_telemetry(
        spark, vehicle_event=[(1, at("18:00"), 7, True, None, None, None, None)]
    )
    assert collect_sorted_rows(session_length.predict_durations(data, at("00:00"))) == [
        (7, 1, at("18:00"), 0.0)
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_vehicles_are_assigned_to_nearest_centroid(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(PROFILES_SQL, data_dir).to_pydict()
    result = collect_sorted_rows(queries.cluster_plug_habits(spark, data_dir))
    vehicle_ids, segments, sizes, distances = map(np.array, zip(*result))
    assert list(vehicle_ids) == expected["vehicle_id"]
    assert list(dict.fromkeys(segments)) == [0, 1, 2, 3]
    assert list(sizes) == list(np.bincount(segments)[segments])

    profiles = np.array(expected["profile"])
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(profiles)), segments]
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-6)


def test_segments_are_independent_of_partitioning(spark):
    rng = Random(0)
    rows = [(n, [rng.random() for _ in range(24)]) for n in range(80)]
    profiles_df = make_df(spark, "vehicle_id long, profile array<double>", rows)
    assert_same_rows(
        segment_profiles(profiles_df.repartition(5)),
        segment_profiles(profiles_df.coalesce(1)),
    )


@pytest.mark.parametrize(
    ("levels", "segments"),
    [
        ([0.5, 0.5], [0, 0]),
        ([1.0, 0.0, 1.0], [0, 1, 0]),
        ([0.0, 1.0, 0.001, 0.002, 0.0], [0, 1, 2, 3, 0]),
    ],
)
def test_few_distinct_profiles_each_get_a_segment(spark, levels, segments):
    rows = [(n, [level] * 24) for n, level in enumerate(levels)]
    profiles_df = make_df(spark, "vehicle_id long, profile array<double>", rows)
    assert collect_sorted_rows(
        segment_profiles(profiles_df), "vehicle_id", "segment"
    ) == list(enumerate(segments))


def test_detects_two_day_plug_in_periodicity(spark):
    # Daylight saving time ends in the test session's time zone during these 16 days.
    days = [datetime(2025, 10, 25) + n * DAY for n in range(16)]
    states = [(1, day, n % 2 == 0) for n, day in enumerate(days)] + [
        (1, days[-1] + DAY - MICROSECOND, False)
    ]
    states += [(2, days[0], True), (2, days[2], True), (3, days[0], None)]
    data = make_telemetry(
        spark,
        charger=[(1, None, 1, None, None, None, None)],
        vehicle=[(vehicle_id, 1, None) for vehicle_id in (1, 2, 3)],
        vehicle_event=[
            (n, time, vehicle_id, plugged_in, *[None] * 4)
            for n, (vehicle_id, time, plugged_in) in enumerate(states)
        ],
    )
    alternating, always_plugged = collect_sorted_rows(
        rhythm.detect_plug_periodicity(data)
    )
    assert alternating == pytest.approx((1, 16 * 96, 48, -1, -1))
    assert always_plugged == (2, 2 * 96 + 1, None, None, None)


@pytest.mark.parametrize("switch_days", [[0, 8], [0, 3, 12]], ids=["step", "two-stays"])
def test_aperiodic_series_has_no_dominant_period(spark, switch_days):
    states = [(after(86400 * day), n % 2 == 0) for n, day in enumerate(switch_days)] + [
        (after(86400 * 16), None)
    ]
    events = [
        (n, time, 1, plugged_in, *[None] * 4)
        for n, (time, plugged_in) in enumerate(states)
    ]
    data = make_telemetry(
        spark,
        charger=[(1, None, 1, *[None] * 4)],
        vehicle=[(1, 1, None)],
        vehicle_event=events,
    )
    assert collect_sorted_rows(
        rhythm.detect_plug_periodicity(data), "main_period_hours"
    ) == [(None,)]


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("quarterwatt.models.segments.MAX_ITERATIONS", 1)
    profiles_df = spark.range(50).selectExpr(
        "id AS vehicle_id", "array_repeat(sqrt(id), 24) AS profile"
    )
    with pytest.raises(RuntimeError, match="still moving"):
        segment_profiles(profiles_df)


def test_daily_autocorrelation_matches_self_join_on_edge_cases(spark, odd_dir):
    correlation_sql = f"""
        WITH known AS (SELECT * FROM ({PRIMARY_PAIR_SERIES}) WHERE is_plugged_in IS NOT NULL)
        SELECT today.vehicle_id, count(*) AS block_count,
               nullif(corr(today.is_plugged_in::INT, earlier.is_plugged_in::INT), 'NaN') AS day_correlation
        FROM known today LEFT JOIN known earlier
            ON today.vehicle_id = earlier.vehicle_id AND today.time_block = earlier.time_block + INTERVAL 1 DAY
        GROUP BY 1
    """
    expected = run_sql(correlation_sql, odd_dir)
    assert_same_rows(
        queries.plug_rhythm(spark, odd_dir).select(expected.column_names), expected
    )


def test_markov_chain_uses_per_connector_transition_history(spark):
    status_events = [
        (n, after(900 * n), 1, 1, status)
        for n, status in enumerate(["On", "On", "Off", "On"])
    ]
    data = make_telemetry(
        spark, evse_status=[*status_events, (9, after(0), 2, 1, "Lone")]
    )
    assert collect_sorted_rows(
        status_chain.predict_status_probabilities(data, blocks_ahead=2).drop(
            "connector_id"
        )
    ) == [
        (1, 1, "Off", 0.5),
        (1, 1, "On", 0.5),
        (1, 2, "Off", 0.25),
        (1, 2, "On", 0.75),
        (2, 1, "Lone", 1.0),
        (2, 2, "Lone", 1.0),
    ]


def test_injected_anomalies_rank_highest_with_correct_main_signal(spark):
    rng = Random(0)
    flooding_id, flapping_id, faulty_id = 1, 2, 3
    heartbeats, statuses = [], []
    for charger_id in range(1, 31):
        interval = 1 if charger_id == flooding_id else rng.choice([20, 25, 30])
        heartbeats += [
            (charger_id, after(s))
            for s in range(0, 7200, interval)
            if charger_id != flapping_id or s % 300 < 240
        ]
        status_cycle = (
            ["Available", "Unavailable"]
            if charger_id == faulty_id
            else ["Available", "Charging"]
        )
        for n in range(rng.randint(15, 25)):
            statuses.append(
                (
                    charger_id * 100 + n,
                    after(n * 9000),
                    charger_id,
                    1,
                    status_cycle[n % 2],
                )
            )
    chargers = [
        (charger_id, None, charger_id, None, None, None, None)
        for charger_id in range(1, 31)
    ]

    ranking_df = anomalies.rank_abnormal_chargers(
        make_telemetry(
            spark, charger=chargers, heartbeat=heartbeats, evse_status=statuses
        )
    )
    ranked_rows = collect_sorted_rows(
        ranking_df, "rank", "charger_id", "main_signal", "score"
    )
    assert [row[0] for row in ranked_rows] == list(range(1, 31))
    assert {row[1:3] for row in ranked_rows[:3]} == {
        (flooding_id, "beats_per_online_minute"),
        (flapping_id, "drops_per_hour"),
        (faulty_id, "out_of_service_share"),
    }
    assert ranked_rows[2][3] > 3 * ranked_rows[3][3]


def test_anomaly_scores_are_finite_on_edge_cases(spark, odd_dir):
    scores = collect_sorted_rows(
        queries.detect_abnormal_chargers(spark, odd_dir), "charger_id", "score"
    )
    assert [charger_id for charger_id, _ in scores] == [1, 2, 3, 4, 5, 6, 8]
    assert np.isfinite([score for _, score in scores]).all()
