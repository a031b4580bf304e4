from datetime import timedelta
from random import Random

from pyspark.sql.functions import lit, session_window

from quarterwatt.operators.intervals import (
    compute_block_overlaps,
    compute_concurrency,
    add_covered_time,
    events_to_intervals,
    split_at_midnight,
)
from quarterwatt.operators.spells import spells
from tests.builders import after, at, make_df
from tests.comparison import assert_same_rows, collect_sorted_rows

INTERVAL_SCHEMA = "key long, started_at timestamp, ended_at timestamp"
SIGNAL_SCHEMA = "key long, time timestamp"
TIMEOUT = timedelta(seconds=30)


def test_intervals_end_at_next_event_and_last_interval_at_block_end(spark):
    rows = [
        (1, at("10:00"), 1, "a"),
        (1, at("10:20"), 3, "c"),
        (1, at("10:20"), 2, "replaced at once"),
    ]
    events_df = make_df(spark, "key long, time timestamp, seq long, state string", rows)
    intervals_df = events_to_intervals(events_df, ["key"], ["time", "seq"])
    assert collect_sorted_rows(intervals_df) == [
        (1, "a", at("10:00"), at("10:20")),
        (1, "c", at("10:20"), at("10:30")),
    ]


def test_interval_ending_at_midnight_excludes_next_day(spark):
    split_df = split_at_midnight(
        make_df(spark, INTERVAL_SCHEMA, [(1, at("23:00"), at("00:00", day=3))])
    )
    assert collect_sorted_rows(split_df, "started_at", "ended_at") == [
        (at("23:00"), at("00:00", 2)),
        (at("00:00", 2), at("00:00", 3)),
    ]


def test_long_interval_produces_three_overlap_rows(spark):
    overlaps_df = compute_block_overlaps(
        make_df(spark, INTERVAL_SCHEMA, [(1, at("10:14"), at("10:02", day=30))])
    )
    assert collect_sorted_rows(overlaps_df, "time_block", "overlap_micros") == [
        (at("10:00"), 60_000_000),
        (at("10:15"), 900_000_000),
        (at("10:00", day=30), 120_000_000),
    ]


def test_adjacent_intervals_are_not_concurrent(spark):
    rows = [
        (1, after(0), after(10)),
        (1, after(10), after(20)),
        (1, after(15), after(30)),
    ]
    concurrency_df = compute_concurrency(
        make_df(spark, INTERVAL_SCHEMA, rows), ["key"], {"open": lit(1)}
    ).rows()
    expected = {0: 1, 10: 1, 15: 2, 20: 1, 30: 0}
    assert collect_sorted_rows(concurrency_df, "changed_at", "open") == [
        (after(second), count) for second, count in expected.items()
    ]


def test_covered_time_matches_brute_force(spark, hot_keys):
    rng = Random(0)
    coverage = [(start, start + rng.choice([3, 10])) for start in range(0, 400, 10)]
    windows = sorted(
        {tuple(sorted(rng.choices(range(-20, 420), k=2))) for _ in range(60)}
        | {(50, 50)}
    )

    def make_intervals_df(bounds):
        return make_df(
            spark,
            INTERVAL_SCHEMA,
            [(1, after(start), after(end)) for start, end in bounds],
        )

    expected = [
        (
            1,
            after(start),
            after(end),
            10**6 * sum(max(0, min(end, b) - max(start, a)) for a, b in coverage),
        )
        for start, end in windows
    ]
    assert (
        collect_sorted_rows(
            add_covered_time(
                make_intervals_df(windows), make_intervals_df(coverage), ["key"]
            )
        )
        == expected
    )


def test_gap_equal_to_timeout_extends_session(spark):
    rows = [
        (1, after(0)),
        (1, after(30)),
        (1, after(60.000001)),
        (2, after(0)),
        (2, after(0)),
    ]
    signals_df = make_df(spark, SIGNAL_SCHEMA, rows)
    assert collect_sorted_rows(spells(signals_df, "key", "time", TIMEOUT)) == [
        (1, after(0), after(60), 2),
        (1, after(60.000001), after(90.000001), 1),
        (2, after(0), after(30), 2),
    ]


def test_sessions_match_session_window_regardless_of_partitioning(spark):
    rng = Random(0)
    rows = [
        (rng.choice([1, 1, 2]), after(rng.randrange(0, 9000, 5))) for _ in range(900)
    ]
    signals_df = make_df(spark, SIGNAL_SCHEMA, rows)
    expected_df = (
        signals_df.groupBy("key", session_window("time", "30 seconds"))
        .count()
        .select("key", "session_window.start", "session_window.end", "count")
        .toDF("key", "started_at", "ended_at", "signal_count")
    )
    for partition_count in (1, 7):
        assert_same_rows(
            spells(signals_df.repartition(partition_count), "key", "time", TIMEOUT),
            expected_df,
        )
