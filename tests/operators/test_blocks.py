from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, median

from quarterwatt.functions.clock import BLOCK, HOUR
from quarterwatt.functions.reducers import last_row_by, majority_vote
from quarterwatt.operators.blocks import (
    MAX_BLOCKS_PER_ARRAY,
    align_series,
    densify,
    expand_spans,
    resample,
    split_by_date,
)
from tests.builders import at, make_df
from tests.comparison import collect_sorted_rows

EVENT_SCHEMA = "key long, time timestamp, value long"
SPAN_SCHEMA = "time_block timestamp, last_block timestamp"


def last_value():
    return {"value": last_row_by(["time"], "value")["value"]}


def test_block_start_is_inclusive_and_end_is_exclusive(spark):
    events_df = make_df(
        spark, EVENT_SCHEMA, [(1, at("10:14:59.999999"), 1), (1, at("10:15"), 2)]
    )
    assert collect_sorted_rows(resample(events_df, ["key"], "time", last_value())) == [
        (1, at("10:00"), 1),
        (1, at("10:15"), 2),
    ]


def test_pre_epoch_timestamps_are_floored_to_block_start(spark):
    events_df = make_df(spark, EVENT_SCHEMA, [(1, datetime(1969, 12, 31, 23, 59), 1)])
    assert collect_sorted_rows(resample(events_df, ["key"], "time", last_value())) == [
        (1, datetime(1969, 12, 31, 23, 45), 1)
    ]


def test_null_is_forward_filled_from_previous_block_not_same_block(spark):
    rows = [
        (1, at("09:50"), None),
        (1, at("10:01"), 1),
        (1, at("10:31"), 2),
        (1, at("10:32"), None),
    ]
    rows += [(2, at("10:20"), 9)]
    assert collect_sorted_rows(
        resample(make_df(spark, EVENT_SCHEMA, rows), ["key"], "time", last_value())
    ) == [
        (1, at("09:45"), None),
        (1, at("10:00"), 1),
        (1, at("10:15"), 1),
        (1, at("10:30"), 1),
        (2, at("10:15"), 9),
    ]


def test_majority_vote_ignores_nulls_and_returns_false_on_tie(spark):
    votes = {1: [None, None, True], 2: [True, False], 3: [None]}
    rows = [(key, at("10:00"), vote) for key in votes for vote in votes[key]]
    events_df = make_df(spark, "key long, time timestamp, flag boolean", rows)
    resampled_df = resample(events_df, ["key"], "time", {"flag": majority_vote("flag")})
    assert collect_sorted_rows(resampled_df, "key", "flag") == [
        (1, True),
        (2, False),
        (3, None),
    ]


def test_resample_supports_custom_block_size_and_reducers(spark):
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(1, at("10:05"), 1), (1, at("10:55"), 4), (1, at("12:00"), 9)],
    )
    hourly_df = resample(
        events_df,
        ["key"],
        "time",
        {"total": F.sum("value"), "middle": median("value")},
        HOUR,
    )
    assert collect_sorted_rows(hourly_df) == [
        (1, at("10:00"), 5, 2.5),
        (1, at("11:00"), 5, 2.5),
        (1, at("12:00"), 9, 9.0),
    ]


def test_null_key_or_time_returns_empty_result_with_expected_schema(spark):
    resampled_df = resample(
        make_df(spark, EVENT_SCHEMA, [(None, at("10:00"), 1), (1, None, 1)]),
        ["key"],
        "time",
        last_value(),
    )
    assert resampled_df.dtypes == [
        ("key", "bigint"),
        ("time_block", "timestamp"),
        ("value", "bigint"),
    ]
    assert resampled_df.isEmpty()


def test_resample_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="positive length"):
        resample(
            make_df(spark, EVENT_SCHEMA, []),
            ["key"],
            "time",
            last_value(),
            timedelta(0),
        )


def test_counts_are_zero_in_empty_blocks(spark):
    events_df = make_df(
        spark,
        EVENT_SCHEMA,
        [(1, at("10:00"), 1), (1, at("10:01"), 1), (1, at("10:50"), 1)],
    )
    dense_df = densify(events_df, ["key"], "time", {"events": count("*")})
    assert [row[2:] for row in collect_sorted_rows(dense_df)] == [
        (2, 0),
        (0, 1),
        (0, 2),
        (1, 0),
    ]


def test_long_span_expands_without_gaps_or_duplicates(spark):
    block_count = 2 * MAX_BLOCKS_PER_ARRAY + 1
    span_df = make_df(
        spark, SPAN_SCHEMA, [(at("00:00"), at("00:00") + (block_count - 1) * BLOCK)]
    )
    assert collect_sorted_rows(expand_spans(span_df)) == [
        (at("00:00") + n * BLOCK,) for n in range(block_count)
    ]


def test_spans_are_split_at_midnight(spark):
    split_df = split_by_date(
        make_df(spark, SPAN_SCHEMA, [(at("23:30"), at("00:00", day=2))])
    )
    assert collect_sorted_rows(split_df, "time_block", "last_block") == [
        (at("23:30"), at("23:45")),
        (at("00:00", 2), at("00:00", 2)),
    ]


def test_align_series_forward_fills_earlier_values_and_clips_to_spine(spark):
    spine_df = make_df(
        spark,
        "key long, time_block timestamp, a long",
        [(1, at("10:00"), 1), (1, at("10:45"), 2)],
    )
    other_rows = [
        (1, at("08:00"), 7),
        (1, at("10:30"), 8),
        (1, at("10:45"), 9),
        (1, at("12:00"), 0),
    ]
    other_rows += [(2, at("10:00"), 5)]
    other_df = make_df(spark, "key long, time_block timestamp, b long", other_rows)
    assert collect_sorted_rows(
        expand_spans(align_series(spine_df, [other_df], ["key"]))
    ) == [
        (1, at("10:00"), 1, 7),
        (1, at("10:15"), 1, 7),
        (1, at("10:30"), 1, 8),
        (1, at("10:45"), 2, 9),
    ]
