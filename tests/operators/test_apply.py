from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from quarterwatt.functions.clock import MINUTE
from quarterwatt.plans.queries import apply_per_series
from quarterwatt.plans.vehicles import clamp_battery_level_jumps
from quarterwatt.settings import MAX_SERIES_ROWS
from tests.builders import after, make_telemetry
from tests.comparison import collect_sorted_rows, run_sql


def test_clamps_sudden_drop_to_zero(spark):
    events = [
        (n, after(10 * n), 1, None, None, None, level, None)
        for n, level in enumerate([60, 0, 0, 61])
    ]
    clamped_df = clamp_battery_level_jumps(make_telemetry(spark, vehicle_event=events))
    assert collect_sorted_rows(clamped_df, "seq", "limited_level_pct") == list(
        enumerate([60, 58, 56, 58])
    )


@pytest.mark.parametrize("max_rows", [20, 10**6])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_clamped_levels_match_sequential_reference(
    spark, setting, request, tables, max_rows
):
    setting(MAX_SERIES_ROWS.name, max_rows)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    data_dir = request.getfixturevalue(tables)
    readings_sql = """
        SELECT vehicle_id, created_at, seq, battery_level_pct FROM vehicle_event
        WHERE vehicle_id IS NOT NULL AND created_at IS NOT NULL AND battery_level_pct IS NOT NULL ORDER BY ALL
    """
    expected = []
    for _, series in groupby(
        run_sql(readings_sql, data_dir).to_pylist(), key=lambda row: row["vehicle_id"]
    ):
        previous_time = level = None
        for _, time, seq, reported_level in (row.values() for row in series):
            max_delta = (
                2 * (1 + (time - previous_time) // MINUTE) if previous_time else None
            )
            previous_time, level = time, (
                sorted([level - max_delta, reported_level, level + max_delta])[1]
                if previous_time
                else reported_level
            )
            expected.append((seq, time, reported_level, level))
    result_df = apply_per_series(spark, data_dir)
    assert collect_sorted_rows(
        result_df, "seq", "created_at", "battery_level_pct", "limited_level_pct"
    ) == sorted(expected)
