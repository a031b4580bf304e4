"""Tests that approximate aggregations stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from quarterwatt.plans.sql import HEARTBEATS, seconds
from quarterwatt.reliability import queries, traffic
from quarterwatt.reliability.traffic import GAP_QUANTILES
from tests.builders import make_telemetry
from tests.comparison import collect_sorted_rows, run_sql

EXACT_ACTIVITY_SQL = """
WITH heard AS (
    SELECT charger_id, recorded_at::DATE AS heard_on FROM heartbeat WHERE charger_id <> -1
    UNION ALL SELECT charger_id, updated_at::DATE FROM evse_status WHERE charger_id <> -1
)
SELECT heard_on, count(*) AS messages, count(DISTINCT charger_id) AS in_day,
       (SELECT count(DISTINCT charger_id) FROM heard
        WHERE heard_on BETWEEN today.heard_on - 6 AND today.heard_on) AS in_week
FROM heard today WHERE heard_on IS NOT NULL GROUP BY 1 ORDER BY 1
"""

parametrize_typical_and_edge_cases = pytest.mark.parametrize(
    "tables", ["medium_dir", "odd_dir"]
)


@parametrize_typical_and_edge_cases
def test_active_chargers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = [
        tuple(row.values()) for row in run_sql(EXACT_ACTIVITY_SQL, data_dir).to_pylist()
    ]
    for estimated, exact in zip(
        collect_sorted_rows(queries.approx_active_chargers(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_active_chargers_when_cardinality_far_exceeds_sketch_size(spark):
    heartbeats_df = spark.range(600_000).selectExpr(
        "id % 400000 AS charger_id",
        "timestamp_seconds(id div 300000 * 86400) AS recorded_at",
    )
    estimated = collect_sorted_rows(
        traffic.estimate_active_chargers(
            make_telemetry(spark).replace(heartbeat=heartbeats_df)
        )
    )
    assert estimated[1][2:] == pytest.approx((300_000, 400_000), rel=0.05)


@parametrize_typical_and_edge_cases
def test_heartbeat_gap_quantiles(spark, request, hot_keys, tables):
    data_dir = request.getfixturevalue(tables)
    gaps_sql = f"SELECT beat_at::DATE AS date, {seconds('before_at', 'beat_at')} AS gap FROM ({HEARTBEATS}) WHERE gap > 0"
    gaps_by_date = defaultdict(list)
    for row in run_sql(gaps_sql, data_dir).to_pylist():
        gaps_by_date[row["date"]].append(row["gap"])

    estimated = collect_sorted_rows(
        queries.approx_heartbeat_gap_quantiles(spark, data_dir)
    )
    assert [row[0] for row in estimated] == sorted(gaps_by_date)
    for date, gap_count, timeout_count, *quantiles in estimated:
        gaps = np.array(gaps_by_date[date])
        assert (gap_count, timeout_count) == (len(gaps), (gaps > 30).sum())
        for probability, estimate in zip(GAP_QUANTILES.values(), quantiles):
            assert (
                (gaps < estimate).mean() - 0.0005
                <= probability
                <= (gaps <= estimate).mean() + 0.0005
            )
