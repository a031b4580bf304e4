from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from quarterwatt.operators import series as scans
from quarterwatt.operators.series import CHUNK_COLUMN, OrderedSeries, rank_rows
from quarterwatt.settings import MAX_SERIES_ROWS
from tests.builders import make_df
from tests.comparison import collect_sorted_rows

SCHEMA = "key string, position long, value long"


def make_skewed_rows() -> list[tuple]:
    """Generate rows with mostly null values to force fills across several chunks. The null key is also a hot key."""
    rng = Random(0)
    keys = ["hot"] * 4 + [None] * 3 + ["blank"] * 2
    rows = [
        (rng.choice(keys), n, rng.randint(-9, 9) if rng.random() < 0.04 else None)
        for n in range(600)
    ]
    rows = [(key, n, None if key == "blank" else value) for key, n, value in rows]
    return rng.sample(rows, len(rows)) + [
        ("lone", 600, 5),
        ("pair", 601, None),
        ("pair", 602, 1),
    ]


def compute_reference_scans(rows: list[tuple]) -> list[tuple]:
    series_by_key = defaultdict(list)
    for key, position, value in sorted(rows, key=lambda row: row[1]):
        series_by_key[key].append((position, value))
    expected = []
    for series in series_by_key.values():
        for i, (position, value) in enumerate(series):
            preceding = [v for _, v in series[:i] if v is not None]
            following = [v for _, v in series[i + 1 :] if v is not None]
            adjacent_positions = (
                series[i - 1][0] if i else None,
                series[i + 1][0] if i + 1 < len(series) else None,
            )
            nearest_non_null = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            running_aggregates = (
                max(preceding, default=None),
                sum(preceding) + (value or 0),
                i + 1,
            )
            expected.append(
                (position, *adjacent_positions, *nearest_non_null, *running_aggregates)
            )
    return sorted(expected)


@pytest.mark.parametrize("max_rows", [1, 20, 10_000])
def test_scans_match_sequential_reference(spark, setting, max_rows):
    setting(MAX_SERIES_ROWS.name, max_rows)
    position = col("position")
    value = col("value")
    scan_specs = {
        "previous": scans.previous_value(position),
        "next": scans.next_value(position),
        "last_known": scans.last_known(value),
        "next_known": scans.next_known(value),
        "max_before": scans.max_before(value),
        "sum": scans.running_sum(value),
        "count": scans.running_count(),
    }
    series = OrderedSeries.of(
        make_df(spark, SCHEMA, make_skewed_rows()), ["key"], ["position"]
    )
    assert (series.pieces is None) == (max_rows == 10_000)
    assert collect_sorted_rows(
        series.scan(**scan_specs).rows(), "position", *scan_specs
    ) == compute_reference_scans(make_skewed_rows())


@pytest.mark.parametrize(
    "position", ["id", "0"], ids=["distinct rows", "identical rows"]
)
def test_hot_key_is_split_into_balanced_chunks(spark, setting, position):
    setting(MAX_SERIES_ROWS.name, 1000)
    df = spark.range(0, 90_000, 1, 32).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", f"{position} AS position"
    )
    series = OrderedSeries.of(df, ["key"], ["position"])
    chunk_sizes = [
        size
        for _, size in collect_sorted_rows(series.pieces.groupBy(CHUNK_COLUMN).count())
    ]
    assert sum(chunk_sizes) == 30_000
    assert max(chunk_sizes) < 30_000 / 4
    assert series.whole.where("key = -1").isEmpty()


def test_series_below_row_limit_is_chunked_only_if_it_exceeds_rows_per_core(
    spark, setting
):
    setting(MAX_SERIES_ROWS.name, 5000)
    cores = spark.sparkContext.defaultParallelism

    def is_chunked(total_rows: int) -> bool:
        df = spark.range(total_rows).selectExpr("greatest(id, 999) AS key", "id")
        return OrderedSeries.of(df, ["key"], ["id"]).pieces is not None

    assert is_chunked(total_rows=1000) == (cores > 1)
    assert not is_chunked(total_rows=1000 * cores)


def test_runs_continue_across_chunks(spark, hot_keys):
    df = make_df(spark, SCHEMA, [("hot", n, n // 70) for n in range(200)])
    run_starts = (
        OrderedSeries.of(df, ["key"], ["position"])
        .with_runs(col("value"))
        .where(col("opens_run"))
    )
    numbered_runs = run_starts.scan(
        run_no=scans.running_count(), until=scans.next_value(col("position"))
    )
    assert collect_sorted_rows(numbered_runs.rows(), "position", "run_no", "until") == [
        (0, 1, 70),
        (70, 2, 140),
        (140, 3, None),
    ]


def test_rank_rows_assigns_global_ranks(spark):
    ranked_df = rank_rows(spark.range(100), [-col("id")])
    assert collect_sorted_rows(ranked_df, "rank", "id") == [
        (n + 1, 99 - n) for n in range(100)
    ]
