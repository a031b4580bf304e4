from random import Random

import pytest

from quarterwatt.operators.asof import asof_join
from quarterwatt.settings import MAX_SERIES_ROWS
from tests.builders import make_df
from tests.comparison import collect_sorted_rows


def make_random_rows(rng: Random, row_count: int) -> list[tuple]:
    return [
        (n, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(25)]))
        for n in range(row_count)
    ]


@pytest.mark.parametrize("max_rows", [20, 10_000])
@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_matches_brute_force(spark, setting, direction, max_rows):
    setting(MAX_SERIES_ROWS.name, max_rows)
    rng = Random(0)
    left = make_random_rows(rng, 150)
    right = make_random_rows(rng, 80)

    def find_expected_match(key, time):
        if key is None or time is None:
            return None
        candidates = sorted(
            (t, seq) for seq, k, t in right if k == key and t is not None
        )
        if direction == "backward":
            return next((seq for t, seq in reversed(candidates) if t <= time), None)
        return next((seq for t, seq in candidates if t >= time), None)

    joined_df = asof_join(
        make_df(spark, "id long, key long, time long", left),
        make_df(spark, "seq long, key long, time long", right),
        ["key"],
        "time",
        ["time", "seq"],
        direction,
    )
    assert collect_sorted_rows(joined_df, "id", "match.seq") == [
        (n, find_expected_match(key, time)) for n, key, time in left
    ]
