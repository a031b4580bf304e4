import numpy as np
import pytest

from quarterwatt.demand.flattening import plan_flattened_charging
from quarterwatt.plans.sql import PRIMARY_PAIR_SERIES
from quarterwatt.sources.telemetry import read_telemetry
from tests.builders import after, make_telemetry
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


def test_shifts_flexible_load_away_from_inflexible_load(spark):
    # Vehicle 1 is plugged in for four blocks and needs one to charge. Vehicle 2 needs both of its blocks.
    states = [
        (1, 0, True, True),
        (1, 1, True, False),
        (1, 4, False, False),
        (2, 0, True, True),
        (2, 2, False, False),
    ]
    data = make_telemetry(
        spark,
        charger=[(1, None, 1, None, None, None, None)],
        vehicle=[(1, 1, None), (2, 1, None)],
        vehicle_event=[
            (n, after(900 * block), vehicle_id, *flags, *[None] * 3)
            for n, (vehicle_id, block, *flags) in enumerate(states)
        ],
    )
    plan = collect_sorted_rows(
        plan_flattened_charging(data),
        "vehicle_id",
        "time_block",
        "stay_start",
        "planned_share",
    )
    assert [share for *_, share in plan] == pytest.approx([0, 0, 0.5, 0.5, 1, 1])
    assert {stay_start for _, _, stay_start, _ in plan} == {after(0)}


@pytest.mark.parametrize(
    ("tables", "team_blocks"), [("odd_dir", 500_000), ("medium_dir", 4000)]
)
def test_plan_preserves_session_charge_and_is_within_one_percent_of_optimal(
    spark, request, tables, team_blocks
):
    data_dir = request.getfixturevalue(tables)
    result_df = plan_flattened_charging(
        read_telemetry(spark, data_dir), team_blocks=team_blocks
    )
    select_clause = (
        "SELECT vehicle_id, time_block, grid_area, is_charging IS TRUE AS was_charging"
    )
    expected = run_sql(
        f"{select_clause} FROM ({PRIMARY_PAIR_SERIES}) WHERE is_plugged_in", data_dir
    )
    assert_same_rows(result_df.select(expected.column_names), expected)

    for _, area_pdf in (
        result_df.toArrow().to_pandas().groupby("grid_area", dropna=False)
    ):
        loads = area_pdf.groupby("time_block")["planned_share"].sum()
        min_cost = 0
        for _, session_pdf in area_pdf.groupby(["vehicle_id", "stay_start"]):
            required_blocks = session_pdf["was_charging"].sum()
            assert (
                session_pdf["planned_share"].between(0, 1).all()
                and abs(session_pdf["planned_share"].sum() - required_blocks) < 1e-7
            )
            min_cost += np.sort(loads[session_pdf["time_block"]])[
                :required_blocks
            ].sum()
        assert loads @ loads <= 1.01 * (2 * min_cost - loads @ loads)
