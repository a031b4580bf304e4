"""Tests for properties that result comparisons miss: query plan structure and empty-input handling."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from quarterwatt.cli import discover_queries
from quarterwatt.plans.preferences import preference_events
from quarterwatt.sources.telemetry import read_telemetry


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", discover_queries())
def test_query_uses_only_equi_joins_and_returns_no_rows_for_empty_input(
    spark, empty_dir, plan_of, name
):
    result_df = discover_queries()[name](spark, empty_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(result_df)
    )
    assert result_df.isEmpty()


def test_batch_event_queries_accept_time_range():
    unfiltered_queries = {
        name
        for name, query in discover_queries().items()
        if {"period", "from_time", "history_days"}.isdisjoint(
            inspect.signature(query).parameters
        )
    }
    log_queries = {
        "audit_log_archive",
        "preference_history",
        "reconcile_serials",
        "resample_schedule",
    }
    dimension_queries = {
        "join_charger_vehicle",
        "linked_account_groups",
        "purge_removed_devices",
    }
    assert {
        name for name in unfiltered_queries if not name.startswith("stream_")
    } == log_queries | dimension_queries


def test_log_line_is_split_only_once(spark, small_dir, plan_of):
    assert (
        plan_of(preference_events(read_telemetry(spark, small_dir).service_log)).count(
            "split("
        )
        == 1
    )
