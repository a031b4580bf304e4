import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quarterwatt.operators import spells
from quarterwatt.operators.spells import fold_signals


def collect_sessions(batches, gap: int) -> list[tuple]:
    signals = (
        pa.record_batch(list(columns), names=["sender", "time"]) for columns in batches
    )
    return [
        tuple(row.values())
        for batch in fold_signals(signals, gap)
        for row in batch.to_pylist()
    ]


def test_task_memory_is_bounded_with_many_signals():
    index_batches = (
        np.arange(start, start + 10_000) for start in range(0, 3_000_000, 10_000)
    )
    collect_sessions([([1], [1])], gap=1)
    tracemalloc.start()
    try:
        sessions = collect_sessions(((n % 100, n // 100) for n in index_batches), gap=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sessions == [(sender, 0, 30_000, 30_000) for sender in range(100)]
    assert peak_bytes < 16 * 2**20


def test_late_signals_join_or_merge_existing_sessions(monkeypatch):
    monkeypatch.setattr(spells, "SIGNALS_PER_FOLD", 1)
    time_batches = [[0, 10, 20, 30, 50, 100], [5, 18, 40], [111]]
    sessions = collect_sessions(
        (([7] * len(times), times) for times in time_batches), gap=10
    )
    assert sessions == [(7, 0, 60, 8), (7, 100, 110, 1), (7, 111, 121, 1)]


def test_sessions_over_buffer_limit_are_flushed_without_data_loss(monkeypatch):
    monkeypatch.setattr(spells, "SIGNALS_PER_FOLD", 1)
    monkeypatch.setattr(spells, "MAX_HELD_SPELLS", 2)
    assert collect_sessions((([sender], [0]) for sender in range(9)), gap=10) == [
        (sender, 0, 10, 1) for sender in range(9)
    ]


@pytest.mark.parametrize("stride", [1, 700_001], ids=["in-time-order", "scattered"])
def test_task_memory_is_bounded_with_many_sessions(stride):
    total_signals = 1_500_000
    index_batches = (
        np.arange(start, start + 10_000) * stride % total_signals
        for start in range(0, total_signals, 10_000)
    )
    signals = (
        pa.record_batch([n % 100, n], names=["sender", "time"]) for n in index_batches
    )
    collect_sessions([([1], [1])], gap=1)
    tracemalloc.start()
    try:
        actual_count = sum(
            batch["signal_count"].to_numpy().sum()
            for batch in fold_signals(signals, gap=10)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual_count == total_signals
    assert peak_bytes < 16 * 2**20


def test_flushing_idle_sessions_does_not_split_active_sessions(monkeypatch):
    monkeypatch.setattr(spells, "SIGNALS_PER_FOLD", 1)
    monkeypatch.setattr(spells, "MAX_IDLE_SPELLS", 0)
    sessions = collect_sessions(
        (([0, time], [time, time]) for time in range(10, 100, 10)), gap=10
    )
    assert sessions[0] == (10, 10, 20, 1)
    assert sorted(sessions) == [
        (0, 10, 100, 9),
        *((time, time, time + 10, 1) for time in range(10, 100, 10)),
    ]
