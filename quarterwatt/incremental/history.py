"""Weekly digests that keep the cost of an incremental update from growing with the table's history.

A forward fill has unbounded lookback, but only a few blocks per series in each week can affect later weeks. Those
blocks are stored as the week's digest. For the weeks before the first day it rewrites, an update reads the digests
instead of the daily rows. The daily rows are retained for the rare update that has to go back that far.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from quarterwatt.functions.clock import DAY, floor_time, utc_date
from quarterwatt.operators.blocks import union_by_name
from quarterwatt.operators.spells import merge_sessions
from quarterwatt.plans import preferences, statuses, vehicles
from quarterwatt.plans.connectivity import HEARTBEAT_TIMEOUT
from quarterwatt.sinks.tables import StoredTable

WEEK_COLUMN = "week"


@dataclass(frozen=True)
class PartialAggregateStore:
    """The partial aggregates of one source, partitioned by day, and their weekly digests."""

    days: Sequence[str]
    read_days: Callable[[Sequence[str]], DataFrame]
    digest: Callable[[DataFrame], DataFrame]
    # Partitioned by ``WEEK_COLUMN``.
    digests: StoredTable

    def note_changes(self, changed_days: Sequence[str], position: int) -> None:
        """Rebuild the digests invalidated by ``changed_days`` and backfill any missing for earlier weeks."""
        if not changed_days:
            return
        changed_weeks = _week_starts(changed_days)
        digested_weeks = set(self.digests.partitions)
        earlier_weeks = {
            week for week in _week_starts(self.days) if week < min(changed_weeks)
        }
        if weeks_to_build := sorted(
            (earlier_weeks - digested_weeks) | (changed_weeks & digested_weeks)
        ):
            self.digests.rebuild(
                weeks_to_build,
                union_by_name(*map(self._digest_of, weeks_to_build)),
                position,
            )

    def exact_since(self, start_day: str | None) -> DataFrame:
        """Return rows that give the same results as the full history from ``start_day`` onward.

        If ``start_day`` is None, results are only guaranteed to match after the end of the history.
        """
        weeks = {
            week
            for week in self.digests.partitions
            if start_day is None or week < _week_start(start_day)
        }
        recent_df = self.read_days(
            [day for day in self.days if _week_start(day) not in weeks]
        )
        return (
            union_by_name(recent_df, self.digests.read(weeks).drop(WEEK_COLUMN))
            if weeks
            else recent_df
        )

    def _digest_of(self, week: str) -> DataFrame:
        week_df = self.read_days([day for day in self.days if _week_start(day) == week])
        return self.digest(week_df).withColumn(WEEK_COLUMN, lit(week).cast("date"))


def get_min_date(df: DataFrame, time_column: str) -> str | None:
    return df.select(F.min(utc_date(time_column)).cast("string")).first()[0]


def digest_vehicles(tallies: DataFrame, are_merged: bool = False) -> DataFrame:
    value_columns = [
        *(f"{flag}_margin" for flag in vehicles.FLAG_COLUMNS),
        *(f"last_report.{name}" for name in vehicles.READING_COLUMNS),
    ]
    return _select_boundary_blocks(
        tallies if are_merged else vehicles.merge_tallies(tallies),
        ["vehicle_id"],
        value_columns,
    )


def digest_statuses(tallies: DataFrame) -> DataFrame:
    return _select_boundary_blocks(
        statuses.merge_tallies(tallies), statuses.CONNECTOR_KEYS, ["status"]
    )


def digest_preferences(events: DataFrame) -> DataFrame:
    return _select_boundary_blocks(
        preferences.latest_per_block(events), ["serial_id"], []
    )


def digest_spells(parts: DataFrame) -> DataFrame:
    """Return each charger's latest session and any others that affect the majority vote of its first block."""
    sessions = merge_sessions(parts, "charger_id", HEARTBEAT_TIMEOUT)
    last_start = F.max("started_at").over(Window.partitionBy("charger_id"))
    return _filter_by_window_condition(
        sessions, col("ended_at") >= floor_time(last_start)
    )


def _select_boundary_blocks(
    blocks: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of each series' first block, last block, and last non-null block per value column."""
    series_window = Window.partitionBy(*keys)
    block = col("time_block")
    boundaries = [
        F.min(block),
        F.max(block),
        *(F.max(when(isnotnull(name), block)) for name in value_columns),
    ]
    return _filter_by_window_condition(
        blocks, block.isin([boundary.over(series_window) for boundary in boundaries])
    )


def _filter_by_window_condition(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn("_kept", condition).where("_kept").drop("_kept")


def _week_start(day: str) -> str:
    parsed = date.fromisoformat(day)
    return str(parsed - parsed.weekday() * DAY)


def _week_starts(days: Iterable[str]) -> set[str]:
    return set(map(_week_start, days))
