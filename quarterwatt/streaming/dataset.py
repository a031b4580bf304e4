"""Incrementally maintain the forward-filled charging dataset from all four event sources."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from quarterwatt.functions.clock import floor_time, timestamp_literal, utc_date
from quarterwatt.incremental import history
from quarterwatt.incremental.history import (
    WEEK_COLUMN,
    PartialAggregateStore,
    get_min_date,
)
from quarterwatt.incremental.tails import find_first_affected_block, replace_tails
from quarterwatt.operators.blocks import union_by_name
from quarterwatt.operators.joins import look_up
from quarterwatt.operators.spells import merge_sessions, compute_partial_sessions
from quarterwatt.plans import connectivity, fleet, preferences, statuses, vehicles
from quarterwatt.plans.connectivity import HEARTBEAT_TIMEOUT
from quarterwatt.plans.dataset import SourceBlocks, dataset_spans
from quarterwatt.session import cached
from quarterwatt.sinks.tables import (
    StoredTable,
    filter_partitions,
    get_partition_values,
)
from quarterwatt.sources.telemetry import Telemetry
from quarterwatt.streaming.job import StreamJob


@dataclass(frozen=True)
class SourceSpec:
    rows: Callable[[Telemetry], DataFrame]
    # Join key between source rows and charger-vehicle pairs.
    paired_by: str
    # Reduces a batch of rows to partial aggregates, each with a ``time_block``.
    reduce: Callable[[DataFrame], DataFrame]
    # Merges partial aggregates from multiple batches, preserving their schema.
    merge: Callable[[DataFrame], DataFrame]
    digest: Callable[[DataFrame], DataFrame]


def _merge_sessions_with_start_block(parts: DataFrame) -> DataFrame:
    return merge_sessions(parts, "charger_id", HEARTBEAT_TIMEOUT).withColumn(
        "time_block", floor_time("started_at")
    )


SOURCES = {
    "vehicles": SourceSpec(
        rows=vehicles.usable_reports,
        paired_by="vehicle_id",
        reduce=vehicles.tally_reports,
        merge=vehicles.merge_tallies,
        digest=history.digest_vehicles,
    ),
    "preferences": SourceSpec(
        rows=lambda data: preferences.preference_events(data.service_log),
        paired_by="serial_id",
        reduce=preferences.latest_per_block,
        merge=preferences.latest_per_block,
        digest=history.digest_preferences,
    ),
    "statuses": SourceSpec(
        rows=statuses.status_events,
        paired_by="charger_id",
        reduce=statuses.tally_statuses,
        merge=statuses.merge_tallies,
        digest=history.digest_statuses,
    ),
    "spells": SourceSpec(
        rows=lambda data: compute_partial_sessions(
            connectivity.get_valid_heartbeats(data),
            "charger_id",
            "recorded_at",
            HEARTBEAT_TIMEOUT,
        ),
        paired_by="charger_id",
        reduce=_merge_sessions_with_start_block,
        merge=_merge_sessions_with_start_block,
        digest=history.digest_spells,
    ),
}


class LiveDataset(StreamJob):
    """Maintain the charging dataset from logs of partial aggregates, partitioned by day.

    Each micro-batch is reduced to partial aggregates that can be merged in any order. The affected pairs are then
    recomputed from the logs using the batch job's plan, and their rows are overwritten from the first affected block.

    Each batch also compacts earlier log entries for its devices, so partition size is independent of the batch count.
    """

    partition_by = "block_date"

    def stream(self) -> DataFrame:
        """Union all sources so they share one checkpoint. Each row populates only its source's struct column."""
        return union_by_name(
            *(
                source.rows(self.data).select(struct("*").alias(name))
                for name, source in SOURCES.items()
            )
        )

    def apply(self, batch: DataFrame, batch_id: int, table: StoredTable) -> None:
        logs = {
            name: StoredTable(self.spark, f"{self.folder}/{name}", "day")
            for name in SOURCES
        }
        existing_days = logs["vehicles"].partitions
        with cached(batch):
            for name, log in logs.items():
                self._record(name, log, batch, batch_id)
        new_days = sorted(set(logs["vehicles"].partitions).difference(existing_days))
        has_heartbeats = bool(logs["spells"].partitions)
        changed_days = sorted(
            {day for log in logs.values() for day in log.last_written}
        )
        stores = {
            name: self._history(name, log, changed_days, batch_id)
            for name, log in logs.items()
        }

        def read_logs_since(day: str) -> dict[str, DataFrame]:
            return {name: store.exact_since(day) for name, store in stores.items()}

        with cached(
            self._affected_pairs(
                read_logs_since(min(changed_days, default=None)),
                batch_id,
                has_heartbeats,
            )
        ) as affected:
            required_logs = read_logs_since(get_min_date(affected, "since"))
            aggregated_days = _find_single_batch_days(
                required_logs["vehicles"], new_days
            )
            sources = build_source_blocks(
                required_logs, affected.drop("since"), aggregated_days, has_heartbeats
            )
            spans = dataset_spans(sources, fill_backward=False)
            replace_tails(
                table,
                spans,
                affected.select(*fleet.PAIR_KEYS, "since"),
                sources.pairs.table,
                batch_id,
            )

    def _record(
        self, name: str, log: StoredTable, batch: DataFrame, batch_id: int
    ) -> None:
        """Write a source's partial aggregates to its log, tagged with ``batch_id``. Compaction clears the tag."""
        source = SOURCES[name]
        day = utc_date("time_block").alias("day")
        partial_aggregates = source.reduce(
            batch.where(col(name).isNotNull()).select(f"{name}.*")
        )
        new_df = partial_aggregates.select(
            "*", day, lit(batch_id).cast("long").alias("batch_id")
        )
        log.update(
            new_df,
            batch_id,
            [source.paired_by],
            lambda old_df: union_by_name(new_df, source.merge(old_df).select("*", day)),
        )

    def _history(
        self, name: str, log: StoredTable, changed_days: list[str], batch_id: int
    ) -> PartialAggregateStore:
        weekly_summaries = StoredTable(
            self.spark, f"{self.folder}/{name}_by_week", WEEK_COLUMN
        )
        store = PartialAggregateStore(
            log.partitions, log.read, SOURCES[name].digest, weekly_summaries
        )
        store.note_changes(changed_days, batch_id)
        return store

    def _affected_pairs(
        self, logs: dict[str, DataFrame], batch_id: int, has_heartbeats: bool
    ) -> DataFrame:
        """Return the pairs affected by the batch, with the earliest block that may have changed as ``since``."""
        is_new = col("batch_id").eqNullSafe(batch_id)
        pairs = fleet.pairs(self.data)
        if has_heartbeats and logs["spells"].where(~is_new).isEmpty():
            # The very first heartbeat changes unknown connectivity to false in every row, forcing a full recompute.
            return pairs.distinct().withColumn("since", timestamp_literal(datetime.min))

        def find_first_new_block(name: str) -> DataFrame:
            return (
                logs[name]
                .where(is_new)
                .groupBy(SOURCES[name].paired_by)
                .agg(F.min("time_block").alias("since"))
            )

        # Vehicle and status rows also fill the gap since their series last ended; other sources only apply forward.
        changes = {
            "vehicles": find_first_affected_block(
                logs["vehicles"], ["vehicle_id"], is_new
            ),
            "statuses": find_first_affected_block(
                logs["statuses"], statuses.CONNECTOR_KEYS, is_new
            ),
            "preferences": find_first_new_block("preferences"),
            "spells": find_first_new_block("spells"),
        }
        affected_dfs = [
            look_up(pairs, df, SOURCES[name].paired_by, "inner")
            for name, df in changes.items()
        ]
        return (
            union_by_name(*affected_dfs)
            .groupBy(*pairs.columns)
            .agg(F.min("since").alias("since"))
        )


def build_source_blocks(
    logs: dict[str, DataFrame],
    pairs: DataFrame,
    aggregated_days: Sequence[str] = (),
    has_heartbeats: bool | None = None,
) -> SourceBlocks:
    """Merge the logged partial aggregates for ``pairs``.

    On ``aggregated_days``, the vehicle log is known to already have one aggregate per vehicle and block. If omitted,
    ``has_heartbeats`` is inferred from the online session log.
    """
    filtered_logs = {
        name: logs[name].join(
            pairs.select(source.paired_by).distinct(), source.paired_by
        )
        for name, source in SOURCES.items()
    }
    return SourceBlocks(
        pairs=fleet.as_recipients(pairs),
        vehicles=vehicles.compute_block_values(
            _merge_partial_aggregates(
                logs["vehicles"], filtered_logs["vehicles"], aggregated_days
            )
        ),
        preferences=preferences.build_preference_blocks(filtered_logs["preferences"]),
        statuses=statuses.select_dominant_status(
            statuses.merge_tallies(filtered_logs["statuses"])
        ),
        connectivity=connectivity.connected_by_majority(
            merge_sessions(filtered_logs["spells"], "charger_id", HEARTBEAT_TIMEOUT)
        ),
        has_heartbeats=(
            not logs["spells"].isEmpty() if has_heartbeats is None else has_heartbeats
        ),
    )


def _find_single_batch_days(log: DataFrame, new_days: Sequence[str]) -> list[str]:
    """Return the days whose rows all come from one batch and are therefore already fully aggregated.

    The latest batch created the ``new_days`` partitions, so they always qualify and only the others are scanned.
    """
    existing_df = log.where(~_is_in_days(new_days))
    day_flags = existing_df.groupBy("day").agg(
        (
            (count("batch_id") == count("*")) & (F.min("batch_id") == F.max("batch_id"))
        ).alias("is_one")
    )
    return [*get_partition_values(day_flags.where("is_one"), "day"), *new_days]


def _merge_partial_aggregates(
    log: DataFrame, filtered_log: DataFrame, aggregated_days: Sequence[str]
) -> DataFrame:
    """Merge the partial aggregates in ``filtered_log``, taking ``aggregated_days`` directly from ``log``.

    Only rows that need merging are pre-filtered to the pairs; the alignment step later joins all rows to them.
    """
    merged_df = vehicles.merge_tallies(
        filtered_log.where(~_is_in_days(aggregated_days))
    )
    return merged_df.unionByName(
        filter_partitions(log, "day", aggregated_days).select(merged_df.columns)
    )


def _is_in_days(days: Sequence[str]) -> Column:
    # Use a null-safe comparison because weekly summary rows have a null ``day``.
    return col("day").isin([lit(day).cast("date") for day in days]).eqNullSafe(True)
